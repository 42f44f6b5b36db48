"""Propensity models trained with Spark ML on the staged transactions.

Both models are logistic regressions over one-hot country and currency, the CVV
flag, the log of the USD amount (with a flag for a missing amount) and the hour
and weekday of the attempt. Training is distributed (Spark ML aggregates the
gradient across partitions); rows are split into training and held-out sets by
a hash of the transaction key, so the split is stable across runs and a key's
copies never straddle the two sets.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmetrics.sources import storage

CATEGORICAL = ("country", "currency")
NUMERIC = ("cvv", "log_amount", "amount_missing", "hour", "weekday")
# One row in this many goes to the held-out set.
HOLDOUT_EVERY = 5


def features(df: DataFrame) -> DataFrame:
    """Model inputs derived from staged transaction columns."""
    amount = F.col("amount_usd")
    return df.withColumns({
        "country_key": F.coalesce(F.col("country"), F.lit("<null>")),
        "currency_key": F.coalesce(F.col("currency"), F.lit("<null>")),
        "cvv": F.col("cvv_provided").cast("double"),
        "log_amount": F.coalesce(F.log1p(F.abs(amount)), F.lit(0.0)),
        "amount_missing": amount.isNull().cast("double"),
        "hour": F.coalesce(F.hour("transaction_timestamp"), F.lit(0)).cast("double"),
        "weekday": F.coalesce(F.col("transaction_day_of_week"), F.lit(0)).cast("double"),
        "split": F.when(F.pmod(F.xxhash64(F.coalesce(F.col("external_ref"), F.lit(""))), F.lit(HOLDOUT_EVERY)) == 0,
                        F.lit("test")).otherwise(F.lit("train")),
    })


def _pipeline(reg: float) -> Pipeline:
    keys, indexes, vectors = ([f"{c}_{part}" for c in CATEGORICAL] for part in ("key", "idx", "vec"))
    return Pipeline(stages=[
        StringIndexer(inputCols=keys, outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=vectors, handleInvalid="keep"),
        VectorAssembler(inputCols=vectors + list(NUMERIC), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=reg,
                           elasticNetParam=0.0, standardization=True)])


def fit_and_score(rows: DataFrame, label: Column, keep: tuple[str, ...], score_name: str, reg: float = 0.01,
                  workdir: str | None = None) -> tuple[DataFrame, float]:
    """Fit on the labelled training rows, score every row, and return the scores with the held-out ROC AUC.

    ``label`` is NULL where the outcome is not known. The result has the columns
    ``keep``, the split and the score. With ``workdir`` (a shared folder) the
    prepared columns are written there once, so indexing, the optimizer's
    passes, evaluation and scoring read that table instead of the raw reports.
    """
    inputs = [f"{c}_key" for c in CATEGORICAL] + list(NUMERIC)
    prepared = features(rows).withColumn("label", label.cast("double")).select(*keep, *inputs, "split", "label")
    if workdir is not None:
        prepared = storage.materialize(prepared, f"{workdir}/prepared")
    known = prepared.where(F.col("label").isNotNull())
    model = _pipeline(reg).fit(known.where(F.col("split") == "train"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC").evaluate(
        model.transform(known.where(F.col("split") == "test")))
    scored = model.transform(prepared).withColumn(score_name, vector_to_array(F.col("probability"))[1])
    return scored.select(*keep, "split", score_name), auc


_KEPT = ("external_ref", "transaction_date", "country", "currency", "cvv_provided", "amount_usd")


def decline_propensity(staged: DataFrame, workdir: str | None = None) -> tuple[DataFrame, float]:
    """Probability that an attempt is accepted, for every attempt, learned from those that were ACCEPTED or DECLINED."""
    accepted = F.when(F.col("state").isin("ACCEPTED", "DECLINED"), F.col("state") == F.lit("ACCEPTED"))
    return fit_and_score(staged, accepted, (*_KEPT, "state"), "acceptance_probability", workdir=workdir)


def chargeback_risk(transactions: DataFrame, workdir: str | None = None) -> tuple[DataFrame, float]:
    """Chance that a payment is charged back, for every accepted one, learned from those with chargeback data."""
    known = F.when(~F.col("is_missing_chargeback_data"), F.col("is_chargeback"))
    return fit_and_score(transactions.where(F.col("is_accepted")), known, (*_KEPT, "is_chargeback"), "chargeback_risk", workdir=workdir)
