"""Jobs that learn acceptance and chargeback propensities and score transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmetrics.operators import learning
from cardmetrics.plans.inputs import Reports
from cardmetrics.sources import storage


def decline_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attempt with its learned acceptance probability and the model's held-out ROC AUC."""
    workdir = storage.run_folder(spark, "decline_propensity_model")
    scored, auc = learning.decline_propensity(Reports(spark, data_dir).staged_acceptance, workdir)
    return scored.withColumn("holdout_auc", F.lit(auc))


def chargeback_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted transaction with its learned chargeback risk and the model's held-out ROC AUC."""
    workdir = storage.run_folder(spark, "chargeback_risk_model")
    scored, auc = learning.chargeback_risk(Reports(spark, data_dir).transactions, workdir)
    return scored.withColumn("holdout_auc", F.lit(auc))
