"""Jobs for the declared data checks, validation and reconciliation of the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmetrics.functions.flags import VALID_STATES
from cardmetrics.operators import marts, quality, reconcile
from cardmetrics.plans.inputs import Reports
from cardmetrics.sources import storage


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values in the declared unique columns of the models."""
    r = Reports(spark, data_dir)
    return quality.check_unique(r.overlap, r.daily)


def _stored_marts(r: Reports, job: str) -> dict[str, DataFrame]:
    """The three marts derived from one materialized (date, country, currency) table, for jobs checking several."""
    partials = storage.stored(marts.summary_partials(r.weighted), job)
    return {"daily_metrics": marts.daily_metrics_from(partials),
            "country_metrics": marts.country_metrics_from(partials),
            "payment_summary": marts.payment_summary_from(partials)}


def _acceptance_stats(r: Reports, values=VALID_STATES) -> DataFrame:
    """One pass over the staged acceptance rows: the NULL counts and the number of unaccepted states."""
    state = F.col("state")
    return r.staged_acceptance.agg(
        F.count_if(F.col("external_ref").isNull()).alias("external_ref"),
        F.count_if(F.col("transaction_timestamp").isNull()).alias("transaction_timestamp"),
        F.count_if(F.col("amount_usd").isNull()).alias("amount_usd"),
        F.count_distinct(F.when(state.isNotNull() & ~state.isin(list(values)), state)).alias("bad_states"),
    )


def _not_null_rows(r: Reports, stats: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    # A NULL key never matches a chargeback row, so each such acceptance row appears exactly once
    # in the transaction view: its NULL-key count equals the staged report's.
    acc = stats.select(
        F.col("external_ref").alias("stage_acceptance|external_ref"),
        F.col("transaction_timestamp").alias("stage_acceptance|transaction_timestamp"),
        F.col("amount_usd").alias("stage_acceptance|amount_usd"),
        F.col("external_ref").alias("payment_transactions|external_ref"),
    )
    parts = [
        acc.unpivot([], acc.columns, "_check", "null_rows"),
        r.chargeback_raw.agg(F.count_if(F.col("external_ref").isNull()).alias("null_rows")).select(
            F.lit("stage_chargebacks|external_ref").alias("_check"), "null_rows"),
        stored["payment_summary"].agg(F.count_if(F.col("transaction_date").isNull()).alias("null_rows")).select(
            F.lit("payment_summary|transaction_date").alias("_check"), "null_rows"),
        stored["country_metrics"].agg(F.count_if(F.col("country").isNull()).alias("null_rows")).select(
            F.lit("country_metrics|country").alias("_check"), "null_rows"),
        stored["daily_metrics"].agg(F.count_if(F.col("transaction_date").isNull()).alias("null_rows")).select(
            F.lit("daily_metrics|transaction_date").alias("_check"), "null_rows"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(F.split("_check", r"\|")[0].alias("model"), F.split("_check", r"\|")[1].alias("column_name"),
                      F.col("null_rows").cast("bigint").alias("null_rows"))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every declared not-null column (zero counts included)."""
    r = Reports(spark, data_dir)
    return _not_null_rows(r, _acceptance_stats(r), _stored_marts(r, "check_not_null"))


def check_accepted_values(spark: SparkSession, data_dir: str, values=VALID_STATES) -> DataFrame:
    """Transaction states outside the accepted set, with their counts."""
    return quality.check_accepted_values(Reports(spark, data_dir).staged_acceptance, values)


def check_accepted_range(spark: SparkSession, data_dir: str, low: float = 0, high: float = 100) -> DataFrame:
    """Summary and country mart rows with an acceptance rate outside ``[low, high]``."""
    r = Reports(spark, data_dir)
    return quality.check_accepted_range(r.summary, r.country, low, high)


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fifteen declared checks with their failure counts; one failing check never stops the others.

    Each report is read once for its statistics, the key checks share one
    join of per-key counts, and the mart checks run on marts derived from one
    materialized (date, country, currency) table.
    """
    r = Reports(spark, data_dir)
    stats = _acceptance_stats(r)
    stored = _stored_marts(r, "run_data_tests")
    ov = r.overlap.where(F.col("external_ref").isNotNull())
    tx_n = F.col("acc_n") * F.coalesce(F.col("cb_n"), F.lit(1))
    unique = ov.agg(
        F.count_if(F.col("acc_n") > 1).alias("stage_acceptance"),
        F.count_if(F.col("cb_n") > 1).alias("stage_chargebacks"),
        F.count_if(F.col("acc_n").isNotNull() & (tx_n > 1)).alias("payment_transactions"),
    ).unpivot([], ["stage_acceptance", "stage_chargebacks", "payment_transactions"], "model", "failures").select(
        "model", F.lit("external_ref").alias("column_name"), F.lit("unique").alias("check"), "failures")
    daily_unique = stored["daily_metrics"].where(F.col("transaction_date").isNotNull()).groupBy(
        "transaction_date").count().agg(F.count_if(F.col("count") > 1).alias("failures")).select(
        F.lit("daily_metrics").alias("model"), F.lit("transaction_date").alias("column_name"),
        F.lit("unique").alias("check"), "failures")
    not_null = _not_null_rows(r, stats, stored).select(
        "model", "column_name", F.lit("not_null").alias("check"), F.col("null_rows").alias("failures"))
    values = stats.select(F.lit("stage_acceptance").alias("model"), F.lit("state").alias("column_name"),
                          F.lit("accepted_values").alias("check"), F.col("bad_states").alias("failures"))
    ranges = [
        stored[model].agg(F.count_if(quality.out_of_range("acceptance_rate_pct", 0, 100)).alias("failures")).select(
            F.lit(model).alias("model"), F.lit("acceptance_rate_pct").alias("column_name"),
            F.lit("accepted_range").alias("check"), "failures")
        for model in ("payment_summary", "country_metrics")
    ]
    out = unique.unionByName(daily_unique).unionByName(not_null).unionByName(values)
    for part in ranges:
        out = out.unionByName(part)
    return out.select("model", "column_name", "check", F.col("failures").cast("bigint").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))


def validate_acceptance_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Split staged acceptance rows into a clean table and a quarantine with reasons; return the quarantine.

    The flagged rows are written once, as one table under ``target`` (default: a
    new folder in the session's shared one) with a partition ``clean=true`` and
    one ``clean=false``, so the two always make up the same input.
    """
    target = target or storage.run_folder(spark, "validate_acceptance_report")
    staged = Reports(spark, data_dir).staged_acceptance
    repeated = storage.materialize(quality.repeated_keys(staged), f"{target}/_repeated_keys")
    flagged = quality.validate_staged_acceptance(staged, repeated, repeated.count())
    storage.publish(flagged.withColumn("clean", F.size("reasons") == 0), f"{target}/validated", ["clean"], one_task_each=False)
    validated = storage.read_table(spark, f"{target}/validated")
    return validated.where(~F.col("clean")).select("external_ref", "ref", "transaction_date", "reasons")


def invalid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance rows whose rates cannot convert the amount, with the problem found."""
    return reconcile.invalid_rates(Reports(spark, data_dir).acceptance_raw)


def chargeback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row reconciling row and key counts of the two reports."""
    return reconcile.chargeback_coverage(Reports(spark, data_dir).overlap)


def orphan_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chargeback rows whose key no transaction carries."""
    r = Reports(spark, data_dir)
    return reconcile.orphan_chargebacks(r.chargeback_raw, r.acceptance_raw)


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values, range and longest value of every raw acceptance column."""
    return reconcile.profile(Reports(spark, data_dir).acceptance_raw)


def dedupe_acceptance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct acceptance rows with copy counts and a flag for keys with conflicting versions."""
    return reconcile.dedupe_acceptance_report(Reports(spark, data_dir).acceptance_raw)
