"""Declared data checks and row validation.

Each check returns its violations as rows; an empty result passes. Uniqueness is
always checked on per-key counts built with map-side partial aggregation, so a
key repeated on a third of the rows costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmetrics.functions.flags import VALID_STATES
from cardmetrics.operators.common import flag_keys


def key_counts(df: DataFrame, key: str = "external_ref", name: str = "n") -> DataFrame:
    """Rows per key, NULL keys included as one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def key_overlap(acceptance: DataFrame, chargebacks: DataFrame, key: str = "external_ref") -> DataFrame:
    """Per key of either report: ``acc_n`` and ``cb_n`` rows (NULL when absent); the NULL key is one row."""
    a = key_counts(acceptance.select(key), key, "acc_n")
    c = key_counts(chargebacks.select(key), key, "cb_n").withColumnRenamed(key, "_cb_key")
    joined = a.join(c, a[key].eqNullSafe(c["_cb_key"]), "full_outer")
    return joined.select(F.coalesce(F.col(key), F.col("_cb_key")).alias(key), "acc_n", "cb_n")


def check_unique(overlap: DataFrame, daily: DataFrame) -> DataFrame:
    """Repeated non-NULL values of the declared unique columns, with their counts.

    Covers the staged acceptance key, the staged chargeback key, the transaction
    view's key (a key with ``a`` acceptance rows and ``c`` chargeback rows occurs
    ``a * max(c, 1)`` times there) and the daily mart's date.
    """
    keyed = overlap.where(F.col("external_ref").isNotNull())
    tx_n = F.col("acc_n") * F.coalesce(F.col("cb_n"), F.lit(1))

    def rows(model, n, where):
        return keyed.where(where).select(F.lit(model).alias("model"), F.lit("external_ref").alias("column_name"),
                                         F.col("external_ref").alias("value"), n.cast("bigint").alias("occurrences"))

    dates = daily.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date").count().where("count > 1")
    return (
        rows("stage_acceptance", F.col("acc_n"), F.col("acc_n") > 1)
        .unionByName(rows("stage_chargebacks", F.col("cb_n"), F.col("cb_n") > 1))
        .unionByName(rows("payment_transactions", tx_n, F.col("acc_n").isNotNull() & (tx_n > 1)))
        .unionByName(dates.select(F.lit("daily_metrics").alias("model"), F.lit("transaction_date").alias("column_name"),
                                  F.date_format("transaction_date", "yyyy-MM-dd").alias("value"),
                                  F.col("count").cast("bigint").alias("occurrences")))
    )


def null_counts(df: DataFrame, model: str, columns) -> DataFrame:
    """One row per column: how many of ``df``'s rows hold NULL there, computed in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.unpivot([], list(columns), "column_name", "null_rows").select(
        F.lit(model).alias("model"), "column_name", F.col("null_rows").cast("bigint"))


def check_accepted_values(staged: DataFrame, values=VALID_STATES, column: str = "state") -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact text) with their row counts."""
    return staged.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values))).groupBy(column).agg(
        F.count(F.lit(1)).alias("occurrences"))


def out_of_range(column: str, low: float, high: float) -> Column:
    c = F.col(column)
    return c.isNotNull() & ((c < F.lit(low)) | (c > F.lit(high)))


def check_accepted_range(summary: DataFrame, country: DataFrame, low: float = 0, high: float = 100) -> DataFrame:
    """Mart rows whose non-NULL acceptance rate lies outside ``[low, high]``."""
    s = summary.where(out_of_range("acceptance_rate_pct", low, high)).select(
        F.lit("payment_summary").alias("model"), "transaction_date", "country", "currency", "acceptance_rate_pct")
    c = country.where(out_of_range("acceptance_rate_pct", low, high)).select(
        F.lit("country_metrics").alias("model"), F.lit(None).cast("date").alias("transaction_date"),
        "country", "currency", "acceptance_rate_pct")
    return s.unionByName(c)


# Reasons a staged acceptance row is quarantined, in reporting order.
VALIDATION_REASONS = ("null_key", "repeated_key", "null_timestamp", "bad_state", "null_amount_usd")


def repeated_keys(staged: DataFrame) -> DataFrame:
    """Distinct non-NULL keys carried by more than one row."""
    return (key_counts(staged.where(F.col("external_ref").isNotNull()).select("external_ref"))
            .where(F.col("n") > 1).select("external_ref"))


def validate_staged_acceptance(staged: DataFrame, repeated: DataFrame | None = None,
                               repeated_count: int | None = None) -> DataFrame:
    """Staged acceptance rows with ``reasons``, the declared rules each row breaks (empty when clean).

    ``repeated`` (keys on more than one row) may be passed in materialized, with
    its size, so that a small set is broadcast instead of shuffling every row.
    """
    if repeated is None:
        repeated = repeated_keys(staged)
    flagged = flag_keys(staged, repeated, "external_ref", "_repeated", repeated_count)
    checks = {
        "null_key": F.col("external_ref").isNull(),
        "repeated_key": F.col("_repeated"),
        "null_timestamp": F.col("transaction_timestamp").isNull(),
        "bad_state": F.col("state").isNotNull() & ~F.col("state").isin(list(VALID_STATES)),
        "null_amount_usd": F.col("amount_usd").isNull(),
    }
    reasons = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in VALIDATION_REASONS]), lambda x: x.isNotNull())
    return flagged.withColumn("reasons", reasons).drop("_repeated")
