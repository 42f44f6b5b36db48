"""Reconciling and profiling the raw reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmetrics.functions import rates as R
from cardmetrics.functions.flags import exact_flag
from cardmetrics.operators.common import flag_keys, keep_rows
from cardmetrics.sources.reports import ACCEPTANCE_COLUMNS


def chargeback_coverage(overlap: DataFrame) -> DataFrame:
    """One row reconciling the two reports from their per-key counts (see ``key_overlap``)."""
    k = F.col("external_ref")
    a, c = F.col("acc_n"), F.col("cb_n")
    keyed = k.isNotNull()
    return overlap.agg(
        F.coalesce(F.sum(a), F.lit(0)).cast("bigint").alias("acceptance_rows"),
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias("chargeback_rows"),
        F.coalesce(F.sum(F.when(k.isNull(), a)), F.lit(0)).cast("bigint").alias("acceptance_null_keys"),
        F.coalesce(F.sum(F.when(k.isNull(), c)), F.lit(0)).cast("bigint").alias("chargeback_null_keys"),
        F.count_if(keyed & a.isNotNull()).alias("acceptance_keys"),
        F.count_if(keyed & c.isNotNull()).alias("chargeback_keys"),
        F.count_if(keyed & (a > 1)).alias("acceptance_repeated_keys"),
        F.count_if(keyed & (c > 1)).alias("chargeback_repeated_keys"),
        F.count_if(keyed & a.isNotNull() & c.isNotNull()).alias("matched_keys"),
        F.count_if(keyed & a.isNotNull() & c.isNull()).alias("acceptance_only_keys"),
        F.count_if(keyed & a.isNull() & c.isNotNull()).alias("chargeback_only_keys"),
    )


def orphan_chargebacks(chargebacks_raw: DataFrame, acceptance_raw: DataFrame) -> DataFrame:
    """Chargeback rows with a non-NULL key that no acceptance row carries, as given plus ``is_chargeback``."""
    keys = acceptance_raw.select("external_ref").where(F.col("external_ref").isNotNull()).distinct()
    orphans = chargebacks_raw.where(F.col("external_ref").isNotNull()).join(keys, "external_ref", "left_anti")
    return orphans.select("external_ref", "status", "source", "chargeback",
                          exact_flag(F.col("chargeback")).alias("is_chargeback"))


def profile(df: DataFrame, columns=None) -> DataFrame:
    """Per text column: rows, NULLs, distinct values, code-point min and max, and the longest value's length.

    The table is unpivoted to (column, value) pairs and aggregated twice: first
    per distinct value (partial aggregation folds repeats map-side), then per
    column. That is one shuffle of distinct values for all columns together.
    """
    columns = list(columns or df.columns)
    pairs = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max(F.length("value")).cast("bigint").alias("max_length"),
    )
    # An empty table has no pairs, but still one row per column.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").fillna(0, ["rows", "null_count", "distinct_count"])


def dedupe_acceptance_report(raw: DataFrame, conflicting_keys: DataFrame | None = None,
                             conflicting_count: int | None = None) -> DataFrame:
    """Distinct acceptance rows with their number of copies, flagging keys that keep conflicting versions.

    The conflicting keys come from the distinct rows themselves, so by default
    the distinct rows are joined back with them by key in the same plan;
    callers holding a materialized key set can pass it with its size to have a
    small set broadcast instead.
    """
    cols = list(ACCEPTANCE_COLUMNS)
    distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    if conflicting_keys is None:
        conflicting_keys = conflicted_keys(distinct_rows)
    flagged = flag_keys(distinct_rows, conflicting_keys, "external_ref", "conflicting", conflicting_count)
    return flagged.select(*cols, "copies", "conflicting")


def conflicted_keys(distinct_rows: DataFrame) -> DataFrame:
    """Non-NULL keys that carry more than one distinct version of a row."""
    return (distinct_rows.where(F.col("external_ref").isNotNull()).groupBy("external_ref")
            .agg(F.count(F.lit(1)).alias("_versions")).where(F.col("_versions") > 1).select("external_ref"))


def invalid_rates(raw: DataFrame) -> DataFrame:
    """Acceptance rows whose rates cannot convert the amount to US dollars, with the first problem found.

    The needed rate is the currency's own for EUR, GBP, CAD and MXN, none for
    USD, and the USD rate for anything else (NULL currency too).
    """
    currency = F.col("currency")
    needed = (F.when(currency == F.lit("USD"), F.lit(None).cast("string"))
              .when(currency.isin(list(R.CONVERTED_CURRENCIES)), currency)
              .otherwise(F.lit("USD")))
    rows = raw.where(~F.coalesce(currency == F.lit("USD"), F.lit(False))).select(
        "external_ref", "currency", "rates", R.parse_one_object(F.col("rates")).alias("_map"), needed.alias("_key"))
    value = F.try_element_at(F.col("_map"), F.col("_key"))
    problem = (F.when(F.col("rates").isNull(), F.lit("null_rates"))
               .when(F.col("_map").isNull(), F.lit("malformed"))
               .when(value.isNull(), F.lit("missing_rate"))
               .when(~R.is_numeric_text(value), F.lit("non_numeric"))
               .when(value.try_cast(R.RATE_TYPE) == F.lit(0), F.lit("zero_rate")))
    found = rows.select("external_ref", "currency", "rates", problem.alias("problem"))
    return keep_rows(found, F.col("problem").isNotNull())
