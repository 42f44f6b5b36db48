"""Payments and kinds of payments that stand out from comparable ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmetrics.functions.flags import DECLINED, clean_text, is_state
from cardmetrics.operators.acceptance_changes import two_sample_z
from cardmetrics.operators.medians import weighted_median

#: Makes the median distance from the median comparable to a standard deviation.
TO_DEVIATION = 1.4826
SEGMENT = ("country", "currency", "source", "cvv_provided", "transaction_day_of_week")


def amount_counts(staged: DataFrame) -> DataFrame:
    """How many payments of each ``group``, a currency however it is spelled, have each amount; ``value`` is its logarithm."""
    usable = staged.where((F.col("amount") > 0) & F.col("currency").isNotNull())
    return (usable.groupBy(clean_text(F.col("currency")).alias("group"), "amount").agg(F.count(F.lit(1)).alias("rows"))
            .select("group", F.log(F.col("amount").cast("double")).alias("value"), "rows"))


def usual_amounts(counts: DataFrame, min_rows: int = 30) -> DataFrame:
    """Median ``middle`` and ``spread`` of the logarithms per group, without small groups and those that do not vary."""
    middles = weighted_median(counts, "group").where(F.col("rows") >= min_rows).select("group", F.col("median").alias("middle"))
    distances = counts.join(F.broadcast(middles), "group").select("group", F.abs(F.col("value") - F.col("middle")).alias("value"), "rows")
    spreads = weighted_median(distances, "group", 64).select("group", (F.col("median") * TO_DEVIATION).alias("spread"))
    return middles.join(spreads, "group").where(F.col("spread") > 0)


def outlier_amounts(staged: DataFrame, usual: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Payments over ``threshold`` deviations from the usual amount of their currency; ``usual`` has a row per currency."""
    rows = staged.where(F.col("amount") > 0).select(
        "external_ref", "transaction_date", "country", "currency", "state", "amount", "amount_usd",
        clean_text(F.col("currency")).alias("group"), F.log(F.col("amount").cast("double")).alias("value"))
    off = F.col("value") - F.col("middle")
    return rows.join(usual, "group").where(F.abs(off) > threshold * F.col("spread")).select(
        "external_ref", "transaction_date", "country", "currency", "state", "amount", "amount_usd",
        F.exp("middle").alias("usual_amount"), F.round(off / F.col("spread"), 6).alias("deviation"))


def segment_counts(staged: DataFrame) -> DataFrame:
    """Payments, declines and declined amounts of every combination of attribute values, ``level`` telling which count."""
    declined = is_state(F.col("state"), DECLINED)
    finest = staged.groupBy(*SEGMENT).agg(F.count(F.lit(1)).alias("n"), F.count_if(declined).alias("d"),
                                          F.sum(F.when(declined, F.col("amount_usd"))).alias("usd"))
    return finest.cube(*SEGMENT).agg(F.grouping_id().alias("level"), F.sum("n").alias("n"), F.sum("d").alias("d"), F.sum("usd").alias("usd"))


def decline_hotspots(segments: DataFrame, min_rows: int = 100, threshold: float = 3.0) -> DataFrame:
    """Segments declined clearly more often than those that differ from them in one attribute, whichever it is.

    ``segments`` comes from :func:`segment_counts` and should be stored. What a
    segment is compared with is the wider segment without that attribute, less the segment itself.
    """
    bit = {name: 1 << k for k, name in enumerate(reversed(SEGMENT))}
    holds = lambda name: F.col("level").bitwiseAND(F.lit(bit[name])) == 0
    large = segments.where(F.col("n") >= min_rows)
    without = F.array_compact(F.array(*(F.when(holds(name), F.lit(name)) for name in SEGMENT)))
    compared = large.withColumn("attributes", without).select("*", F.explode("attributes").alias("dropped"))
    wider = segments.select(F.col("level").alias("w_level"), F.col("n").alias("w_n"), F.col("d").alias("w_d"), *(F.col(x).alias(f"w_{x}") for x in SEGMENT))
    added = sum(F.when(F.col("dropped") == name, F.lit(bit[name])).otherwise(F.lit(0)) for name in SEGMENT)
    same = F.col("level") + added == F.col("w_level")
    for name in SEGMENT:
        same &= F.when(F.col("dropped") != name, F.col(name)).eqNullSafe(F.col(f"w_{name}"))
    z = two_sample_z(F.col("d"), F.col("n"), F.col("w_d") - F.col("d"), F.col("w_n") - F.col("n"))
    found = compared.join(wider, same).withColumn("z", z).groupBy("level", *SEGMENT).agg(
        F.first("attributes").alias("attributes"), F.first("n").alias("n"), F.first("d").alias("d"), F.first("usd").alias("usd"),
        F.min("z").alias("lowest"), F.count_if(F.col("z").isNull()).alias("undefined"))
    return found.where((F.col("undefined") == 0) & (F.col("lowest") >= threshold)).select(
        F.array_join("attributes", ",").alias("attributes"), *SEGMENT, F.col("n").alias("transactions"), F.col("d").alias("declined"),
        F.col("usd").alias("declined_usd"), F.round("lowest", 6).alias("lowest_z"))
