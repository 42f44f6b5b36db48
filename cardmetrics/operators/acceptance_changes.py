"""Where and why acceptance rates change: sudden departures, and mix against rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmetrics.functions.flags import ACCEPTED, is_state


def two_sample_z(hits: Column, rows: Column, other_hits: Column, other_rows: Column) -> Column:
    """The two-proportion z statistic; NULL when all or none of the rows are hits, or when one side has no rows."""
    hits, rows, other_hits, other_rows = (x.cast("double") for x in (hits, rows, other_hits, other_rows))
    pooled = F.try_divide(hits + other_hits, rows + other_rows)
    spread = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), rows) + F.try_divide(F.lit(1.0), other_rows)))
    return F.try_divide(F.try_divide(hits, rows) - F.try_divide(other_hits, other_rows), spread)


def acceptance_rate_anomalies(staged: DataFrame, days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Each country's days beside its own last ``days`` calendar days, flagged where the rates differ sharply.

    Days without rows in the country or in its baseline are left out. The
    rows are first counted per country and day, so a window holds at most one row per day.
    """
    counts = staged.where(F.col("transaction_date").isNotNull()).groupBy("country", "transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(is_state(F.col("state"), ACCEPTED)).alias("accepted"))
    before = Window.partitionBy("country").orderBy(F.unix_date("transaction_date")).rangeBetween(-days, -1)
    beside = counts.withColumns({f"baseline_{c}": F.sum(c).over(before) for c in ("transactions", "accepted")})
    z = two_sample_z(*(F.col(c) for c in ("accepted", "transactions", "baseline_accepted", "baseline_transactions")))
    return (beside.where(F.col("baseline_transactions") > 0).withColumn("z_score", F.round(z, 6))
            .select("country", "transaction_date", "transactions", "accepted", "baseline_transactions", "baseline_accepted",
                    "z_score", F.coalesce(F.abs("z_score") >= threshold, F.lit(False)).alias("is_anomaly")))


def acceptance_change_drivers(monthly: DataFrame) -> DataFrame:
    """Each month's change in acceptance rate, split by country and currency into a mix and a rate effect.

    ``monthly`` holds ``total_transactions`` and ``acceptance_rate_pct`` per
    ``month_start``, ``country`` and ``currency``. A pair that only one of the two
    months has shifts the mix alone. Months whose calendar predecessor has no rows are left out.
    """
    pairs = monthly.where(F.col("month_start").isNotNull()).select(
        "month_start", "country", "currency", F.col("total_transactions").alias("n"), F.col("acceptance_rate_pct").alias("r"))
    months = pairs.groupBy("month_start").agg(F.sum("n").alias("all_n"), (F.sum(F.col("n") * F.col("r")) / F.sum("n")).alias("all_r"))
    shares = pairs.join(F.broadcast(months), "month_start").select("*", (F.col("n") / F.col("all_n")).alias("s"))
    # Each row serves its own month (1) and the one that follows (0).
    next_month = F.add_months("month_start", 1)
    both = shares.withColumn("at", F.lit(1)).union(shares.withColumn("month_start", next_month).withColumn("at", F.lit(0)))
    side = lambda name, at: F.max(F.when(F.col("at") == at, F.col(name))).alias(f"{name}{at}")
    compared = both.groupBy("month_start", "country", "currency").agg(*(side(name, at) for name in ("s", "r") for at in (0, 1)))
    earlier = months.select(next_month.alias("month_start"), F.col("all_r").alias("all_r0"))
    compared = compared.join(F.broadcast(months.select("month_start").join(earlier, "month_start")), "month_start")
    s0, s1 = (F.coalesce(f"s{at}", F.lit(0.0)) for at in (0, 1))
    r0 = F.coalesce("r0", "r1")
    return compared.select(
        "month_start", "country", "currency", F.round((s1 - s0) * (r0 - F.col("all_r0")), 6).alias("mix_effect"),
        F.round(F.coalesce(s1 * (F.col("r1") - r0), F.lit(0.0)), 6).alias("rate_effect"))
