"""The three metric marts, built from one pre-aggregation.

``transaction_partials`` aggregates weighted transactions to any grain with
additive partial measures (sums, counts, minima, maxima). The marts roll those
partials up and turn them into means and percentages, so all three marts can be
computed from one small (date, country, currency) table: the big input is
scanned, joined and shuffled once, and every later step touches only the
pre-aggregated rows.

Chargeback multiplicity is applied as weights: a transaction matched by k
chargeback rows counts k times, but no copy is generated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmetrics.functions.measures import mean, pct

SUMMARY_GRAIN = ("transaction_date", "country", "currency")

# How each partial measure combines when partials are rolled up to a coarser grain.
PARTIAL_ROLLUP = {
    "total": F.sum, "accepted": F.sum, "declined": F.sum, "chargebacks": F.sum,
    "gross": F.sum, "net": F.sum, "cb_amount": F.sum, "declined_amount": F.sum,
    "acc_amt_sum": F.sum, "acc_amt_n": F.sum, "amt_sum": F.sum, "amt_n": F.sum,
    "acc_min": F.min, "acc_max": F.max, "cvv_n": F.sum, "cvv_acc": F.sum,
    "missing": F.sum, "missing_amount": F.sum, "first_date": F.min, "last_date": F.max,
}


def _partial_exprs() -> dict[str, Column]:
    w = F.coalesce(F.col("cb_rows"), F.lit(1)).cast("bigint")
    t = F.coalesce(F.col("cb_true"), F.lit(0)).cast("bigint")
    f = w - t
    acc, dec = F.col("is_accepted"), F.col("is_declined")
    amt = F.col("amount_usd")
    zero = F.lit(0.0)
    none = F.lit(0).cast("bigint")
    # Net revenue of the w copies: f uncharged copies carry the amount, t carry 0.0.
    net = F.when(~acc | (f == 0), zero).when(amt.isNull(), F.when(t > 0, zero)).otherwise(f * amt)
    # Chargeback amount of the copies: t charged copies carry the amount, f carry 0.0.
    cb_amount = F.when(t == 0, zero).when(amt.isNull(), F.when(f > 0, zero)).otherwise(t * amt)
    missing = F.col("cb_rows").isNull()
    return {
        "total": F.sum(w),
        "accepted": F.sum(F.when(acc, w).otherwise(none)),
        "declined": F.sum(F.when(dec, w).otherwise(none)),
        "chargebacks": F.sum(t),
        "gross": F.sum(F.when(acc, w * amt).otherwise(zero)),
        "net": F.sum(net),
        "cb_amount": F.sum(cb_amount),
        "declined_amount": F.sum(F.when(dec, w * amt).otherwise(zero)),
        "acc_amt_sum": F.sum(F.when(acc, w * amt)),
        "acc_amt_n": F.sum(F.when(acc & amt.isNotNull(), w).otherwise(none)),
        "amt_sum": F.sum(w * amt),
        "amt_n": F.sum(F.when(amt.isNotNull(), w).otherwise(none)),
        "acc_min": F.min(F.when(acc, amt)),
        "acc_max": F.max(F.when(acc, amt)),
        "cvv_n": F.sum(F.when(F.col("cvv_provided"), w).otherwise(none)),
        "cvv_acc": F.sum(F.when(F.col("cvv_provided") & acc, w).otherwise(none)),
        "missing": F.sum(F.when(missing, F.lit(1)).otherwise(F.lit(0))).cast("bigint"),
        "missing_amount": F.sum(F.when(missing, amt)),
        "first_date": F.min("transaction_date"),
        "last_date": F.max("transaction_date"),
    }


def transaction_partials(weighted: DataFrame, keys) -> DataFrame:
    """Additive partial measures of weighted transactions per ``keys`` (NULL is a group of its own)."""
    exprs = _partial_exprs()
    return weighted.groupBy(*keys).agg(*[e.alias(n) for n, e in exprs.items()])


def rollup_partials(partials: DataFrame, keys, extra=()) -> DataFrame:
    """Combine partial measures to the coarser grain ``keys``; ``extra`` adds more aggregates."""
    return partials.groupBy(*keys).agg(
        *[PARTIAL_ROLLUP[name](name).alias(name) for name in PARTIAL_ROLLUP], *extra)


def _common_measures(gross_name: str, net_name: str, cb_name: str) -> list[Column]:
    return [
        F.col("total").alias("total_transactions"),
        F.col("accepted").alias("accepted_transactions"),
        F.col("declined").alias("declined_transactions"),
        F.col("chargebacks").alias("chargeback_transactions"),
        F.col("gross").alias(gross_name),
        F.col("net").alias(net_name),
        F.col("cb_amount").alias(cb_name),
    ]


def daily_metrics_from(partials: DataFrame) -> DataFrame:
    """Daily mart from partials at a grain that includes date, country and currency."""
    # Exact distinct counts as set sizes: the partials hold at most a few hundred pairs per day, so the
    # sets stay small, and this needs one aggregation instead of the expand-and-regroup of two distincts.
    daily = rollup_partials(partials, ["transaction_date"], extra=(
        F.size(F.collect_set("country")).alias("unique_countries"),
        F.size(F.collect_set("currency")).alias("unique_currencies"),
    ))
    return daily.select(
        "transaction_date",
        *_common_measures("daily_gross_revenue_usd", "daily_net_revenue_usd", "daily_chargeback_amount_usd"),
        mean(F.col("acc_amt_sum"), F.col("acc_amt_n")).alias("avg_accepted_amount_usd"),
        mean(F.col("amt_sum"), F.col("amt_n")).alias("avg_transaction_amount_usd"),
        pct(F.col("accepted"), F.col("total")).alias("acceptance_rate_pct"),
        pct(F.col("declined"), F.col("total")).alias("decline_rate_pct"),
        pct(F.col("chargebacks"), F.col("accepted")).alias("chargeback_rate_pct"),
        F.col("unique_countries").cast("bigint").alias("unique_countries"),
        F.col("unique_currencies").cast("bigint").alias("unique_currencies"),
    )


def country_metrics_from(partials: DataFrame) -> DataFrame:
    """Country mart from partials at a grain that includes country and currency."""
    pairs = rollup_partials(partials, ["country", "currency"])
    return pairs.select(
        "country", "currency",
        *_common_measures("total_gross_revenue_usd", "total_net_revenue_usd", "total_chargeback_amount_usd"),
        F.col("declined_amount").alias("total_declined_amount_usd"),
        mean(F.col("acc_amt_sum"), F.col("acc_amt_n")).alias("avg_accepted_amount_usd"),
        mean(F.col("amt_sum"), F.col("amt_n")).alias("avg_transaction_amount_usd"),
        F.col("acc_min").alias("min_accepted_amount_usd"),
        F.col("acc_max").alias("max_accepted_amount_usd"),
        pct(F.col("accepted"), F.col("total")).alias("acceptance_rate_pct"),
        pct(F.col("declined"), F.col("total")).alias("decline_rate_pct"),
        pct(F.col("chargebacks"), F.col("accepted")).alias("chargeback_rate_pct"),
        F.col("cvv_n").alias("transactions_with_cvv"),
        pct(F.col("cvv_acc"), F.col("cvv_n")).alias("cvv_acceptance_rate_pct"),
        F.col("first_date").alias("first_transaction_date"),
        F.col("last_date").alias("last_transaction_date"),
    )


def payment_summary_from(partials: DataFrame) -> DataFrame:
    """Summary mart from partials at exactly the (date, country, currency) grain."""
    return partials.select(
        *SUMMARY_GRAIN,
        *_common_measures("gross_revenue_usd", "net_revenue_usd", "chargeback_amount_usd"),
        mean(F.col("acc_amt_sum"), F.col("acc_amt_n")).alias("avg_accepted_amount_usd"),
        mean(F.col("amt_sum"), F.col("amt_n")).alias("avg_transaction_amount_usd"),
        pct(F.col("accepted"), F.col("total")).alias("acceptance_rate_pct"),
        pct(F.col("chargebacks"), F.col("accepted")).alias("chargeback_rate_pct"),
    )


def summary_partials(weighted: DataFrame) -> DataFrame:
    return transaction_partials(weighted, SUMMARY_GRAIN)


def daily_metrics(weighted: DataFrame) -> DataFrame:
    """Counts, revenue, chargeback amounts, averages, rates and diversity per transaction date."""
    return daily_metrics_from(summary_partials(weighted))


def country_metrics(weighted: DataFrame) -> DataFrame:
    """Volume, revenue, declines, amount statistics, rates, CVV effect and date span per country and currency."""
    return country_metrics_from(transaction_partials(weighted, ["country", "currency"]))


def payment_summary(weighted: DataFrame) -> DataFrame:
    """Daily counts, revenue, averages and acceptance and chargeback rates per date, country and currency."""
    return payment_summary_from(summary_partials(weighted))
