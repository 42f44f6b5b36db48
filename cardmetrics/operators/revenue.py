"""How reported net revenue moves when later deliveries arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmetrics.functions.flags import ACCEPTED
from cardmetrics.operators.common import filter_by_keys, flag_keys
from cardmetrics.operators.deliveries import apply_winners
from cardmetrics.operators.marts import transaction_partials
from cardmetrics.operators.staging import stage_acceptance, stage_chargebacks
from cardmetrics.operators.transactions import weighted_transactions
from cardmetrics.sources.reports import ACCEPTANCE_COLUMNS, CHARGEBACK_COLUMNS


def net_by_date(acceptance: DataFrame, chargebacks: DataFrame, known: DataFrame | None = None, known_count: int | None = None,
                by_end: Column | None = None) -> DataFrame:
    """Net revenue (``net``) per ``transaction_date`` and per ``late``: whether the key is missing from ``known``.

    With ``by_end`` it is also divided by that value of the transactions, as ``end``.
    """
    weighted = weighted_transactions(stage_acceptance(acceptance), stage_chargebacks(chargebacks))
    if known is None:
        weighted = weighted.withColumn("late", F.lit(False))
    else:
        weighted = flag_keys(weighted, known, "external_ref", "known", known_count).withColumn(
            "late", ~F.col("known") & F.col("external_ref").isNotNull())
    keys = ["transaction_date", "late"]
    if by_end is not None:
        weighted, keys = weighted.withColumn("end", by_end), [*keys, "end"]
    return transaction_partials(weighted, keys).select(*keys, F.coalesce("net", F.lit(0.0)).alias("net"))


def restatement_bridge(acceptance: DataFrame, chargebacks: DataFrame, restated: DataFrame, noticed: DataFrame,
                       restated_count: int | None = None, noticed_count: int | None = None) -> DataFrame:
    """Per payment date, reported net revenue, what later deliveries changed and why, and the current figure.

    ``restated`` and ``noticed`` are the winning rows of the acceptance and chargeback
    deliveries. All reported revenue is added up once; the changes come only
    from the transactions that a delivery names, taken before the deliveries,
    with the chargeback notices, and with the restatements too.
    """
    keys = restated.select("external_ref").union(noticed.select("external_ref")).distinct()
    count = None if restated_count is None or noticed_count is None else restated_count + noticed_count
    named = filter_by_keys(acceptance, keys, "external_ref", "left_semi", count)
    marked = filter_by_keys(chargebacks, keys, "external_ref", "left_semi", count)
    marked_now = apply_winners(marked, noticed, CHARGEBACK_COLUMNS, noticed_count)
    named_now = apply_winners(named, restated, ACCEPTANCE_COLUMNS, restated_count)
    parts = {"reported": net_by_date(acceptance, chargebacks), "before": net_by_date(named, marked), "noticed": net_by_date(named, marked_now),
             "now": net_by_date(named_now, marked_now, named.select("external_ref").distinct(), count)}
    every = None
    for name, part in parts.items():
        part = part.withColumn("part", F.when(F.col("late"), F.lit("late")).otherwise(F.lit(name)))
        every = part if every is None else every.unionByName(part)
    total = lambda name: F.coalesce(F.sum(F.when(F.col("part") == name, F.col("net"))), F.lit(0.0))
    sums = every.groupBy("transaction_date").agg(*[total(name).alias(name) for name in (*parts, "late")])
    cents = lambda amount, name: F.round(amount, 2).alias(name)
    reported, before, noticed_net, now, late = (F.col(name) for name in (*parts, "late"))
    return sums.select(
        "transaction_date", cents(reported, "reported_net_usd"), cents(noticed_net - before, "chargeback_change_usd"),
        cents(now - noticed_net, "restated_change_usd"), cents(late, "late_transactions_usd"),
        cents(reported - before + now + late, "current_net_usd"))


def currency_effect_on_revenue(clean: DataFrame) -> DataFrame:
    """Each month's change in net revenue per currency, split into sales and exchange rates.

    ``clean`` comes from the clean payments. Sales are in the currency itself;
    a month's rate is the median of those its payments list, or that of the
    month it is compared with if they list none. Months without payments in the
    calendar month before are left out.
    """
    dated = clean.where(F.col("transaction_timestamp").isNotNull() & F.col("currency").isNotNull()).withColumn(
        "month_start", F.trunc("transaction_timestamp", "month"))
    sold = (F.col("state") == ACCEPTED) & ~F.coalesce(F.col("is_chargeback"), F.lit(False))
    months = dated.groupBy("month_start", "currency").agg(
        F.coalesce(F.sum(F.when(sold, F.col("amount"))).cast("double"), F.lit(0.0)).alias("l"), F.median(F.col("own_rate").cast("double")).alias("r"))
    months = months.withColumn("r", F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.col("r")))
    later = months.withColumn("month_start", F.add_months("month_start", 1))
    # Each row serves its own month (1) and the one that follows (0); a month without any rows on one side is dropped.
    both = months.withColumn("at", F.lit(1)).union(later.withColumn("at", F.lit(0)))
    side = lambda name, at: F.max(F.when(F.col("at") == at, F.col(name)))
    pairs = both.groupBy("month_start", "currency").agg(*(side(name, at).alias(f"{name}{at}") for name in "lr" for at in (0, 1)))
    compared = both.groupBy("month_start").agg(F.count_distinct("at").alias("sides")).where("sides = 2")
    l0, l1 = (F.coalesce(f"l{at}", F.lit(0.0)) for at in (0, 1))
    r0, r1 = F.coalesce("r0", "r1"), F.coalesce("r1", "r0")
    cents = lambda amount, name: F.round(amount, 2).alias(name)
    return pairs.join(F.broadcast(compared), "month_start", "left_semi").where(r0.isNotNull()).select(
        "month_start", "currency", cents(l0 / r0, "previous_usd"), cents(l1 / r1, "current_usd"),
        cents((l1 - l0) / r0, "sales_effect_usd"), cents(l1 / r1 - l1 / r0, "rate_effect_usd"))
