"""Analyst reports over the marts and the transaction view."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmetrics.functions.flags import ACCEPTED, DECLINED
from cardmetrics.functions.measures import pct
from cardmetrics.functions.rates import RATE_CURRENCIES
from cardmetrics.operators.common import keep_rows, repeat_rows
from cardmetrics.operators.marts import transaction_partials

NOTE_ACCEPTED = "Accepted - Missing Chargeback Data"
NOTE_DECLINED = "Declined - Missing Chargeback Data"
NOTE_UNKNOWN = "Unknown State"


def _date(value) -> F.Column:
    if isinstance(value, (_dt.date, str)):
        return F.lit(str(value)).cast("date")
    return value


def acceptance_rate_over_time(daily: DataFrame) -> DataFrame:
    """Daily acceptance rate with accepted, declined and total counts, oldest day first."""
    return daily.select(
        "transaction_date", "acceptance_rate_pct", "accepted_transactions",
        "declined_transactions", "total_transactions",
    ).orderBy(F.col("transaction_date").asc_nulls_last())


def declined_over_threshold(country: DataFrame, threshold: float = 25_000_000) -> DataFrame:
    """Country and currency pairs whose declined USD amount is strictly above ``threshold``.

    Each pair is judged on its own, not summed per country.
    """
    amount = F.col("total_declined_amount_usd")
    return country.where(amount > F.lit(float(threshold))).select(
        "country", "currency", "total_declined_amount_usd", "declined_transactions",
        "total_transactions", "decline_rate_pct",
        F.round(amount / F.lit(1_000_000.0), 2).alias("declined_amount_millions"),
    ).orderBy(amount.desc_nulls_last(), F.col("country").asc_nulls_last(), F.col("currency").asc_nulls_last())


def missing_chargebacks(unmatched: DataFrame) -> DataFrame:
    """Transactions without a chargeback record, newest day and largest amount first, with a status note."""
    note = (F.when(F.col("state") == F.lit(ACCEPTED), F.lit(NOTE_ACCEPTED))
            .when(F.col("state") == F.lit(DECLINED), F.lit(NOTE_DECLINED))
            .otherwise(F.lit(NOTE_UNKNOWN)))
    return unmatched.select(
        "external_ref", "transaction_timestamp", "transaction_date", "country", "currency",
        "state", "amount_usd", F.lit(True).alias("is_missing_chargeback_data"),
        note.alias("transaction_status_note"),
    ).orderBy(F.col("transaction_date").desc_nulls_last(), F.col("amount_usd").desc_nulls_last())


def top_countries_by_revenue(country: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pairs with the highest net revenue, ties broken by country then currency."""
    return country.select(
        "country", "currency", "total_net_revenue_usd", "acceptance_rate_pct", "chargeback_rate_pct",
    ).orderBy(F.col("total_net_revenue_usd").desc_nulls_last(), F.col("country").asc_nulls_last(),
              F.col("currency").asc_nulls_last()).limit(n)


def recent_daily_trend(daily: DataFrame, days: int = 30, as_of="2019-06-30") -> DataFrame:
    """Days on or after ``as_of - days`` (no upper bound), newest first."""
    since = F.date_sub(_date(as_of), days)
    return daily.where(F.col("transaction_date") >= since).select(
        "transaction_date", "total_transactions", "accepted_transactions",
        "daily_net_revenue_usd", "acceptance_rate_pct",
    ).orderBy(F.col("transaction_date").desc_nulls_last())


def top_chargeback_countries(country: DataFrame, n: int = 10) -> DataFrame:
    """Among pairs with a chargeback, the ``n`` with the highest chargeback rate."""
    return country.where(F.col("chargeback_transactions") > 0).select(
        "country", "currency", "chargeback_transactions", "total_net_revenue_usd", "chargeback_rate_pct",
    ).orderBy(F.col("chargeback_rate_pct").desc_nulls_last(), F.col("country").asc_nulls_last(),
              F.col("currency").asc_nulls_last()).limit(n)


def summary_between(summary: DataFrame, start="2019-01-01", end="2019-01-31") -> DataFrame:
    """Summary rows with a transaction date in ``[start, end]``, ordered by date, country, currency."""
    return summary.where(F.col("transaction_date").between(_date(start), _date(end))).select(
        "transaction_date", "country", "currency", "total_transactions", "accepted_transactions",
        "gross_revenue_usd", "net_revenue_usd", "acceptance_rate_pct",
    ).orderBy(F.col("transaction_date").asc_nulls_last(), F.col("country").asc_nulls_last(),
              F.col("currency").asc_nulls_last())


def currency_performance(country: DataFrame) -> DataFrame:
    """Per currency: countries using it, volumes, net revenue and unweighted mean pair rates."""
    return country.groupBy("currency").agg(
        F.count_distinct("country").cast("bigint").alias("countries_count"),
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("accepted_transactions").alias("total_accepted"),
        F.sum("total_net_revenue_usd").alias("total_revenue"),
        F.avg("acceptance_rate_pct").alias("avg_acceptance_rate"),
        F.avg("chargeback_rate_pct").alias("avg_chargeback_rate"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("currency").asc_nulls_last())


def period_metrics(daily: DataFrame, unit: str) -> DataFrame:
    """Daily mart rolled up to weeks (starting Monday) or months; the rate is the unweighted mean of days."""
    prefix = {"week": "weekly", "month": "monthly"}[unit]
    start = F.trunc(F.col("transaction_date"), unit).alias(f"{unit}_start")
    return daily.groupBy(start).agg(
        F.sum("total_transactions").alias(f"{prefix}_transactions"),
        F.sum("accepted_transactions").alias(f"{prefix}_accepted"),
        F.sum("daily_net_revenue_usd").alias(f"{prefix}_revenue"),
        F.avg("acceptance_rate_pct").alias("avg_acceptance_rate"),
    ).orderBy(F.col(f"{unit}_start").desc_nulls_last())


def weekly_metrics(daily: DataFrame) -> DataFrame:
    return period_metrics(daily, "week")


def monthly_metrics(daily: DataFrame) -> DataFrame:
    return period_metrics(daily, "month")


_SHOWN = ("external_ref", "transaction_date", "country", "currency", "state", "amount_usd")


def accepted_rows(staged: DataFrame) -> DataFrame:
    """The columns of accepted staged rows that the transaction reports need."""
    return staged.where(F.col("state") == F.lit(ACCEPTED)).select(*_SHOWN)


def latest_accepted(staged: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` staged rows from which ``accepted_transactions`` draws its ``n`` rows.

    Chargeback rows can only repeat a transaction, so no other row has to be joined with them.
    """
    return accepted_rows(staged).orderBy(
        F.col("transaction_date").desc_nulls_last(), F.col("amount_usd").desc_nulls_last(),
        F.col("external_ref").asc_nulls_last()).limit(n)


def accepted_transactions(transactions: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recent accepted transactions, largest first within a day, with a Yes/No chargeback label."""
    return transactions.where(F.col("state") == F.lit(ACCEPTED)).select(
        "external_ref", "transaction_date", "country", "currency", "state", "amount_usd", "is_chargeback",
        F.when(F.col("is_chargeback"), F.lit("Yes")).otherwise(F.lit("No")).alias("has_chargeback"),
    ).orderBy(F.col("transaction_date").desc_nulls_last(), F.col("amount_usd").desc_nulls_last(),
              F.col("external_ref").asc_nulls_last(), F.col("is_chargeback").asc()).limit(n)


def cvv_impact(weighted: DataFrame) -> DataFrame:
    """Acceptance with and without a card security code, per country."""
    parts = transaction_partials(weighted, ["country", "cvv_provided"])
    return parts.select(
        "country", "cvv_provided", F.col("total").alias("transaction_count"),
        F.col("accepted").alias("accepted_count"),
        pct(F.col("accepted"), F.col("total")).alias("acceptance_rate_pct"),
    ).orderBy(F.col("country").asc_nulls_last(), F.col("cvv_provided").asc())


def acceptance_rate_summary(daily: DataFrame) -> DataFrame:
    """Date range, number of days with transactions, and mean, lowest and highest daily rate."""
    days = daily.where(F.col("transaction_date").isNotNull())
    return days.agg(
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.avg("acceptance_rate_pct").alias("mean_rate_pct"),
        F.min("acceptance_rate_pct").alias("min_rate_pct"),
        F.max("acceptance_rate_pct").alias("max_rate_pct"),
    )


def day_of_week_acceptance(weighted: DataFrame) -> DataFrame:
    """Acceptance and decline rates by day of week (0 = Sunday), pooled over all rows of that weekday."""
    parts = transaction_partials(weighted, ["transaction_day_of_week"])
    return parts.select(
        "transaction_day_of_week", F.col("total").alias("total_transactions"),
        F.col("accepted").alias("accepted_transactions"), F.col("declined").alias("declined_transactions"),
        pct(F.col("accepted"), F.col("total")).alias("acceptance_rate_pct"),
        pct(F.col("declined"), F.col("total")).alias("decline_rate_pct"),
    ).orderBy(F.col("transaction_day_of_week").asc_nulls_last())


def rolling_acceptance_rate(daily: DataFrame, window_days: int = 7) -> DataFrame:
    """Trailing ``window_days`` calendar-day totals and acceptance rate (ratio of sums) for each day.

    Each day's totals are fanned out to the ``window_days`` dates whose window
    contains it and summed per date, so the work is spread by date instead of a
    single global window; days without transactions count as zero.
    """
    days = daily.where(F.col("transaction_date").isNotNull())
    spread = days.select(
        F.explode(F.sequence(F.col("transaction_date"),
                             F.date_add(F.col("transaction_date"), window_days - 1))).alias("window_end"),
        "transaction_date", "total_transactions", "accepted_transactions", "daily_net_revenue_usd",
    )
    windows = spread.groupBy("window_end").agg(
        F.sum("total_transactions").alias("window_transactions"),
        F.sum("accepted_transactions").alias("window_accepted"),
        F.sum("daily_net_revenue_usd").alias("window_net_revenue_usd"),
        F.bool_or(F.col("window_end") == F.col("transaction_date")).alias("has_transactions"),
    )
    return windows.where("has_transactions").select(
        F.col("window_end").alias("transaction_date"), "window_transactions", "window_accepted",
        "window_net_revenue_usd",
        pct(F.col("window_accepted"), F.col("window_transactions")).alias("window_acceptance_rate_pct"),
    ).orderBy("transaction_date")


def mart_rollup_consistency(daily: DataFrame, summary: DataFrame) -> DataFrame:
    """Per date, the daily mart's total and net revenue beside the summary mart rolled up by date."""
    rolled = summary.groupBy("transaction_date").agg(
        F.sum("total_transactions").alias("summary_total"),
        F.sum("net_revenue_usd").alias("summary_net"),
    )
    d = daily.select(F.col("transaction_date").alias("d_date"), F.col("total_transactions").alias("daily_total"),
                     F.col("daily_net_revenue_usd").alias("daily_net"))
    joined = d.join(rolled, d["d_date"].eqNullSafe(rolled["transaction_date"]), "full_outer")
    a, b = F.col("daily_net"), F.col("summary_net")
    nets_match = (a.isNull() & b.isNull()) | (
        F.abs(a - b) <= F.lit(1e-6) * F.greatest(F.abs(a), F.abs(b), F.lit(1e-300)))
    return joined.select(
        F.coalesce(F.col("d_date"), F.col("transaction_date")).alias("transaction_date"),
        "daily_total", "summary_total", "daily_net", "summary_net",
        F.coalesce((F.col("daily_total") == F.col("summary_total")) & nets_match, F.lit(False)).alias("matches"),
    ).orderBy(F.col("transaction_date").asc_nulls_last())


def metrics_rollup(weighted: DataFrame) -> DataFrame:
    """Counts, net revenue and acceptance rate per pair, per country and in total, told apart by ``level``."""
    pairs = transaction_partials(weighted, ["country", "currency"])
    rolled = pairs.rollup("country", "currency").agg(
        F.sum("total").alias("total_transactions"),
        F.sum("accepted").alias("accepted_transactions"),
        F.sum("net").alias("net_revenue_usd"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, F.lit("pair")).when(F.col("_gid") == 1, F.lit("country")).otherwise(F.lit("all"))
    return rolled.select(
        level.alias("level"), "country", "currency", "total_transactions", "accepted_transactions",
        "net_revenue_usd", pct(F.col("accepted_transactions"), F.col("total_transactions")).alias("acceptance_rate_pct"),
    )


# Buckets a country's rows are spread over before ranking when Spark cannot limit groups early.
_RANK_BUCKETS = 64


def largest_per_country(rows: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` rows with the largest ``amount_usd`` in each country, with their ``rank`` 1..n.

    For ``n`` up to Spark's window group limit threshold the plan keeps at most
    ``n`` rows per country in every task before the shuffle (a partial
    ``WindowGroupLimit``), so a hot country costs ``n`` rows per task. Beyond
    it, rows are ranked first within (country, random bucket) and the few
    survivors re-ranked per country, so no task sorts a whole hot country.
    """
    order = [F.col("amount_usd").desc(), F.col("external_ref").asc_nulls_last(),
             F.col("transaction_date").asc_nulls_last(), F.col("currency").asc_nulls_last()]
    threshold = int(rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if n > threshold:
        bucketed = rows.withColumn("_bucket", F.floor(F.rand(17) * _RANK_BUCKETS).cast("int"))
        local = bucketed.withColumn(
            "_r", F.row_number().over(Window.partitionBy("country", "_bucket").orderBy(*order)))
        rows = local.where(F.col("_r") <= n).drop("_bucket", "_r")
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("country").orderBy(*order)))
    return ranked.where(F.col("rank") <= n)


def largest_accepted(staged: DataFrame, n: int = 3) -> DataFrame:
    """The staged rows from which ``top_transactions_per_country`` draws: the ``n`` largest of each country.

    Chargeback rows can only repeat a transaction, so no other row has to be joined with them.
    """
    return largest_per_country(keep_rows(accepted_rows(staged), F.col("amount_usd").isNotNull()), n).drop("rank")


def top_transactions_per_country(transactions: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` largest accepted USD amounts in each country, ranked 1..n."""
    rows = keep_rows(transactions.select("country", "external_ref", "transaction_date", "currency", "amount_usd",
                                         "is_accepted"),
                     F.col("is_accepted") & F.col("amount_usd").isNotNull()).drop("is_accepted")
    return largest_per_country(rows, n).select(
        "country", F.col("rank").cast("int").alias("rank"), "external_ref", "transaction_date", "currency",
        "amount_usd")


def currency_mix_by_country(staged: DataFrame) -> DataFrame:
    """Share of each charged currency within each country's transactions, with its USD amount."""
    pairs = staged.groupBy("country", "currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount_usd").alias("usd_amount"),
    )
    country_total = F.sum("transactions").over(Window.partitionBy("country"))
    return pairs.select(
        "country", "currency", "transactions", country_total.alias("country_transactions"),
        pct(F.col("transactions"), country_total).alias("share_pct"), "usd_amount",
    )


def missing_chargeback_summary(weighted: DataFrame) -> DataFrame:
    """Transactions lacking chargeback data per country and state."""
    parts = transaction_partials(weighted, ["country", "state"])
    return parts.select(
        "country", "state", F.col("total").alias("transactions"), F.col("missing").alias("missing"),
        pct(F.col("missing"), F.col("total")).alias("missing_pct"),
        F.col("missing_amount").alias("missing_amount_usd"),
    )


def daily_rate_stats(staged: DataFrame) -> DataFrame:
    """Per day and extracted currency: rows carrying the rate, its lowest, highest and mean value."""
    rates = staged.where(F.col("transaction_date").isNotNull()).select(
        "transaction_date", *[F.col(f"{c.lower()}_rate").alias(c) for c in RATE_CURRENCIES])
    long = rates.unpivot("transaction_date", list(RATE_CURRENCIES), "rate_currency", "rate")
    return long.where(F.col("rate").isNotNull()).groupBy("transaction_date", "rate_currency").agg(
        F.count(F.lit(1)).alias("rows_with_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        # Exact decimal sum divided in double precision; a decimal average would round to 7 places.
        (F.sum("rate").cast("double") / F.count("rate")).alias("avg_rate"),
    )


def monthly_country_metrics(weighted: DataFrame) -> DataFrame:
    """Monthly volume, net revenue and pooled rates per country and currency."""
    month = F.trunc(F.col("transaction_date"), "month").alias("month_start")
    parts = transaction_partials(weighted.withColumn("month_start", month), ["month_start", "country", "currency"])
    return parts.select(
        "month_start", "country", "currency", F.col("total").alias("total_transactions"),
        F.col("accepted").alias("accepted_transactions"), F.col("chargebacks").alias("chargeback_transactions"),
        F.col("net").alias("net_revenue_usd"),
        pct(F.col("accepted"), F.col("total")).alias("acceptance_rate_pct"),
        pct(F.col("chargebacks"), F.col("accepted")).alias("chargeback_rate_pct"),
    )


def approx_amount_quantiles(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of accepted USD amounts per pair (rank error 1/accuracy)."""
    rows = keep_rows(transactions.select("country", "currency", "amount_usd", "is_accepted"),
                     F.col("is_accepted") & F.col("amount_usd").isNotNull())
    q = F.percentile_approx("amount_usd", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("country", "currency").agg(
        F.count(F.lit(1)).alias("accepted_rows"), q.alias("_q"),
    ).select("country", "currency", "accepted_rows",
             F.col("_q")[0].alias("p50_amount_usd"), F.col("_q")[1].alias("p90_amount_usd"),
             F.col("_q")[2].alias("p99_amount_usd"))


def approx_daily_distinct_keys(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, exact rows and a HyperLogLog++ estimate of distinct transaction keys."""
    return staged.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("external_ref", rsd).alias("approx_distinct_keys"),
    )


def chargebacks_on_unaccepted(weighted: DataFrame) -> DataFrame:
    """Transaction rows charged back although not accepted, one per charged-back chargeback row."""
    hits = weighted.where((F.col("cb_true") > 0) & ~F.col("is_accepted"))
    return repeat_rows(hits, F.col("cb_true"), "_copy").select(
        "external_ref", "transaction_date", "country", "currency", "state", "amount_usd")


def negative_accepted(staged: DataFrame) -> DataFrame:
    """Accepted staged rows with a negative amount, the only ones whose net revenue can exceed gross."""
    return keep_rows(accepted_rows(staged), F.col("amount_usd") < 0)


def net_exceeds_gross(transactions: DataFrame) -> DataFrame:
    """Transaction rows whose net revenue exceeds gross (accepted, charged back, negative amount)."""
    net, gross = F.col("net_revenue_usd"), F.col("gross_revenue_usd")
    cols = transactions.select(
        "external_ref", "state", "is_chargeback", "amount_usd", "gross_revenue_usd", "net_revenue_usd")
    return keep_rows(cols, net.isNotNull() & gross.isNotNull() & (net > gross))



def processor_comparison(weighted: DataFrame) -> DataFrame:
    """Per processor (``source``) and currency: volume, net revenue, and pooled acceptance and chargeback rates."""
    parts = transaction_partials(weighted, ["source", "currency"])
    return parts.select(
        "source", "currency", F.col("total").alias("total_transactions"),
        F.col("accepted").alias("accepted_transactions"), F.col("chargebacks").alias("chargeback_transactions"),
        F.col("net").alias("net_revenue_usd"),
        pct(F.col("accepted"), F.col("total")).alias("acceptance_rate_pct"),
        pct(F.col("chargebacks"), F.col("accepted")).alias("chargeback_rate_pct"),
    )


def weekly_country_metrics(weighted: DataFrame) -> DataFrame:
    """Weekly (Monday-start) volume, net revenue and pooled rates per country and currency."""
    week = F.trunc(F.col("transaction_date"), "week").alias("week_start")
    parts = transaction_partials(weighted.withColumn("week_start", week), ["week_start", "country", "currency"])
    return parts.select(
        "week_start", "country", "currency", F.col("total").alias("total_transactions"),
        F.col("accepted").alias("accepted_transactions"), F.col("chargebacks").alias("chargeback_transactions"),
        F.col("net").alias("net_revenue_usd"),
        pct(F.col("accepted"), F.col("total")).alias("acceptance_rate_pct"),
        pct(F.col("chargebacks"), F.col("accepted")).alias("chargeback_rate_pct"),
    )


def chargeback_latency(staged: DataFrame, good_notices: DataFrame) -> DataFrame:
    """Per country: transactions with a TRUE chargeback notice and the days from payment to the first such notice.

    Notices are reduced to one row per key (the first TRUE notice) before the
    join, so the acceptance rows are joined with a key set no larger than the
    notices themselves.
    """
    first_true = good_notices.where(F.col("chargeback") == F.lit("TRUE")).groupBy("external_ref").agg(
        F.min("received_at").alias("first_notice_at"))
    dated = staged.where(F.col("external_ref").isNotNull() & F.col("transaction_date").isNotNull()).select(
        "external_ref", "country", "transaction_date")
    joined = dated.join(first_true, "external_ref")
    days = F.date_diff(F.to_date(F.col("first_notice_at")), F.col("transaction_date"))
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("charged_back_transactions"),
        F.avg(days).alias("avg_days_to_notice"),
        F.min(days).cast("int").alias("min_days_to_notice"),
        F.max(days).cast("int").alias("max_days_to_notice"),
    )


def chargeback_exposure_by_week(staged: DataFrame, notices: DataFrame) -> DataFrame:
    """Accepted amounts later charged back, by the week of each transaction's first TRUE notice.

    Notices are reduced to one row per key before the join, so every repeated
    transaction counts once. Weeks start on Monday.
    """
    first = (notices.where((F.col("chargeback") == "TRUE") & F.col("external_ref").isNotNull())
             .groupBy("external_ref").agg(F.min("received_at").alias("noticed_at")))
    week = F.trunc(F.col("noticed_at").cast("date"), "week").alias("week_start")
    return (staged.where(F.col("state") == "ACCEPTED").select("external_ref", "amount_usd").join(first, "external_ref")
            .groupBy(week).agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount_usd").alias("at_risk_usd")))
