"""Jobs answering the analysts' questions from the marts and the transaction view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmetrics.operators import reports as Q
from cardmetrics.operators.deliveries import with_problem
from cardmetrics.operators.marts import transaction_partials
from cardmetrics.operators.transactions import payment_transactions
from cardmetrics.plans.inputs import Reports


def acceptance_rate_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is the acceptance rate over time? Daily rate with accepted, declined and total counts."""
    return Q.acceptance_rate_over_time(Reports(spark, data_dir).daily)


def declined_over_threshold(spark: SparkSession, data_dir: str, threshold: float = 25_000_000) -> DataFrame:
    """Which country and currency pairs declined more than ``threshold`` US dollars?"""
    return Q.declined_over_threshold(Reports(spark, data_dir).country, threshold)


def missing_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which transactions are missing chargeback data? With a status note."""
    return Q.missing_chargebacks(Reports(spark, data_dir).unmatched)


def top_countries_by_revenue(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` country and currency pairs with the highest net revenue, with their rates."""
    return Q.top_countries_by_revenue(Reports(spark, data_dir).country, n)


def recent_daily_trend(spark: SparkSession, data_dir: str, days: int = 30, as_of="2019-06-30") -> DataFrame:
    """Daily volume, net revenue and acceptance rate from ``as_of - days`` on, newest first."""
    return Q.recent_daily_trend(Reports(spark, data_dir).daily, days, as_of)


def top_chargeback_countries(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Among pairs with a chargeback, the ``n`` with the highest chargeback rate."""
    return Q.top_chargeback_countries(Reports(spark, data_dir).country, n)


def summary_between(spark: SparkSession, data_dir: str, start="2019-01-01", end="2019-01-31") -> DataFrame:
    """Summary mart rows with a transaction date between ``start`` and ``end`` inclusive."""
    return Q.summary_between(Reports(spark, data_dir).summary, start, end)


def currency_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency: countries using it, volumes, net revenue and mean pair rates."""
    return Q.currency_performance(Reports(spark, data_dir).country)


def weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals with the unweighted mean of the days' acceptance rates, newest week first."""
    return Q.weekly_metrics(Reports(spark, data_dir).daily)


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals with the unweighted mean of the days' acceptance rates, newest month first."""
    return Q.monthly_metrics(Reports(spark, data_dir).daily)


def accepted_transactions(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most recent accepted transactions, largest first within a day, labelled Yes/No."""
    r = Reports(spark, data_dir)
    return Q.accepted_transactions(
        r.transactions_of(Q.latest_accepted(r.staged_acceptance, n), "accepted_transactions"), n)


def cvv_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance with and without a card security code, per country."""
    return Q.cvv_impact(Reports(spark, data_dir).weighted)


def acceptance_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range, number of days, and mean, lowest and highest daily acceptance rate."""
    return Q.acceptance_rate_summary(Reports(spark, data_dir).daily)


def day_of_week_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance and decline rates per day of the week (0 = Sunday), pooled over all rows."""
    return Q.day_of_week_acceptance(Reports(spark, data_dir).weighted)


def rolling_acceptance_rate(spark: SparkSession, data_dir: str, window_days: int = 7) -> DataFrame:
    """Trailing ``window_days`` totals and acceptance rate (ratio of sums) for each day."""
    return Q.rolling_acceptance_rate(Reports(spark, data_dir).daily, window_days)


def mart_rollup_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the daily mart beside the summary mart rolled up by date, with a match flag."""
    r = Reports(spark, data_dir)
    # The daily figures are added up from the transactions themselves, so that an error in the pairs' sums shows.
    daily = transaction_partials(r.weighted, ["transaction_date"]).select(
        "transaction_date", F.col("total").alias("total_transactions"), F.col("net").alias("daily_net_revenue_usd"))
    return Q.mart_rollup_consistency(daily, r.summary)


def metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, net revenue and acceptance rate per pair, per country and in total, in one result."""
    return Q.metrics_rollup(Reports(spark, data_dir).weighted)


def top_transactions_per_country(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` largest accepted USD amounts in each country, ranked."""
    r = Reports(spark, data_dir)
    return Q.top_transactions_per_country(
        r.transactions_of(Q.largest_accepted(r.staged_acceptance, n), "top_transactions_per_country"), n)


def currency_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each charged currency within each country's transactions."""
    return Q.currency_mix_by_country(Reports(spark, data_dir).staged_acceptance)


def missing_chargeback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions lacking chargeback data per country and state."""
    return Q.missing_chargeback_summary(Reports(spark, data_dir).weighted)


def daily_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and extracted currency, how many rows carry the rate and its spread."""
    return Q.daily_rate_stats(Reports(spark, data_dir).staged_acceptance)


def monthly_country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume, net revenue and pooled rates per country and currency."""
    return Q.monthly_country_metrics(Reports(spark, data_dir).weighted)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of accepted USD amounts per pair."""
    r = Reports(spark, data_dir)
    return Q.approx_amount_quantiles(payment_transactions(Q.accepted_rows(r.staged_acceptance), r.staged_chargebacks))


def approx_daily_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, exact rows and an estimate of distinct transaction keys."""
    return Q.approx_daily_distinct_keys(Reports(spark, data_dir).staged_acceptance)


def chargebacks_on_unaccepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction rows charged back although not accepted."""
    return Q.chargebacks_on_unaccepted(Reports(spark, data_dir).weighted)


def net_exceeds_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction rows whose net revenue exceeds gross revenue."""
    r = Reports(spark, data_dir)
    return Q.net_exceeds_gross(payment_transactions(Q.negative_accepted(r.staged_acceptance), r.staged_chargebacks))


def unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transactions without any chargeback record, never multiplied."""
    return Reports(spark, data_dir).unmatched.select(
        "external_ref", "transaction_date", "country", "currency", "state", "amount_usd")


def processor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance, chargebacks and net revenue per processor and currency."""
    return Q.processor_comparison(Reports(spark, data_dir).weighted)


def weekly_country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly volume, net revenue and rates per country and currency."""
    return Q.weekly_country_metrics(Reports(spark, data_dir).weighted)


def chargeback_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from payment to its first chargeback notice, per country."""
    r = Reports(spark, data_dir)
    notices = with_problem(r.updates("chargeback_updates"), "chargeback").where(F.col("problem").isNull())
    return Q.chargeback_latency(r.staged_acceptance, notices)


def chargeback_exposure_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue at risk per week: accepted payments charged back later, by the week of the first notice."""
    r = Reports(spark, data_dir)
    return Q.chargeback_exposure_by_week(r.staged_acceptance, r.updates("chargeback_updates"))
