"""Jobs that settle single payments and explain how revenue and acceptance move."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmetrics.operators import acceptance_changes, cleaning, closing, gaps, history, outliers, revenue
from cardmetrics.operators import deliveries as D
from cardmetrics.operators.common import keep_rows
from cardmetrics.operators.reports import monthly_country_metrics
from cardmetrics.plans.inputs import Reports
from cardmetrics.sources import storage
from cardmetrics.sources.reports import ACCEPTANCE_COLUMNS, CHARGEBACK_COLUMNS


def clean_payments(r: Reports, job: str, target: str | None = None) -> DataFrame:
    """The clean payments with their own rates, stored beside the rows set aside and the reason."""
    target = target or storage.run_folder(r.spark, job)
    every = storage.materialize(cleaning.payments(r.acceptance_raw), f"{target}/payments")
    several = every.where(F.col("versions") == "several")
    storage.publish(cleaning.set_aside(r.acceptance_raw, several, several.count()), f"{target}/set_aside")
    found = every.where(F.col("versions") == "one").drop("versions")
    rates = storage.materialize(cleaning.usual_rates(found), f"{target}/usual_rates")
    clean = cleaning.clean_transactions(found, rates, cleaning.chargeback_status(r.chargeback_raw))
    return storage.materialize(clean, f"{target}/clean")


def clean_transactions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One trustworthy row per payment; rows set aside are stored beside it with the reason."""
    return clean_payments(Reports(spark, data_dir), "clean_transactions", target).drop("own_rate")


def currency_effect_on_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in net revenue per currency: sales, or moved exchange rates."""
    return revenue.currency_effect_on_revenue(clean_payments(Reports(spark, data_dir), "currency_effect_on_revenue"))


def outlier_amounts(spark: SparkSession, data_dir: str, threshold: float = 4.0, min_rows: int = 30) -> DataFrame:
    """Payments whose amount is far from what is usual in their currency."""
    staged = Reports(spark, data_dir).staged_acceptance
    counts = storage.stored(outliers.amount_counts(staged), "outlier_amounts")
    usual = storage.stored(outliers.usual_amounts(counts, min_rows), "outlier_amounts")
    return outliers.outlier_amounts(staged, usual, threshold)


def decline_hotspots(spark: SparkSession, data_dir: str, min_rows: int = 100, threshold: float = 3.0) -> DataFrame:
    """Kinds of payments that are declined clearly more often than comparable ones."""
    segments = storage.stored(outliers.segment_counts(Reports(spark, data_dir).staged_acceptance), "decline_hotspots")
    return outliers.decline_hotspots(segments, min_rows, threshold)


def restatement_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment date, how later deliveries moved reported net revenue, and through what."""
    r = Reports(spark, data_dir)
    restated = storage.stored(D.merge_acceptance_updates(r.acceptance_raw, r.updates("acceptance_updates"))["winners"], "restatement_bridge")
    noticed = storage.stored(D.merge_chargeback_updates(r.chargeback_raw, r.updates("chargeback_updates"))["winners"], "restatement_bridge")
    return revenue.restatement_bridge(r.acceptance_raw, r.chargeback_raw, restated, noticed, restated.count(), noticed.count())


def acceptance_rate_anomalies(spark: SparkSession, data_dir: str, days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days on which a country's acceptance rate departs sharply from its own recent level."""
    return acceptance_changes.acceptance_rate_anomalies(Reports(spark, data_dir).staged_acceptance, days, threshold)


def acceptance_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in acceptance rate by market: a shifted mix, or changed rates."""
    monthly = storage.stored(monthly_country_metrics(Reports(spark, data_dir).weighted), "acceptance_change_drivers")
    return acceptance_changes.acceptance_change_drivers(monthly)


def missing_chargeback_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each transaction without chargeback data lacks it."""
    r = Reports(spark, data_dir)
    unmatched = storage.stored(r.unmatched.select("external_ref", "transaction_date", "source", "country", "state"), "missing_chargeback_causes")
    return gaps.missing_chargeback_causes(unmatched, r.chargeback_raw, r.updates("chargeback_updates"), unmatched.count())


def booked_revenue(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Net revenue by payment month and the month that books it; the bookings are stored under ``target``."""
    r = Reports(spark, data_dir)
    changes, last, count = [], dt.date.min, 0
    for kind, base, columns in (("acceptance", r.acceptance_raw, ACCEPTANCE_COLUMNS), ("chargeback", r.chargeback_raw, CHARGEBACK_COLUMNS)):
        good = storage.stored(keep_rows(D.with_problem(r.updates(f"{kind}_updates"), kind), F.col("problem").isNull()), "booked_revenue")
        rows, received = good.agg(F.count(F.lit(1)), F.max("received_at")).first()
        changes.append(storage.stored(history.state_changes(base, good, columns, rows), "booked_revenue"))
        count, last = count + rows, max(last, received.date()) if received else last
    booked = closing.booked_revenue(r.acceptance_raw, r.chargeback_raw, *changes, last, count)
    return storage.materialize(booked, f"{target or storage.run_folder(spark, 'booked_revenue')}/bookings")


def chargeback_reserve(spark: SparkSession, data_dir: str, as_of: str = "2019-06-30") -> DataFrame:
    """How much of each month's net revenue chargebacks will still take back, as seen at the end of the month ``as_of``."""
    r = Reports(spark, data_dir)
    lost = closing.lost_payments(clean_payments(r, "chargeback_reserve"), r.updates("chargeback_updates"), dt.date.fromisoformat(as_of))
    return closing.chargeback_reserve(storage.stored(lost, "chargeback_reserve"))
