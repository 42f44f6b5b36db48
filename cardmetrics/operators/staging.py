"""Typing the raw reports.

Staging is a single projection per report: no row is dropped, merged or
reordered, so it runs inside the scan's whole-stage code and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmetrics.functions import rates as R
from cardmetrics.functions.flags import exact_flag
from cardmetrics.functions.timestamps import day_of_week, wall_clock

STAGED_ACCEPTANCE_COLUMNS = (
    "external_ref", "is_active", "source", "ref", "transaction_timestamp", "state",
    "cvv_provided", "amount", "country", "currency", "exchange_rates",
    "transaction_date", "transaction_year", "transaction_month", "transaction_day_of_week",
    "usd_rate", "eur_rate", "gbp_rate", "cad_rate", "mxn_rate", "amount_usd",
)
STAGED_CHARGEBACK_COLUMNS = ("external_ref", "is_active", "source", "is_chargeback")


def stage_acceptance(raw: DataFrame, with_own_rate: bool = False) -> DataFrame:
    """Type the acceptance report: flags, wall-clock timestamp, date parts, five rates and ``amount_usd``.

    ``status`` and ``cvv_provided`` are true only for the exact text ``TRUE``.
    The rates object is parsed once per row; each extracted rate is rounded half
    away from zero to three places *before* it divides the amount, and a rate of
    0.000 or a missing one leaves ``amount_usd`` NULL. ``with_own_rate`` appends
    ``own_rate``, the rate listed under the row's own currency, from the same parse.
    """
    parsed = raw.select(
        "*",
        wall_clock(F.col("date_time")).alias("_ts"),
        R.to_amount(F.col("amount")).alias("_amount"),
        R.parse_rates(F.col("rates")).alias("_rates"),
    )
    rate_cols = [R.rate_value(F.col("_rates"), code).alias(f"{code.lower()}_rate")
                 for code in R.RATE_CURRENCIES]
    if with_own_rate:
        rate_cols.append(R.rate_value(F.col("_rates"), F.col("currency")).alias("own_rate"))
    with_rates = parsed.select("*", *rate_cols)
    staged_rates = {code: F.col(f"{code.lower()}_rate") for code in R.RATE_CURRENCIES}
    return with_rates.select(
        F.col("external_ref"),
        exact_flag(F.col("status")).alias("is_active"),
        F.col("source"),
        F.col("ref"),
        F.col("_ts").alias("transaction_timestamp"),
        F.col("state"),
        exact_flag(F.col("cvv_provided")).alias("cvv_provided"),
        F.col("_amount").alias("amount"),
        F.col("country"),
        F.col("currency"),
        F.col("rates").alias("exchange_rates"),
        F.col("_ts").cast("date").alias("transaction_date"),
        F.year("_ts").cast("bigint").alias("transaction_year"),
        F.month("_ts").cast("bigint").alias("transaction_month"),
        day_of_week(F.col("_ts")).alias("transaction_day_of_week"),
        *[staged_rates[code] for code in R.RATE_CURRENCIES],
        R.default_usd(F.col("_amount"), F.col("currency"), staged_rates).alias("amount_usd"),
        *([F.col("own_rate")] if with_own_rate else []),
    )


def stage_chargebacks(raw: DataFrame) -> DataFrame:
    """Type the chargeback report: ``is_active`` and ``is_chargeback`` from exact ``TRUE`` text.

    Repeated rows and NULL keys are kept.
    """
    return raw.select(
        F.col("external_ref"),
        exact_flag(F.col("status")).alias("is_active"),
        F.col("source"),
        exact_flag(F.col("chargeback")).alias("is_chargeback"),
    )


def own_currency_conversion(raw: DataFrame) -> DataFrame:
    """Beside the default conversion, convert with the rate listed under the row's own currency.

    For EUR, GBP, CAD and MXN both agree; for other currencies the default uses
    the USD rate and this one the currency's own.
    """
    staged = stage_acceptance(raw, with_own_rate=True)
    return staged.select(
        "external_ref", "currency", "amount", "own_rate", "amount_usd",
        R.own_currency_usd(F.col("amount"), F.col("currency"), F.col("own_rate")).alias("amount_usd_own"))
