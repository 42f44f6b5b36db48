"""One trustworthy row per payment out of a report with stray spellings, repeats and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmetrics.functions import rates as R
from cardmetrics.functions.flags import ACCEPTED, clean_text
from cardmetrics.functions.timestamps import wall_clock
from cardmetrics.operators.common import filter_by_keys, join_apart_from_nulls

CLEANED = ("external_ref", "source", "state", "country", "currency")
#: Columns in which the rows of one payment must agree, compared as cleaned or as written.
VERSION = (*CLEANED, "date_time", "amount", "rates")


def _cleaned(acceptance: DataFrame) -> DataFrame:
    return acceptance.withColumns({c: clean_text(F.col(c)) for c in CLEANED})


def payments(acceptance: DataFrame) -> DataFrame:
    """One row per cleaned key: its typed values, ``own_rate``, and ``versions``, whether it has ``one`` or ``several``.

    Rows with a NULL key are left out. ``own_rate`` is the usable rate that the row
    lists for its own currency, else NULL. The values of a key with several
    versions are those of any one of them.
    """
    row = F.struct(*[F.col(c) for c in VERSION if c != "external_ref"])
    keys = (_cleaned(acceptance).where(F.col("external_ref").isNotNull()).groupBy("external_ref")
            .agg(F.min(row).alias("low"), F.max(row).alias("high")))
    flat = keys.select("external_ref", "low.*", F.when(F.col("low").eqNullSafe(F.col("high")), "one").otherwise("several").alias("versions"))
    rate = R.rate_value(R.parse_rates(F.col("rates")), F.col("currency"))
    return flat.select(
        "external_ref", "source", wall_clock(F.col("date_time")).alias("transaction_timestamp"), "state", "country", "currency",
        R.to_amount(F.col("amount")).alias("amount"), F.nullif(rate, F.lit(0).cast(R.RATE_TYPE)).alias("own_rate"), "versions")


def set_aside(acceptance: DataFrame, conflicting: DataFrame, conflict_count: int | None = None) -> DataFrame:
    """The report rows that no clean payment stands for, as written, with the ``reason``."""
    keyed = acceptance.withColumn("_key", clean_text(F.col("external_ref")))
    several = filter_by_keys(keyed, conflicting.select(F.col("external_ref").alias("_key")), "_key", "left_semi", conflict_count)
    return (keyed.where(F.col("_key").isNull()).withColumn("reason", F.lit("null_key"))
            .unionByName(several.withColumn("reason", F.lit("conflicting_versions"))).drop("_key"))


def usual_rates(found: DataFrame) -> DataFrame:
    """The median own rate of the payments of each currency and day, as ``usual_rate``."""
    day = F.col("transaction_timestamp").cast("date")
    return (found.where(F.col("own_rate").isNotNull() & day.isNotNull()).groupBy("currency", day.alias("day"))
            .agg(F.median(F.col("own_rate").cast("double")).alias("usual_rate")))


def chargeback_status(chargebacks: DataFrame) -> DataFrame:
    """Per cleaned key, whether any of its rows says that the payment was charged back."""
    return (chargebacks.select(clean_text(F.col("external_ref")).alias("external_ref"),
                               F.coalesce(clean_text(F.col("chargeback")) == "TRUE", F.lit(False)).alias("charged"))
            .where(F.col("external_ref").isNotNull()).groupBy("external_ref").agg(F.max("charged").alias("is_chargeback")))


def clean_transactions(found: DataFrame, rates: DataFrame, status: DataFrame) -> DataFrame:
    """Payments with a single version, settled and converted.

    ``found`` comes from :func:`payments`, ``rates`` from :func:`usual_rates` over
    it, ``status`` from :func:`chargeback_status`. A payment that lists no usable rate
    of its own takes the usual one of its currency and day; without either its
    US dollar amount is NULL. ``is_chargeback`` is NULL without a chargeback row.
    The last column is ``own_rate``, as the payment lists it.
    """
    priced = found.withColumn("day", F.col("transaction_timestamp").cast("date")).join(rates, ["currency", "day"], "left")
    rate = F.coalesce(F.col("own_rate").cast("double"), F.col("usual_rate"))
    priced = priced.withColumn("amount_usd", R.own_currency_usd(F.col("amount"), F.col("currency"), rate))
    settled = join_apart_from_nulls(priced, status, "external_ref", "left")
    counts = (F.col("state") == ACCEPTED) & ~F.coalesce(F.col("is_chargeback"), F.lit(False))
    return settled.select(
        "external_ref", "source", "transaction_timestamp", "state", "country", "currency", "amount", "amount_usd", "is_chargeback",
        F.when(counts, F.col("amount_usd")).otherwise(F.lit(0.0)).alias("net_revenue_usd"), "own_rate")
