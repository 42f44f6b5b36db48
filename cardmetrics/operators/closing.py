"""Month-end figures: revenue booked so that closed months stay closed, and the reserve for chargebacks to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmetrics.functions.flags import ACCEPTED, clean_text
from cardmetrics.operators.common import filter_by_keys
from cardmetrics.operators.history import transaction_history
from cardmetrics.operators.revenue import net_by_date
from cardmetrics.sources.reports import ACCEPTANCE_COLUMNS, CHARGEBACK_COLUMNS

def _at_month_ends(history: DataFrame, ends: DataFrame) -> DataFrame:
    """The rows that stood at each month's end, each end's keys marked with it so that they only meet each other."""
    stood = (F.coalesce(F.col("valid_from") < F.col("end"), F.lit(True))) & (F.coalesce(F.col("valid_to") >= F.col("end"), F.lit(True)))
    return history.join(F.broadcast(ends), stood).withColumn("external_ref", F.concat_ws(" ", F.date_format("end", "yyyy-MM-dd"), "external_ref"))


def month_ends(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """00:00 on the first day after each month from that of ``first`` to that of ``last``."""
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    return [dt.datetime(m // 12, m % 12 + 1, 1) for m in months]


def booked_revenue(acceptance: DataFrame, chargebacks: DataFrame, restated: DataFrame, noticed: DataFrame, last: dt.date,
                   key_count: int | None = None) -> DataFrame:
    """Net revenue per payment month and the month in which it is booked.

    ``restated`` and ``noticed`` are the stored state changes that the acceptance and
    chargeback deliveries made, ``last`` the day of the last one and ``key_count``
    their number of rows when known. A payment month books its net revenue as of its
    own end, and in each later month what has changed since the month before.
    All revenue is added up once; only the transactions that a delivery changed
    are looked at for every month's end.
    """
    spark = acceptance.sparkSession
    keys = restated.select("external_ref").union(noticed.select("external_ref")).distinct()
    named = filter_by_keys(acceptance, keys, "external_ref", "left_semi", key_count)
    marked = filter_by_keys(chargebacks, keys, "external_ref", "left_semi", key_count)
    monthly = lambda net: net.where("transaction_date is not null").groupBy(F.trunc("transaction_date", "month").alias("payment_month")).agg(F.sum("net").alias("net"))
    unchanged = monthly(net_by_date(acceptance, chargebacks).unionByName(net_by_date(named, marked).withColumn("net", -F.col("net"))))
    versions = transaction_history(named, restated, ACCEPTANCE_COLUMNS, key_count)
    notices = transaction_history(marked, noticed, CHARGEBACK_COLUMNS, key_count)
    dates = unchanged.agg(F.min("payment_month"), F.max("payment_month")).first()
    written = versions.select(F.col("date_time").try_cast("timestamp_ntz").cast("date").alias("day")).agg(F.min("day"), F.max("day")).first()
    known = [x for x in (*dates, *written) if x is not None]
    if not known:
        return unchanged.select("payment_month", F.col("payment_month").alias("booking_month"), F.col("net").alias("booked_usd")).limit(0)
    ends = spark.createDataFrame([(x,) for x in month_ends(min(known), max(*known, last))], "end timestamp_ntz")
    end_of = lambda column: F.to_timestamp_ntz(F.substring(column, 1, 10), F.lit("yyyy-MM-dd"))
    standing = net_by_date(_at_month_ends(versions, ends).select(*ACCEPTANCE_COLUMNS), _at_month_ends(notices, ends).select(*CHARGEBACK_COLUMNS),
                           by_end=end_of(F.col("external_ref")))
    standing = standing.where("transaction_date is not null").groupBy(F.trunc("transaction_date", "month").alias("payment_month"), "end").agg(F.sum("net").alias("changed"))
    months = unchanged.select("payment_month", "net").unionByName(standing.select("payment_month", F.lit(0.0).alias("net"))).groupBy("payment_month").agg(F.sum("net").alias("net"))
    closed = months.join(F.broadcast(ends), F.col("end") > F.col("payment_month")).join(standing, ["payment_month", "end"], "left")
    total = F.col("net") + F.coalesce("changed", F.lit(0.0))
    before = F.lag("total", 1, 0.0).over(Window.partitionBy("payment_month").orderBy("end"))
    return (closed.withColumn("total", total).withColumn("booked_usd", F.round(F.col("total") - before, 2)).where("booked_usd != 0")
            .select("payment_month", F.add_months("end", -1).alias("booking_month"), "booked_usd"))


def lost_payments(clean: DataFrame, notices: DataFrame, as_of: dt.date) -> DataFrame:
    """Per payment month, its ``own_age`` in months at ``as_of``, and per ``age`` of the loss the number and net revenue of its payments.

    ``age`` is NULL for payments that no notice took back by then.
    """
    told = (notices.where((clean_text(F.col("chargeback")) == "TRUE") & (F.to_date("received_at") <= F.lit(as_of)))
            .groupBy(clean_text(F.col("external_ref")).alias("external_ref")).agg(F.min("received_at").alias("lost_at")))
    kept = clean.where((F.col("transaction_timestamp").cast("date") <= F.lit(as_of)) & (F.col("state") == ACCEPTED)
                       & ~F.coalesce(F.col("is_chargeback"), F.lit(False)))
    month = lambda column: F.year(column) * 12 + F.month(column)
    paid = F.trunc("transaction_timestamp", "month")
    return (kept.join(told, "external_ref", "left")
            .groupBy(paid.alias("payment_month"), F.greatest(month("lost_at") - month("transaction_timestamp"), F.when(F.col("lost_at").isNotNull(), 0)).alias("age"))
            .agg(F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("net_revenue_usd"), F.lit(0.0)).alias("net"))
            .withColumn("own_age", F.lit(as_of.year * 12 + as_of.month) - month("payment_month")))


def chargeback_reserve(lost: DataFrame) -> DataFrame:
    """What each payment month has lost to chargebacks, will have lost at the age of the oldest, and the difference.

    ``lost`` comes from :func:`lost_payments` and should be stored: it has a row
    per month and age. Months grow as earlier ones did: for each age, by the ratio
    of what all months old enough had lost one month later to what they had lost then.
    """
    months = lost.groupBy("payment_month", "own_age").agg(F.sum("payments").alias("payments"), F.sum("net").alias("net"))
    ages = months.select("payment_month", "own_age", F.explode(F.sequence(F.lit(0), "own_age")).alias("by_age"))
    losses = lost.where("age is not null").select("payment_month", "age", F.col("net").alias("loss"))
    by_age = (ages.join(losses, "payment_month", "left").groupBy("payment_month", "own_age", "by_age")
              .agg(F.coalesce(F.sum(F.when(F.col("age") <= F.col("by_age"), F.col("loss"))), F.lit(0.0)).alias("lost")))
    # One row per month of age: as many as the calendar has months.
    sums = by_age.groupBy("by_age").agg(F.sum(F.when(F.col("own_age") > F.col("by_age"), F.col("lost"))).alias("then"),
                                        F.sum("lost").alias("of_all")).orderBy("by_age").collect()
    growth = [1.0] * len(sums)
    for age in reversed(range(len(sums) - 1)):
        growth[age] = growth[age + 1] * (sums[age + 1].of_all / sums[age].then if sums[age].then else 1.0)
    factor = F.array(*map(F.lit, growth or [1.0]))[F.col("own_age")]
    cents = lambda amount, name: F.round(amount, 2).alias(name)
    return months.join(by_age.where("by_age = own_age").select("payment_month", "lost"), "payment_month").select(
        "payment_month", "payments", cents(F.col("net"), "net_revenue_usd"), cents(F.col("lost"), "lost_usd"),
        cents(F.col("lost") * factor, "expected_lost_usd"), cents(F.col("lost") * factor - F.col("lost"), "reserve_usd"))
