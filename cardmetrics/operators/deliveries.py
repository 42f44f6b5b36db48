"""Late deliveries: validating them, picking the latest version per key, and merging.

A key's winning version is found in one aggregation per key: the greatest
``(received_at, row)`` and the smallest ``(-received_at, row)`` both land on
the latest delivery time; when their rows agree the latest version is unique
(exact repeats collapse), otherwise the key is conflicted. Partial aggregation
keeps a key with millions of notices to one row per task before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmetrics.functions.flags import VALID_STATES
from cardmetrics.functions.rates import rates_is_object_of_numbers
from cardmetrics.functions.timestamps import is_calendar_timestamp, written_date
from cardmetrics.operators.common import filter_by_keys, join_apart_from_nulls, keep_rows
from cardmetrics.sources.reports import ACCEPTANCE_COLUMNS, CHARGEBACK_COLUMNS

# Plain decimal text: optional minus, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
# Chargeback flags a notice may carry.
CHARGEBACK_FLAGS = ("TRUE", "FALSE")


def _first_problem(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def acceptance_update_problem(df: DataFrame) -> Column:
    """The first rule an acceptance delivery row breaks, or NULL for a good row."""
    return _first_problem([
        ("null_key", F.col("external_ref").isNull()),
        ("bad_timestamp", ~is_calendar_timestamp(F.col("date_time"))),
        ("bad_amount", ~F.coalesce(F.col("amount").rlike(PLAIN_DECIMAL), F.lit(False))),
        ("bad_rates", F.col("rates").isNotNull() & ~rates_is_object_of_numbers(F.col("rates"))),
        ("bad_state", ~F.coalesce(F.col("state").isin(list(VALID_STATES)), F.lit(False))),
    ])


def chargeback_notice_problem(df: DataFrame) -> Column:
    """The first rule a chargeback notice breaks, or NULL for a good notice."""
    return _first_problem([
        ("null_key", F.col("external_ref").isNull()),
        ("bad_chargeback", ~F.coalesce(F.col("chargeback").isin(list(CHARGEBACK_FLAGS)), F.lit(False))),
    ])


def with_problem(updates: DataFrame, kind: str) -> DataFrame:
    rule = acceptance_update_problem if kind == "acceptance" else chargeback_notice_problem
    return updates.withColumn("problem", rule(updates))


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def latest_versions(good: DataFrame, value_columns, key: str = "external_ref") -> DataFrame:
    """Per key: the latest ``received_at``, its ``delivery_id``, the winning values and ``conflicted``.

    ``conflicted`` is true when rows received at that latest time differ in any
    of ``value_columns``; the winning values are then not usable.
    """
    row = F.struct(*[F.col(c) for c in value_columns])
    agg = good.groupBy(key).agg(
        F.max(F.struct(F.col("received_at").alias("t"), row.alias("row"), F.col("delivery_id").alias("d"))).alias("_hi"),
        F.min(F.struct((-_micros(F.col("received_at"))).alias("t"), row.alias("row"))).alias("_lo"),
    )
    return agg.select(
        key,
        F.col("_hi.t").alias("received_at"),
        F.col("_hi.d").alias("delivery_id"),
        F.col("_hi.row").alias("winner"),
        (~F.col("_hi.row").eqNullSafe(F.col("_lo.row"))).alias("conflicted"),
    )


def apply_winners(base: DataFrame, winners: DataFrame, columns, winner_count: int | None = None) -> DataFrame:
    """Base rows of keys without a usable winner (NULL keys and repeats kept), plus one row per winner.

    Pass ``winner_count`` for materialized winners to let a small set of keys be
    broadcast instead of shuffling the whole base.
    """
    cols = list(columns)
    kept = filter_by_keys(base.select(*cols), winners.select("external_ref"), "external_ref", "left_anti",
                          winner_count)
    return kept.unionByName(winners.select(*cols))


def merge_latest(base: DataFrame, updates_checked: DataFrame, columns) -> dict[str, DataFrame]:
    """Upsert the latest good version of each key into ``base``.

    Returns ``merged`` (base rows of keys without a usable winner unchanged, NULL
    keys and repeats kept, plus one row per usable winner), ``winners`` (usable
    winners with delivery data), ``conflicts`` and ``quarantine``.
    """
    cols = list(columns)
    values = [c for c in cols if c != "external_ref"]
    good = keep_rows(updates_checked, F.col("problem").isNull())
    latest = latest_versions(good, values)
    winners = latest.where(~F.col("conflicted")).select(
        "external_ref", "received_at", "delivery_id", *[F.col(f"winner.{c}").alias(c) for c in values])
    return {
        "merged": apply_winners(base, winners, cols),
        "winners": winners,
        "conflicts": latest.where(F.col("conflicted")).select("external_ref", "received_at"),
        "quarantine": keep_rows(updates_checked, F.col("problem").isNotNull()),
    }


def _wall_clock_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from text or a naive ``datetime``, never shifted by a time zone."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def merge_acceptance_updates(base: DataFrame, updates: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """Validate acceptance deliveries and upsert the latest version of each transaction into the report.

    With ``as_of`` only deliveries received at or before it are applied, which
    reconstructs the report as it stood then.
    """
    if as_of is not None:
        updates = updates.where(F.col("received_at") <= _wall_clock_literal(as_of))
    return merge_latest(base, with_problem(updates, "acceptance"), ACCEPTANCE_COLUMNS)


def merge_chargeback_updates(base: DataFrame, notices: DataFrame) -> dict[str, DataFrame]:
    """Validate chargeback notices and upsert the latest notice of each key into the chargeback report."""
    return merge_latest(base, with_problem(notices, "chargeback"), CHARGEBACK_COLUMNS)


def restated_transactions(base: DataFrame, winners: DataFrame, winner_count: int | None = None) -> DataFrame:
    """Report keys whose usable winning state is not among the states their base rows carried."""
    touched = filter_by_keys(base.select("external_ref", "state"), winners.select("external_ref"), "external_ref",
                             "left_semi", winner_count)
    states = touched.groupBy("external_ref").agg(F.array_sort(F.collect_set("state")).alias("base_states"))
    joined = states.join(winners.select("external_ref", "state", "received_at", "delivery_id"), "external_ref")
    return joined.where(~F.array_contains(F.col("base_states"), F.col("state"))).select(
        "external_ref", "base_states", F.col("state").alias("new_state"), "received_at", "delivery_id")


def delivery_summary(base: DataFrame, updates: DataFrame, mentioned_count: int | None = None) -> DataFrame:
    """Per acceptance delivery: rows, bad rows, new transactions, restatements and the largest lag in days.

    ``mentioned_count``, the number of distinct keys in ``updates`` when known,
    lets a small key set be broadcast to pick the base keys it mentions.
    """
    checked = with_problem(updates, "acceptance")
    mentioned = updates.select("external_ref").where(F.col("external_ref").isNotNull()).distinct()
    known = (filter_by_keys(base.select("external_ref"), mentioned, "external_ref", "left_semi", mentioned_count)
             .distinct().withColumn("_known", F.lit(True)))
    flagged = join_apart_from_nulls(checked, known, "external_ref", "left")
    good = F.col("problem").isNull()
    known_key = F.coalesce(F.col("_known"), F.lit(False))
    lag = F.date_diff(F.to_date(F.col("received_at")), written_date(F.col("date_time")))
    return flagged.groupBy("delivery_id").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~good).alias("bad_rows"),
        F.count_if(good & ~known_key).alias("new_rows"),
        F.count_if(good & known_key).alias("restatement_rows"),
        F.max(F.when(good, lag)).cast("int").alias("max_lag_days"),
    )


def chargeback_reversals(notices: DataFrame) -> DataFrame:
    """Keys whose good notices said both TRUE and FALSE, with the final value (NULL when the latest disagree)."""
    good = with_problem(notices, "chargeback").where(F.col("problem").isNull())
    flag = F.col("chargeback")
    agg = good.groupBy("external_ref").agg(
        F.count(F.lit(1)).alias("notices"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_if(flag == F.lit("TRUE")).alias("_t"),
        F.count_if(flag == F.lit("FALSE")).alias("_f"),
        F.max(F.struct(F.col("received_at").alias("t"), flag.alias("v"))).alias("_hi"),
        F.min(F.struct((-_micros(F.col("received_at"))).alias("t"), flag.alias("v"))).alias("_lo"),
    )
    return agg.where((F.col("_t") > 0) & (F.col("_f") > 0)).select(
        "external_ref", "notices", "first_received_at", "last_received_at",
        F.when(F.col("_hi.v") == F.col("_lo.v"), F.col("_hi.v")).alias("final_chargeback"))


def latest_chargeback_status(good_notices: DataFrame) -> DataFrame:
    """Per key: latest ``received_at``, the flag of the notices at that time (NULL if they disagree) and ``is_chargeback``."""
    flag = F.col("chargeback")
    agg = good_notices.groupBy("external_ref").agg(
        F.max(F.struct(F.col("received_at").alias("t"), flag.alias("v"))).alias("_hi"),
        F.min(F.struct((-_micros(F.col("received_at"))).alias("t"), flag.alias("v"))).alias("_lo"),
    )
    final = F.when(F.col("_hi.v") == F.col("_lo.v"), F.col("_hi.v"))
    return agg.select("external_ref", F.col("_hi.t").alias("received_at"), final.alias("chargeback"),
                      F.coalesce(final == F.lit("TRUE"), F.lit(False)).alias("is_chargeback"))
