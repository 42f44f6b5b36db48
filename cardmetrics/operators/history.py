"""The versions of each transaction over time, as later deliveries restated it.

At any moment a key shows either its rows in the base report or one row of a
delivery: the latest received so far, unless several different rows arrived at
that moment, which puts the key back to its base rows. So a key's history is a
short list of changes between such states, found from one aggregation per key and
moment; the large base report is only filtered and never shuffled for few keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmetrics.operators.common import BROADCAST_KEYS_LIMIT, filter_by_keys, join_apart_from_nulls

KEY = "external_ref"


def rows_before(base: DataFrame, keys: DataFrame, columns, key_count: int | None = None) -> DataFrame:
    """Per key of ``keys`` in ``base``: the number of its rows (``copies``) and, as ``before``, its only row if there is one."""
    row = F.struct(*[F.col(c) for c in columns if c != KEY])
    return (filter_by_keys(base, keys, KEY, "left_semi", key_count).groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("before")))


def state_changes(base: DataFrame, good: DataFrame, columns, key_count: int | None = None) -> DataFrame:
    """Every change of a key's state: ``valid_from``, ``valid_to`` and ``version``, NULL for the rows of the base report.

    ``good`` holds valid delivery rows. Re-sent rows equal to what stands change
    nothing. ``key_count``, the number of its distinct keys when known, lets few
    of them be broadcast.
    """
    row = F.struct(*[F.col(c) for c in columns if c != KEY])
    moments = good.groupBy(KEY, "received_at").agg(F.min(row).alias("low"), F.max(row).alias("high"))
    before = rows_before(base, good.select(KEY).distinct(), columns, key_count)
    as_before = (F.col("copies") == 1) & F.col("low").eqNullSafe(F.col("before"))
    usable = F.col("low").eqNullSafe(F.col("high")) & ~F.coalesce(as_before, F.lit(False))
    states = moments.join(before, KEY, "left").select(KEY, F.col("received_at").alias("valid_from"), F.when(usable, F.col("low")).alias("version"))
    in_time = Window.partitionBy(KEY).orderBy("valid_from")
    changes = states.withColumn("last", F.lag("version").over(in_time)).where(~F.col("version").eqNullSafe(F.col("last"))).drop("last")
    return changes.withColumn("valid_to", F.lead("valid_from").over(in_time))


def transaction_history(base: DataFrame, changes: DataFrame, columns, change_count: int | None = None) -> DataFrame:
    """Every row of every version with the period in which it stood.

    ``changes`` comes from :func:`state_changes` and should be stored. A row of the
    base report appears once for each period in which its key showed the base
    rows; rows with a NULL key always stand. ``valid_from`` is NULL for what stood
    before any delivery, ``valid_to`` for what still stands.
    """
    versions = changes.where(F.col("version").isNotNull()).select(
        *[F.col(c) if c == KEY else F.col(f"version.{c}").alias(c) for c in columns], "valid_from", "valid_to")
    first = changes.groupBy(KEY).agg(F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.min("valid_from").alias("valid_to"))
    periods = first.unionByName(changes.where(F.col("version").isNull()).select(KEY, "valid_from", "valid_to"))
    if change_count is not None and change_count <= BROADCAST_KEYS_LIMIT:
        standing = base.select(*columns).join(F.broadcast(periods), KEY, "left")
    else:
        standing = join_apart_from_nulls(base.select(*columns), periods, KEY, "left")
    return standing.unionByName(versions).withColumn("is_current", F.col("valid_to").isNull())


def changed_between(base: DataFrame, earlier: DataFrame, later: DataFrame, columns) -> DataFrame:
    """Keys that show other rows with the winners ``later`` than with the winners ``earlier``, over the same base report."""
    row = F.struct(*[F.col(c) for c in columns if c != KEY])
    side = lambda winners, name: winners.select(KEY, row.alias(name))
    both = side(earlier, "old").join(side(later, "new"), KEY, "full")
    known = both.join(rows_before(base, both.select(KEY), columns), KEY, "left")
    state = lambda name: F.when(~F.coalesce((F.col("copies") == 1) & F.col(name).eqNullSafe(F.col("before")), F.lit(False)), F.col(name))
    return known.where(~state("old").eqNullSafe(state("new"))).select(KEY)
