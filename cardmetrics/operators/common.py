"""Join and repetition helpers that keep hot or NULL keys from landing in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_apart_from_nulls(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """``left.join(right, key, how)`` for ``how`` in left, left_anti or left_semi, NULL keys routed around the shuffle.

    A NULL key never matches, yet a hash shuffle sends every NULL-key row to one
    task. Rows with a NULL key skip the join: they are kept as unmatched (left,
    left_anti) or dropped (left_semi); only the others are shuffled.
    """
    keyed = left.where(F.col(key).isNotNull())
    joined = keyed.join(right, on=key, how=how)
    if how == "left_semi":
        return joined
    null_rows = left.where(F.col(key).isNull())
    if how == "left":
        for field in right.schema.fields:
            if field.name != key:
                null_rows = null_rows.withColumn(field.name, F.lit(None).cast(field.dataType))
    return joined.unionByName(null_rows)


# Rows generated per level when repeating a row; arrays never exceed this length.
_REPEAT_CHUNK = 4096


def repeat_rows(df: DataFrame, times: Column, index: str) -> DataFrame:
    """Emit each row ``times`` times, numbering the copies 1..times in column ``index``.

    Copies are generated in up to three nested levels of at most 4096 each, so a
    row repeated billions of times never builds one huge array.
    """
    c = _REPEAT_CHUNK
    n = times.cast("bigint")
    out = df.withColumn("_n", n)
    out = out.withColumn("_i1", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / (c * c)))))
    rest1 = F.col("_n") - F.col("_i1") * (c * c)
    out = out.withColumn("_i2", F.explode(F.sequence(F.lit(0).cast("bigint"), F.least(F.lit(c - 1).cast("bigint"), F.floor((rest1 - 1) / c)))))
    rest2 = rest1 - F.col("_i2") * c
    out = out.withColumn("_i3", F.explode(F.sequence(F.lit(1).cast("bigint"), F.least(F.lit(c).cast("bigint"), rest2))))
    out = out.withColumn(index, F.col("_i1") * (c * c) + F.col("_i2") * c + F.col("_i3"))
    return out.drop("_n", "_i1", "_i2", "_i3")


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true, with the condition's inputs computed once.

    A plain ``where`` on a column derived from the parsed rates is pushed by the
    optimizer below the projection that parses them, inlining the parse into the
    predicate, so the JSON is parsed again for every conjunct and before the
    rows are spread over the cluster. Selecting the row through an ``explode``
    of a one-element array, emptied when the condition fails, keeps the filter
    above that projection.
    """
    packed = df.select(F.struct(*[F.col(c) for c in df.columns]).alias("_row"),
                       F.coalesce(condition, F.lit(False)).alias("_keep"))
    kept = packed.select(F.explode(F.filter(F.array(F.col("_row")), lambda _: F.col("_keep"))).alias("_row"))
    return kept.select("_row.*")


# At most this many keys are broadcast to every executor (a few tens of MB of key text).
BROADCAST_KEYS_LIMIT = 1_000_000


def filter_by_keys(df: DataFrame, keys: DataFrame, key: str, how: str, key_count: int | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is (``left_semi``) or is not (``left_anti``) among ``keys``.

    ``keys`` holds distinct non-NULL keys. When their number ``key_count`` is
    known and at most ``BROADCAST_KEYS_LIMIT``, they are broadcast and ``df`` is
    filtered where it lies, without a shuffle; otherwise both sides are
    shuffled by key. NULL keys of ``df`` never match.
    """
    if key_count is not None and key_count <= BROADCAST_KEYS_LIMIT:
        return df.join(F.broadcast(keys.select(key)), on=key, how=how)
    return join_apart_from_nulls(df, keys.select(key), key, how)


def flag_keys(df: DataFrame, keys: DataFrame, key: str, flag: str, key_count: int | None = None) -> DataFrame:
    """``df`` with a never-NULL boolean ``flag``: whether its ``key`` is among ``keys`` (distinct, non-NULL).

    A counted key set of at most ``BROADCAST_KEYS_LIMIT`` is broadcast, so the
    rows of ``df`` are flagged where they lie; otherwise both sides are
    shuffled by key, NULL keys routed around the shuffle.
    """
    marked = keys.select(key).withColumn("_flag", F.lit(True))
    if key_count is not None and key_count <= BROADCAST_KEYS_LIMIT:
        joined = df.join(F.broadcast(marked), on=key, how="left")
    else:
        joined = join_apart_from_nulls(df, marked, key, "left")
    return joined.withColumn(flag, F.coalesce(F.col("_flag"), F.lit(False))).drop("_flag")
