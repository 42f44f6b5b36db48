"""Shards in random order by a two-pass external shuffle.

The first pass scatters the rows by seeded hashes into buckets that fit in
memory, the second shuffles every bucket on its own (Spark's ``shuffle`` draws a
Fisher-Yates permutation). A row's shard depends only on its ``doc_id`` and the
number of shards: every shard draws a hash for the row and the highest wins, so
a further shard takes rows from all others and none moves between those.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmetrics.llm.documents import stored
from cardmetrics.sources import storage

#: Bytes of text that are shuffled in memory at once.
BUCKET_BYTES = 16 << 20
#: Bytes that a row counts for besides its text.
ROW_BYTES = 100


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard, from 0, with the highest hash for ``key``; null keys share one shard."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(k), key).alias("draw"), F.lit(k).alias("shard")) for k in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every row of ``rows`` as ``row`` with its ``shard`` and ``slot``, its place there, without gaps from 0.

    ``bucket_bytes`` is about how much text a bucket holds. The bucket follows
    from the whole row, so rows that share a ``doc_id`` still spread out; only
    rows repeated in full stay together.
    """
    total = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(ROW_BYTES))).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    scattered = (rows.select(F.struct("*").alias("row"))
                 .withColumns({"shard": shard_of(F.col("row.doc_id"), shards, seed),
                               "bucket": F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), "row"), F.lit(buckets))}))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(scattered.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
                    .select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")), "sharding")
    shuffled = (scattered.repartitionByRange("shard", "bucket").groupBy("shard", "bucket")
                .agg(F.shuffle(F.sort_array(F.collect_list("row")), F.lit(seed)).alias("rows")))
    return (shuffled.join(F.broadcast(starts), ["shard", "bucket"]).select("shard", "start", F.posexplode("rows").alias("place", "row"))
            .select("row", "shard", (F.col("start") + F.col("place")).alias("slot")))


def own_names(columns: list[str]) -> tuple[str, str]:
    """What the shard and slot are called beside ``columns``: ``shard`` and ``slot``, with underscores behind them if these are taken."""
    taken, names = {x.lower() for x in columns}, []
    for name in ("shard", "slot"):
        while name in taken:
            name += "_"
        names.append(name)
    return names[0], names[1]


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write what ``shuffle_into_shards`` gives as Parquet, one folder per shard whose files follow each other in slot order.

    The files have the columns of the rows and the two of ``own_names``.
    """
    shard, slot = own_names(sharded.schema["row"].dataType.names)
    (sharded.select("row.*", F.col("shard").alias(shard), F.col("slot").alias(slot))
     .sortWithinPartitions(shard, slot).write.partitionBy(shard).parquet(path))


def shard_documents(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard`` of every document.

    The whole documents are shuffled and written, and the result is read from
    the shards. ``size`` is the text's length in UTF-8 bytes plus one,
    ``grown_shard`` the shard if there were one more. A null text counts as empty.
    """
    path = f"{storage.workspace(docs.sparkSession, 'sharding')}/{uuid.uuid4().hex}"
    write_shards(shuffle_into_shards(docs, shards, seed), path)
    shard, slot = own_names(docs.columns)
    written = docs.sparkSession.read.schema(StructType([*docs.schema]).add(slot, "long").add(shard, "integer")).parquet(path)
    text = F.coalesce("text", F.lit(""))
    key = F.col("doc_id")
    return written.select(
        key.cast("long").alias("doc_id"), (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), F.col(shard).alias("shard"), F.col(slot).alias("slot"), shard_of(key, shards + 1, seed).alias("grown_shard"))
