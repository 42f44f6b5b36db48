"""Exact duplicates by sorting texts by content.

Splitters sampled from the data deal the texts into ranges, each range is
sorted externally, so equal texts lie next to each other, and neighbours are
compared in full. The splitters hold only the first characters and a hash of a
text, so the sample stays small whatever the length of the texts. A text with
very many copies is dealt over several ranges by ``doc_id``; one short row per
text and range then settles the smallest identifier overall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmetrics.llm.documents import WHITE_SPACE, stored

HEAD_CHARS = 16
#: Ranges that the copies of one text may spread over.
SPREAD = 64


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after every run of white space
    became one blank; a null text counts as empty. ``keep_id`` is the smallest
    ``doc_id`` among equal texts, nulls aside, and of repeated rows with that
    ``doc_id`` exactly one is kept.
    """
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), f"[{WHITE_SPACE}]+", " ")
    keyed = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), normal.alias("text"))
             .withColumns({"head": F.substring("text", 1, HEAD_CHARS), "digest": F.xxhash64("text"),
                           "part": F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))}))
    equal = Window.partitionBy("head", "digest", "part", "text")
    runs = stored(
        keyed.repartitionByRange("head", "digest", "part")
        .withColumns({"place": F.row_number().over(equal.orderBy(F.asc_nulls_last("doc_id"))),
                      "low": F.min("doc_id").over(equal), "rows": F.count("*").over(equal)})
        .select("doc_id", F.sha2("text", 256).alias("text_sha256"), "place", "low", "rows"), "exact_dedup")
    groups = (runs.where("place = 1").groupBy("text_sha256")
              .agg(F.min("low").alias("keep_id"), F.sum("rows").alias("group_size")))
    return runs.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("place") == 1)).alias("kept"), "text_sha256")
