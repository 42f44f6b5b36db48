"""Training sequences of power-of-two lengths that never cross documents.

A document of n tokens is cut by the binary digits of n: as many pieces of the
longest length as fit, then one piece for each further digit that is set. Pieces
of equal length form a bucket, from which batches are drawn, so no sequence is
padded and none mixes documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmetrics.llm import text_arrays
from cardmetrics.llm.vocabulary import SPLIT_PATTERN
from cardmetrics.sources import storage

MAX_LENGTH = 2048
END_ID = 1


def binary_lengths(tokens: int, longest: int = MAX_LENGTH) -> list[int]:
    """Powers of two, none over ``longest`` and none rising, that add up to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def cut_documents(docs: DataFrame, ranks: dict[bytes, int], longest: int = MAX_LENGTH, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``tokens``.

    ``ranks`` is a byte-level vocabulary, ``end_id`` is added after each
    document, and ``tokens`` holds the ids as little-endian 32-bit integers. A
    null or empty text gives one piece with only ``end_id``.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("tokens", pa.binary())])
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
        for whole in batches:
            for batch, text in text_arrays.slices(whole, whole.column("text")):
                rows = []
                for doc_id, content in zip(batch.column("doc_id").to_pylist(), text.to_pylist()):
                    coded = np.array([*coder.encode_ordinary(content or ""), end_id], "<u4").tobytes()
                    start, total = 0, len(coded) // 4
                    for length in binary_lengths(total, longest):
                        rows.append((doc_id, start, length, total, coded[4 * start:4 * (start + length)]))
                        start += length
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), schema.types)], schema=schema)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, tokens binary")


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write the pieces as Parquet, one folder per length."""
    pieces.write.partitionBy("length").parquet(path)


def bucket_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The pieces of all ``docs``, written by length and read back, with ``sequence_id``.

    Each piece is a sequence of its own. The numbers rise within a bucket, and
    those of longer sequences are above all those of shorter ones.
    """
    pieces = cut_documents(docs, ranks)
    path = f"{storage.workspace(docs.sparkSession, 'packing')}/{uuid.uuid4().hex}"
    write_buckets(pieces, path)
    bucket = F.shiftleft(F.log2("length").cast("long"), 58)
    return (docs.sparkSession.read.schema(pieces.schema).parquet(path).select(pieces.columns)
            .withColumn("sequence_id", bucket + F.monotonically_increasing_id()))


def pack_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per sequence of ``bucket_documents``, with a checksum of its ids in place of them."""
    return bucket_documents(docs, ranks).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
