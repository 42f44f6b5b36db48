"""Documents packed whole into few training sequences, by best fit under several capacities.

A sequence holds so many tokens, so many documents, and so much attention cost
(the sum of squared lengths, as documents do not attend to each other). Longest
documents first, each goes to the open sequence whose remaining capacities would
be smallest afterwards: the least weighted norm of what is left, among those with
room in every respect. Documents of equal length are placed together, so the
work grows with the number of different lengths, not of documents.

Each task packs its own documents in a single pass. Sequences with room stay
open for the task's later documents; only the last few of a task stay part-empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmetrics.llm import text_arrays
from cardmetrics.llm.word_ends import WordEndCoder

END_ID = 0
#: Documents are placed together once a task has so many tokens of them.
PLACED_TOGETHER = 4_000_000


class Capacities(NamedTuple):
    """What a sequence can hold, and how much each kind of capacity left over counts.

    As given, a sequence is limited by its tokens alone: no more than 2,048
    documents fit, nor does any mix of lengths cost more than one long document.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 ** 2
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)


class Sequences:
    """Open sequences of one task, numbered from ``first``."""

    def __init__(self, capacities: Capacities, first: int = 0):
        self._full = np.array(capacities[:3], np.int64)
        self._weights = np.array(capacities.weights) / self._full ** 2
        self._left = np.empty((0, 3), np.int64)
        self._numbers = np.empty(0, np.int64)
        self._next = first

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        sequence, offset = np.empty(lengths.size, np.int64), np.empty(lengths.size, np.int64)
        order = np.argsort(-lengths, kind="stable")
        for alike in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if lengths.size else ():
            need = np.array([lengths[alike[0]], 1, lengths[alike[0]] ** 2])
            if (need > self._full).any():
                raise ValueError(f"a piece of {need[0]} tokens exceeds the capacities of a sequence")
            room = (self._left // need).min(axis=1)
            usable = np.flatnonzero(room)
            best = usable[np.argsort(((self._left[usable] - need) ** 2) @ self._weights, kind="stable")]
            missing = alike.size - int(room[best].sum())
            if missing > 0:
                each = int((self._full // need).min())
                added = -(-missing // each)
                best = np.append(best, np.arange(added) + self._numbers.size)
                room = np.append(room, np.full(added, each))
                self._left = np.concatenate([self._left, np.tile(self._full, (added, 1))])
                self._numbers = np.append(self._numbers, self._next + np.arange(added))
                self._next += added
            ends = np.cumsum(room[best])
            taken = np.clip(alike.size - (ends - room[best]), 0, room[best])
            best, taken = best[taken > 0], taken[taken > 0]
            nth = np.arange(alike.size) - np.repeat(np.cumsum(taken) - taken, taken)
            sequence[alike] = np.repeat(self._numbers[best], taken)
            offset[alike] = np.repeat(self._full[0] - self._left[best, 0], taken) + nth * need[0]
            self._left[best] -= taken[:, None] * need
        still_open = (self._left > 0).all(axis=1)
        self._left, self._numbers = self._left[still_open], self._numbers[still_open]
        return sequence, offset


def pack_sequences(docs: DataFrame, definition: str, capacities: Capacities = Capacities(), end_id: int = END_ID) -> DataFrame:
    """The pieces of every document with their places: ``doc_id``, ``piece``, ``start``, ``length``, ``tokens``, ``sequence_id``, ``offset``.

    ``definition`` is the text of a vocabulary file whose tokens mark word ends;
    ``end_id`` follows each document. Only documents longer than a sequence are
    cut, into full sequences and a rest. ``tokens`` holds little-endian 32-bit
    ids. A null or empty text is a piece with only ``end_id``; repeated rows are
    packed each for itself, a null ``doc_id`` stays null, and no rows give none.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("tokens", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    longest = min(capacities.tokens, int(capacities.attention ** 0.5))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, sequences = WordEndCoder(definition), Sequences(capacities, TaskContext.get().partitionId() << 40)
        pieces, tokens = [], 0

        def placed() -> pa.RecordBatch:
            columns = [np.array(x) if k in (2, 3) else x for k, x in enumerate(zip(*pieces))]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
                [*columns, *sequences.place(columns[3])], schema.types)], schema=schema)

        for whole in batches:
            for batch, text in text_arrays.slices(whole, whole.column("text")):
                for doc_id, content in zip(batch.column("doc_id").to_pylist(), text.to_pylist()):
                    coded = np.array([*coder.encode(content or ""), end_id], "<u4")
                    for piece, start in enumerate(range(0, coded.size, longest)):
                        part = coded[start:start + longest]
                        pieces.append((doc_id, piece, start, part.size, part.tobytes()))
                    tokens += coded.size
                if tokens >= PLACED_TOGETHER:
                    yield placed()
                    pieces, tokens = [], 0
        if pieces:
            yield placed()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, tokens binary, sequence_id long, offset long")


def join_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence of ``pack_sequences``: its ``tokens`` and the ``lengths`` of its documents, in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "tokens")))
    whole = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return whole.select("sequence_id", F.aggregate("parts.tokens", F.lit(b""), lambda a, b: F.concat(a, b)).alias("tokens"),
                        F.col("parts.length").alias("lengths"))


def pack_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``pack_sequences`` with a checksum of each piece's ids in place of them."""
    return pack_sequences(docs, definition).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
