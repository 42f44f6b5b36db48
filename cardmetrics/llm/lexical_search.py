"""Ranked lexical search with an index stratified by document length.

How much an occurrence of a term counts depends on the document's length only
through a whole number m, its normaliser. Documents of equal m form a stratum,
and within a stratum the postings of a term are ordered by how often it occurs.
So the share of a score that a term contributes, its impact, is computed once for
each number of occurrences, not for each document. The highest impacts in a part of
a stratum bound every score there: parts are visited from the highest bound on,
and an item skips those that cannot reach its best documents.

Score of a document: the sum, over the terms of the item with repeats, of
``w * (1000000000 * tf div (1000 * tf + 8 * m))``, where ``w`` is
``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmetrics.llm import text_arrays
from cardmetrics.llm.documents import stored

TOP = 10
#: Percent of the normaliser that grows with a document's length.
LENGTH_SHARE = 75
#: Documents of a stratum that are indexed and scored together.
PART_DOCUMENTS = 1024
#: Items that are searched for together; more of them take further passes over the index.
ITEMS_TOGETHER = 5000
#: Scores that a task holds at once.
SCORES_TOGETHER = 1 << 18

#: Terms are runs of letters and digits; every character beyond ASCII counts as a letter.
_ASCII = np.arange(256)
IN_TERM = (_ASCII >= 0x80) | np.isin(_ASCII, np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
_NO_ID = np.iinfo(np.int64).max


class Index(NamedTuple):
    """Parts of strata, the number of documents with a term and the number of all their terms."""

    parts: DataFrame
    documents: int
    terms: int


def terms(texts: pa.Array) -> text_arrays.Words:
    return text_arrays.words(texts, fold_case=True, in_word=IN_TERM)


def _list(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def _count_terms(docs: DataFrame, wanted: np.ndarray | None) -> DataFrame:
    """``doc_id``, ``n`` (its terms with repeats), and ``terms`` and ``times``, which of ``wanted`` it has how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, text in text_arrays.slices(whole, whole.column("text")):
                found = terms(text)
                n = np.diff(found.bounds)
                known = np.unique(found.hashes) if wanted is None else wanted
                at = np.minimum(np.searchsorted(known, found.hashes), max(known.size - 1, 0))
                own = np.flatnonzero(known[at] == found.hashes) if known.size else np.empty(0, np.int64)
                document = np.repeat(np.arange(n.size), n)[own]
                keys, times = np.unique(document * known.size + at[own], return_counts=True)
                document, at = np.divmod(keys, max(known.size, 1))
                sizes = np.bincount(document, minlength=n.size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n), _list(known[at].view(np.int64), sizes), _list(times.astype(np.int32), sizes)],
                    ["doc_id", "n", "terms", "times"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, n long, terms array<long>, times array<int>")


def _invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of strata from documents sorted by ``m``."""
    for whole in batches:
        strata = whole.column("m").to_numpy()
        for start, stop in zip(*(lambda edges: (edges[:-1], edges[1:]))(
                np.concatenate([[0], np.flatnonzero(np.diff(strata)) + 1, [strata.size]]))):
            for low in range(start, stop, PART_DOCUMENTS):
                batch = whole.slice(low, min(PART_DOCUMENTS, stop - low))
                lists = batch.column("terms")
                place = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy())
                term, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
                order = np.lexsort((times, term.view(np.uint64)))
                term, times = term[order], times[order]
                first = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (times[1:] != times[:-1])))
                one = lambda values: _list(values, np.array([values.size]))
                ids = pc.fill_null(batch.column("doc_id"), _NO_ID).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(strata[low:low + 1]), one(ids), one(term[first]), one(times[first]),
                     one(np.diff(first, append=term.size).astype(np.int32)), one(place[order].astype(np.int32))],
                    ["m", "doc_ids", "terms", "times", "sizes", "places"])


def build_index(docs: DataFrame, wanted: np.ndarray | None = None) -> Index:
    """An index of all ``docs``, for all terms or only for those whose hashes are in ``wanted`` (ascending).

    Documents without a term, null and empty texts included, are not part of it.
    Repeated rows are documents of their own.
    """
    counted = stored(_count_terms(docs, wanted), "lexical_search")
    documents, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    m = F.lit(100 - LENGTH_SHARE) + F.expr(f"({LENGTH_SHARE}L * n * {documents}L) div {max(total, 1)}L")
    # The row number keeps documents of one stratum apart, so a large one is dealt to several tasks.
    strata = (counted.where(F.size("terms") > 0).select(m.alias("m"), F.monotonically_increasing_id().alias("row"), "doc_id", "terms", "times")
              .repartitionByRange("m", "row").sortWithinPartitions("m", "row"))
    parts = strata.mapInArrow(_invert, "m long, doc_ids array<long>, terms array<long>, times array<int>, sizes array<int>, places array<int>")
    return Index(stored(parts, "lexical_search"), documents, total)


class _Items:
    """The terms of several items, and the best documents found for each so far."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, terms_of: np.ndarray, sizes: np.ndarray, top: int):
        self._hashes, self._weights, self._terms, self._sizes, self._top = hashes, weights, terms_of, sizes, top
        self._starts = np.cumsum(sizes) - sizes
        self._least = np.ones(sizes.size, np.int64)
        self.best = np.empty((3, 0), np.int64)

    def visit(self, parts: list[tuple]) -> None:
        """Score the documents of index parts, from the highest bound on."""
        read = [self._read(*part) for part in parts]
        for ids, places, impacts, low, high, bounds in sorted(read, key=lambda x: -x[-1].max(initial=0)):
            reachable = np.flatnonzero(bounds >= self._least)
            step = max(1, SCORES_TOGETHER // ids.size)
            for k in range(0, reachable.size, step):
                self._score(reachable[k:k + step], ids, places, impacts, low, high)

    def _read(self, m, ids, terms_in, times, sizes, places) -> tuple:
        at = np.minimum(np.searchsorted(self._hashes, terms_in.view(np.uint64)), self._hashes.size - 1)
        asked = self._hashes[at] == terms_in.view(np.uint64)
        times = times.astype(np.int64)
        impacts = np.where(asked, self._weights[at] * (10 ** 9 * times // (1000 * times + 8 * m)), 0)
        ends = np.cumsum(sizes)
        low, high, most = (np.zeros(self._hashes.size, np.int64) for _ in range(3))
        # Within a term the numbers of occurrences rise, so its last group has the highest impact.
        low[at[asked][::-1]] = (ends - sizes)[asked][::-1]
        high[at[asked]], most[at[asked]] = ends[asked], impacts[asked]
        return ids, places, np.repeat(impacts, sizes), low, high, np.add.reduceat(most[self._terms], self._starts)

    def _score(self, items, ids, places, impacts, low, high) -> None:
        sizes = self._sizes[items]
        rows = np.repeat(self._starts[items] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        term, owner = self._terms[rows], np.repeat(np.arange(items.size), sizes)
        counts = high[term] - low[term]
        postings = np.repeat(low[term] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        scores = np.zeros(items.size * ids.size, np.int64)
        np.add.at(scores, np.repeat(owner * ids.size, counts) + places[postings], impacts[postings])
        scores = scores.reshape(items.size, ids.size)
        least = self._least[items]
        if ids.size > self._top:
            least = np.maximum(least, np.partition(scores, -self._top, axis=1)[:, -self._top])
        item, place = np.nonzero(scores >= least[:, None])
        found = np.concatenate([self.best, np.stack([items[item], -scores[item, place], ids[place]])], axis=1)
        found = found[:, np.lexsort(found[::-1])]
        first = np.searchsorted(found[0], found[0])
        rank = np.arange(found.shape[1]) - first
        self.best = found[:, rank < self._top]
        last = found[:, rank == self._top - 1]
        self._least[last[0]] = -last[1]


def _frequencies(index: Index, hashes: np.ndarray) -> np.ndarray:
    """How many documents hold each of the terms."""
    spark = index.parts.sparkSession
    asked = F.broadcast(spark.createDataFrame(pa.table({"term": hashes.view(np.int64)})))
    held = index.parts.select(F.explode(F.arrays_zip("terms", "sizes")).alias("x")).select(F.col("x.terms").alias("term"), "x.sizes")
    found = held.join(asked, "term").groupBy("term").agg(F.sum("sizes").alias("documents")).toArrow()
    frequencies = np.zeros(hashes.size, np.int64)
    frequencies[np.searchsorted(hashes, found["term"].to_numpy().view(np.uint64))] = found["documents"].to_numpy()
    return frequencies


def _search(index: Index, numbers: np.ndarray, found: text_arrays.Words, top: int) -> DataFrame:
    """The best documents of each task for the items ``numbers``, whose terms are ``found``."""
    sizes = np.diff(found.bounds)
    hashes, terms_of = np.unique(found.hashes, return_inverse=True)
    weights = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * df + 1)))
                        for df in _frequencies(index, hashes).tolist()], np.int64)
    numbers, sizes = numbers[sizes > 0], sizes[sizes > 0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _Items(hashes, weights, terms_of, sizes, top)
        for batch in batches:
            lists = [[x.values.to_numpy() for x in column] for column in batch.columns[1:]]
            items.visit(list(zip(batch.column("m").to_pylist(), *lists)))
        item, score, ids = items.best
        yield pa.RecordBatch.from_arrays([pa.array(numbers[item]), pa.array(ids, mask=ids == _NO_ID), pa.array(-score)],
                                         ["item", "doc_id", "score"])

    return index.parts.mapInArrow(run, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents for every row of ``items``.

    Both tables have a ``text``. Equal scores rank by ascending ``doc_id``, null
    last. Documents that score 0 are left out, so an item without text or without
    a term that some document has gives no rows. Repeated items are each answered.
    ``ITEMS_TOGETHER`` items at a time pass through Spark's driver; documents never do.
    """
    numbered = stored(items.select("item_id", "text").withColumn("item", F.monotonically_increasing_id()), "lexical_search")
    passes = max(1, math.ceil(numbered.count() / ITEMS_TOGETHER))
    answers = None
    for k in range(passes):
        together = numbered.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k).select("item", "text").toArrow()
        asked = terms(together["text"].combine_chunks())
        if not asked.hashes.size:
            continue
        index = build_index(docs, np.unique(asked.hashes))
        found = stored(_search(index, together["item"].to_numpy(), asked, top), "lexical_search")
        answers = found if answers is None else answers.union(found)
    if answers is None:
        return numbered.limit(0).select("item_id", F.lit(0).alias("rank"), F.col("item").alias("doc_id"), F.col("item").alias("score"))
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = answers.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
    return best.join(numbered.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
