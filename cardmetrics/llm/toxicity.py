"""Severity of toxic language by cumulative-link ordinal regression on words.

Grades run from 0 (none) upwards. One weight per word is shared by all grades;
they differ only in ordered thresholds, and the expected grade is the severity.
Words, and the first letters of words, enter as the logarithm of their count in
the whole text, and only those that are clearly more or less common in toxic
documents enter at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmetrics.llm import text_arrays
from cardmetrics.llm.documents import stored

#: The regression is fitted on at most this many labelled documents, drawn by a hash of their identifier.
FIT_DOCUMENTS = 20_000
MAX_WORDS = 500
#: Least standard score of a word's association with toxic documents.
MIN_SCORE = 5.5
GRADES = 4
STEM_BYTES = 4


class OrdinalModel(NamedTuple):
    """``words`` are ascending hashes; grade ``k`` is exceeded with the logistic chance of score minus ``thresholds[k]``."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _features(texts: pa.Array) -> Iterator[text_arrays.Words]:
    """Hashes of every word in lower case, and of its first letters, which inflected forms share."""
    texts = _bare(texts)
    yield text_arrays.words(texts, fold_case=True)
    starts = text_arrays.words(texts, fold_case=True, prefix=STEM_BYTES)
    yield starts._replace(hashes=~starts.hashes)


def word_counts(texts: pa.Array, words: np.ndarray) -> np.ndarray:
    """How often each text has each of ``words``, ascending hashes of words and word starts."""
    counts = np.zeros((len(texts), len(words)), np.int64)
    for found in _features(texts) if len(words) else ():
        at = np.minimum(np.searchsorted(words, found.hashes), len(words) - 1)
        hit = np.flatnonzero(words[at] == found.hashes)
        np.add.at(counts, (np.searchsorted(found.bounds, hit, "right") - 1, at[hit]), 1)
    return counts


def _bare(texts: pa.Array) -> pa.Array:
    """Texts with common punctuation turned into blanks, so that words are recognised before a comma or full stop."""
    table = str.maketrans({x: " " for x in ".,;:!?\"()[]*#$%&|<>"})
    return pa.array([(text or "").translate(table) for text in texts.to_pylist()], pa.string())


def fit_ordinal(counts: np.ndarray, grades: np.ndarray, words: np.ndarray, rounds: int = 400, penalty: float = 1e-5) -> OrdinalModel:
    """Fit weights and ordered thresholds by gradient steps on the likelihood of ``grades``."""
    features, levels = np.log1p(counts), max(1, int(grades.max(initial=0)))
    above = (grades[:, None] > np.arange(levels)).astype(float)
    share = np.clip(above.mean(axis=0), 1e-4, 1 - 1e-4) if len(grades) else np.full(levels, 1e-4)
    # The first threshold and the logarithms of the gaps to the next ones are free, so the order always holds.
    free = np.concatenate((np.zeros(len(words)), [-np.log(share[0] / (1 - share[0]))], np.zeros(levels - 1)))
    mean, power = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, rounds + 1):
        weights, thresholds = free[:len(words)], _thresholds(free[len(words):])
        over = 1 / (1 + np.exp(-np.clip((features @ weights)[:, None] - thresholds, -30, 30)))
        # Chance of the observed grade: exceeding the one below, not this one.
        edge = np.pad(over, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        slope = np.pad(over * (1 - over), ((0, 0), (1, 1)))
        row = np.arange(len(grades))
        chance = np.maximum(edge[row, grades] - edge[row, grades + 1], 1e-12)
        push = np.zeros_like(over)
        for level in range(levels):
            push[:, level] = ((grades == level + 1) * slope[:, level + 1] - (grades == level) * slope[:, level + 1]) / chance
        gap = -push.mean(axis=0) if len(grades) else np.zeros(levels)
        later = np.cumsum(gap[::-1])[::-1]
        change = np.concatenate((features.T @ push.sum(axis=1) / max(1, len(grades)) - penalty * weights,
                                 later[:1], later[1:] * np.exp(free[len(words) + 1:])))
        mean, power = 0.9 * mean + 0.1 * change, 0.999 * power + 0.001 * change ** 2
        free = free + 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(power / (1 - 0.999 ** step)) + 1e-8)
    return OrdinalModel(words, free[:len(words)], _thresholds(free[len(words):]))


def _thresholds(free: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate((free[:1], np.exp(free[1:]))))


def _telling_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Hashes of the words whose share of toxic documents differs most clearly from that of the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, text in text_arrays.slices(whole, whole.column("text")):
                whole_words, starts = _features(text)
                sets = [np.unique(np.concatenate([x.hashes[x.bounds[i]:x.bounds[i + 1]] for x in (whole_words, starts)])).view(np.int64)
                        for i in range(len(text))]
                toxic = np.repeat(batch.column("toxic").to_numpy(zero_copy_only=False), [len(x) for x in sets])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets)), pa.array(toxic)], ["word", "toxic"])

    total = labels.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    toxic, every = total["toxic"] or 0, total["all"]
    uses = (docs.select("text", "toxic").mapInArrow(run, "word long, toxic long").groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("uses")))
    rate = toxic / max(1, every)
    score = (F.col("toxic") - F.col("uses") * rate) / F.sqrt(F.col("uses") * rate * (1 - rate) + 1e-9)
    return (uses.where("uses >= 5").select("word", score.alias("score")).where(F.abs("score") >= MIN_SCORE)
            .orderBy(F.desc(F.abs("score")), "word").limit(MAX_WORDS))


def severity_grades(counts: np.ndarray, marks: np.ndarray, toxic: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """Grades for documents that are only labelled toxic or not.

    Toxic ones are split into equal parts by how many words they have that mark
    toxic documents; the others get 0.
    """
    uses = counts[:, marks].sum(axis=1)
    cuts = np.quantile(uses[toxic == 1], np.arange(1, grades - 1) / (grades - 1)) if (toxic == 1).any() else []
    return np.where(toxic == 1, 1 + np.searchsorted(cuts, uses, "left"), 0)


def fit_model(docs: DataFrame, labels: DataFrame, limit: int = FIT_DOCUMENTS) -> OrdinalModel:
    """Fit on at most ``limit`` labelled documents. A document labelled both ways counts as toxic; nulls are left out."""
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
             .groupBy(F.col("doc_id").cast("long").alias("labelled_id")).agg(F.max(F.col("toxic").cast("long")).alias("toxic")))
    known = stored(known.orderBy(F.xxhash64("labelled_id")).limit(limit), "toxicity")
    texts = docs.select(F.col("doc_id").cast("long").alias("labelled_id"), "text").join(known, "labelled_id")
    words = np.sort(np.array([x["word"] for x in _telling_words(texts, known).collect()], np.int64).view(np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, text in text_arrays.slices(whole, whole.column("text")):
                counts = word_counts(text, words)
                yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(list(counts), pa.list_(pa.int64()))], ["toxic", "counts"])

    rows = texts.select("text", "toxic").mapInArrow(run, "toxic long, counts array<long>")
    rows = rows.groupBy("toxic", "counts").agg(F.count("*").alias("rows")).collect()
    toxic = np.array([x["toxic"] for x in rows for _ in range(x["rows"])], np.int64)
    counts = np.array([x["counts"] for x in rows for _ in range(x["rows"])], np.int64).reshape(len(toxic), len(words))
    rate = lambda kind: (counts[toxic == kind] > 0).mean(axis=0) if (toxic == kind).any() else np.zeros(len(words))
    return fit_ordinal(counts, severity_grades(counts, rate(1) > rate(0), toxic), words)


def grade_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``severity`` (the expected grade), the likeliest ``grade``, and
    ``toxic``, whether any grade above 0 is likelier than none. A null or empty text has none of the words.
    """
    model = fit_model(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, text in text_arrays.slices(whole, whole.column("text")):
                score = np.log1p(word_counts(text, model.words)) @ model.weights
                over = 1 / (1 + np.exp(-np.clip(score[:, None] - model.thresholds, -30, 30)))
                chances = -np.diff(np.pad(over, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(over.sum(axis=1)), pa.array(chances.argmax(axis=1)), pa.array(over[:, 0] > 0.5)],
                    ["doc_id", "severity", "grade", "toxic"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, severity double, grade long, toxic boolean"))
