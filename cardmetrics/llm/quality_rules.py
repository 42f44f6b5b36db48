"""Quality rules whose cutoffs provably reject few good documents.

Every document gets a few measures of poor text, in percent, and is rejected if
any of them is above its cutoff. For each stratum (language by default) the
cutoffs move together along one path, from rejecting nothing to rejecting every
trace. Halfway they equal the highest values of good documents in the other
strata, so the path does not depend on the labels that test it.

Labelled documents decide how far down the path a stratum may go: testing stops
at the first step whose exact binomial test no longer shows that it rejects at
most the allowed share of good documents. Testing in this fixed order needs no
correction within a stratum; across strata the error level is divided by their
number. With probability ``confidence``, no stratum loses more than ``risk`` of
the good documents that pass the base rules. With four strata, 217 good labels in
one are enough to prove a step that loses none of them.

Of the proven steps, the one is used that removes the most poor documents after
charging for the good ones it loses. A stratum with too few labels keeps
everything but what the fixed base rules reject.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cardmetrics.llm import text_arrays
from cardmetrics.llm.documents import stored

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
SHOUTING = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ!", np.uint8))
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouting")
#: Measure of poor text: the count in the numerator and the one it is a share of.
MEASURES = {"symbols": ("n_symbols", "word_chars"), "repeated_words": ("n_repeat_words", "n_words"),
            "repeated_lines": ("n_dup_lines", "n_lines"), "shouting": ("n_shouting", "word_chars")}
#: Steps on the path of cutoffs.
STEPS = 100
#: How many poor documents, as a share of all poor ones, must go for each share of good ones lost.
PRICE_OF_GOOD = 5.0


def repeated_words(hashes: np.ndarray, window: int = WINDOW) -> int:
    """Number of words that lie in a run of ``window`` words found at least twice."""
    if hashes.size <= window:
        return 0
    runs = text_arrays.ngrams(hashes, window)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not twice.size:
        return 0
    at = np.flatnonzero(np.isin(runs, twice))
    cover = np.zeros(hashes.size + 1, np.int64)
    cover[at] += 1
    cover[at + window] -= 1
    return int(np.count_nonzero(np.cumsum(cover)))


def _lines(text: str | None) -> tuple[int, int]:
    """Lines that have a word, and how many of them equal an earlier one."""
    blank = text_arrays.WHITE_SPACE.decode()
    lines = [line for line in (text or "").split("\n") if line.strip(blank)]
    return len(lines), len(lines) - len(set(lines))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch, text in text_arrays.slices(whole, whole.column("row").field("text")):
            found = text_arrays.words(text, count=(text_arrays.LEADING, SYMBOLS, SHOUTING))
            chars, symbols, shouting = (text_arrays.sums(x, found.bounds) for x in found.counts)
            repeats = [repeated_words(found.hashes[a:b]) for a, b in zip(found.bounds, found.bounds[1:])]
            lines = np.array([_lines(x) for x in text.to_pylist()], np.int64).reshape(-1, 2)
            columns = (np.diff(found.bounds), chars, symbols, lines[:, 1], repeats, lines[:, 0], shouting)
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(x, pa.int64()) for x in columns)],
                                             ["row", *COUNTS])


def count_features(docs: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Counts over the whole text of every row, beside the row itself or its columns ``keep``, as ``row``.

    A null text has no words and no lines.
    """
    rows = docs.select(F.struct("*").alias("row"))
    counted = rows.mapInArrow(_count, StructType([*rows.schema, *(StructField(x, LongType()) for x in COUNTS)]))
    return counted if keep is None else counted.select(F.struct(*(f"row.`{x}`" for x in keep)).alias("row"), *COUNTS)


def _percent(part: str, whole: str) -> F.Column:
    return F.coalesce(F.ceil(F.try_divide(100 * F.col(part), F.col(whole))), F.lit(0)).cast("int")


def base_failed() -> F.Column:
    """Too short a text, or one that mostly repeats itself."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def binomial_tail(failures: int, trials: int, rate: float) -> float:
    """Exact chance of at most ``failures`` in ``trials`` when each fails with probability ``rate``."""
    log = (math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
           + k * math.log(rate) + (trials - k) * math.log1p(-rate) for k in range(failures + 1))
    return min(1.0, math.fsum(map(math.exp, log)))


def best_cutoff(values: np.ndarray, good: np.ndarray, poor: np.ndarray, risk: float, level: float) -> int:
    """The cutoff for the values of one stratum: documents above it are rejected; 100 rejects none.

    ``good`` and ``poor`` count the labelled documents with each of ``values``.
    """
    best, gain = 100, 0.0
    for cutoff in range(99, -1, -1):
        lost, caught = int(good[values > cutoff].sum()), int(poor[values > cutoff].sum())
        if lost > risk * good.sum() or binomial_tail(lost, int(good.sum()), risk) > level:
            break
        now = caught / max(1, poor.sum()) - PRICE_OF_GOOD * lost / max(1, good.sum())
        if now > gain:
            best, gain = cutoff, now
    return best


def _path(usual: F.Column) -> F.Column:
    """Falling cutoffs for one measure: 100 first, ``usual`` halfway, 0 last."""
    half = STEPS // 2
    return F.transform(F.sequence(F.lit(0), F.lit(STEPS)), lambda step: F.floor(
        F.when(step <= half, 100 - (100 - usual) * step / half).otherwise(usual * (STEPS - step) / half)).cast("int"))


def _paths(labelled: DataFrame) -> dict[str, F.Column]:
    """For each measure the path of a row's ``stratum``, from the good documents of all others."""
    highest = labelled.where("quality = 1").groupBy("stratum").agg(*(F.max(name).alias(name) for name in MEASURES))
    highest = highest.unpivot("stratum", list(MEASURES), "measure", "highest")
    order = Window.partitionBy("measure").orderBy(F.desc("highest"), "stratum")
    # Two rows for each measure: the second highest serves the stratum that has the highest.
    top = highest.withColumn("place", F.row_number().over(order)).where("place <= 2").orderBy("place").collect()
    paths = {}
    for name in MEASURES:
        (first, most), (_, next_most) = ([(x["stratum"], x["highest"]) for x in top if x["measure"] == name] + [(None, 0)] * 2)[:2]
        paths[name] = _path(F.when(F.col("stratum") == F.lit(first), F.lit(next_most)).otherwise(F.lit(most)))
    return paths


def select_cutoffs(features: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02,
                   confidence: float = 0.95) -> DataFrame:
    """One row per stratum with its cutoff for every measure, from all labelled documents that pass the base rules.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor). A document that
    is labelled both ways counts as good; null labels are left out.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
             .groupBy(F.col("doc_id").cast("long").alias("labelled_id")).agg(F.max("quality").alias("quality")))
    measured = features.where(~base_failed()).select(
        F.col("row.doc_id").cast("long").alias("labelled_id"), F.coalesce(F.col(f"row.`{stratum}`").cast("string"), F.lit("")).alias("stratum"),
        *(_percent(*pair).alias(name) for name, pair in MEASURES.items()))
    labelled = stored(measured.join(known, "labelled_id"), "quality_rules")
    paths = _paths(labelled)
    # The earlier on the path a document is rejected, the higher its value.
    value = F.greatest(*(STEPS + 1 - F.size(F.filter(path, lambda cutoff: F.col(name) <= cutoff)) for name, path in paths.items()))
    spread = stored(labelled.groupBy("stratum", value.alias("value"))
                    .agg(F.sum(F.expr("int(quality = 1)")).alias("good"), F.sum(F.expr("int(quality = 0)")).alias("poor")), "quality_rules")
    level = (1 - confidence) / max(1, spread.select("stratum").distinct().count())

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        cutoff = best_cutoff(*(group[x].to_numpy() for x in ("value", "good", "poor")), risk, level)
        return pd.DataFrame({"stratum": [group["stratum"].iloc[0]], "step": [STEPS - cutoff]})

    chosen = spread.groupBy("stratum").applyInPandas(choose, "stratum string, step int")
    return stored(chosen.select("stratum", *(F.get(path, F.col("step")).alias(name) for name, path in paths.items())), "quality_rules")


def judge(features: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``features`` with ``base_failed``, ``failed_measures`` and ``kept`` for every row."""
    limits = cutoffs.select(F.col("stratum"), F.struct(*MEASURES).alias("limits"))
    joined = features.join(limits, F.coalesce(F.col(f"row.`{stratum}`").cast("string"), F.lit("")) == F.col("stratum"), "left")
    failed = F.array_compact(F.array(*(F.when(_percent(*pair) > F.col(f"limits.{name}"), F.lit(name))
                                       for name, pair in MEASURES.items())))
    judged = joined.withColumns({"base_failed": base_failed(), "failed_measures": failed})
    return (judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_measures") == 0))
            .drop("stratum", "limits"))


def rate_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **limits: float) -> DataFrame:
    """One row per row of ``docs``: its identifier, counts, and whether it is kept, and why not.

    Repeated rows are judged alike; an empty table gives no rows.
    """
    features = stored(count_features(docs, ("doc_id", stratum)), "quality_rules")
    judged = judge(features, select_cutoffs(features, labels, stratum, **limits), stratum)
    return judged.select("row.doc_id", *COUNTS[:5], "base_failed", "kept", "failed_measures")


def keep_good_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **limits: float) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged. Texts are counted twice rather than shuffled or stored."""
    cutoffs = select_cutoffs(count_features(docs, ("doc_id", stratum)), labels, stratum, **limits)
    return judge(count_features(docs), cutoffs, stratum).where("kept").select("row.*")
