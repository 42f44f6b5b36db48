"""Removal of lines that many sites share.

Every line is known by a hash. HyperLogLog sketches of the sites that have it
merge by aggregation, so memory per line stays small however many sites there
are; only lines whose estimate is close to the threshold get an exact distinct
count. Lines with fewer occurrences than the threshold need neither.

Where a whole document stands on many sites, all its lines do, though none is
boilerplate. Documents that consist mostly of widespread lines are therefore
compared with each other, and the sites are counted again with one document for
each group of similar ones. A notice then still has many sites and goes
everywhere, also from pages that hold nothing else; the lines of a copied
article have few and stay, for the removal of near copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmetrics.llm import ngram_join
from cardmetrics.llm.documents import stored
from cardmetrics.llm.text_arrays import WHITE_SPACE

MIN_SITES = 10
#: Estimates within this share of the threshold are counted exactly: over six standard errors of a sketch.
DOUBT = 0.1
#: Documents with more than this share of widespread lines are compared with each other, as they may be copies.
MOSTLY_SHARED = 0.8
#: A million hashes take 8 MB in every task.
BROADCAST_LINES = 1_000_000


def _hashes(text: str) -> F.Column:
    """A hash for each line without outer white space; null for lines without a word."""
    bare = lambda line: F.btrim(line, F.lit(WHITE_SPACE.decode()))
    return F.transform(F.split(text, "\n"), lambda line: F.when(bare(line) != "", F.xxhash64(bare(line))))


def _widespread(lines: DataFrame, min_sites: int) -> DataFrame:
    """Every ``line`` that stands beside at least ``min_sites`` distinct values of ``site``."""
    frequent = stored(lines.groupBy("line").agg(F.count("*").alias("uses")).where(F.col("uses") >= min_sites).select("line"), "line_dedup")
    # Written once, so that texts are not cut into lines again for the exact counts.
    lines = stored(lines.join(frequent, "line", "left_semi").select("line", "site"), "line_dedup")
    sites = stored(lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites")), "line_dedup")
    unsure = F.abs(F.col("sites") - min_sites) <= F.ceil(F.lit(DOUBT * min_sites))
    exact = lines.join(sites.where(unsure), "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("sites"))
    return stored(sites.where(~unsure).union(exact).where(F.col("sites") >= min_sites).select("line"), "line_dedup")


def _among(lines: np.ndarray, known: np.ndarray) -> np.ndarray | None:
    """Which of ``lines`` are in the ascending ``known``; None if none is."""
    if not len(known):
        return None
    found = known[np.minimum(np.searchsorted(known, lines), len(known) - 1)] == lines
    return found if found.any() else None


def _marked(docs: DataFrame, lines: DataFrame, broadcast_lines: int) -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``hit``: for each line of its text whether it is in ``lines``; null if none is."""
    hashes = F.coalesce(F.transform(_hashes("text"), lambda line: F.coalesce(line, F.lit(0))), F.array().cast("array<long>"))
    if lines.count() <= broadcast_lines:
        known = docs.sparkSession.sparkContext.broadcast(np.sort(lines.toPandas()["line"].to_numpy(np.int64)))

        def among_known(own: pd.Series) -> pd.Series:
            return pd.Series([_among(x, known.value) for x in own], dtype=object)

        return docs.select(F.struct("*").alias("row"), F.pandas_udf(among_known, "array<boolean>")(hashes).alias("hit"))

    def among_found(own: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_among(x, y) for x, y in zip(own, found)], dtype=object)

    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("digest"), hashes.alias("hashes"))
    found = stored(docs.select(F.xxhash64("text").alias("digest"), F.explode(F.array_distinct(_hashes("text"))).alias("line"))
                   .distinct().join(lines, "line").groupBy("digest").agg(F.sort_array(F.collect_list("line")).alias("found")), "line_dedup")
    rows = rows.join(found, "digest", "left").withColumn("found", F.coalesce("found", F.array().cast("array<long>")))
    return rows.select("row", F.pandas_udf(among_found, "array<boolean>")("hashes", "found").alias("hit"))


def _kept_lines() -> F.Column:
    return F.filter(F.split("row.text", "\n"), lambda line, place: ~F.get("hit", place))


def shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES, broadcast_lines: int = BROADCAST_LINES) -> DataFrame:
    """``line``, the hash of every line that at least ``min_sites`` distinct sites have, similar documents counted once.

    Null sites do not count.
    """
    placed = docs.where(F.col(f"`{site}`").isNotNull())
    spread = _widespread(placed.select(F.col(f"`{site}`").cast("string").alias("site"), F.explode(_hashes("text")).alias("line"))
                         .where("line is not null"), min_sites)
    own = F.array_distinct(F.filter(_hashes("row.text"), lambda line, place: F.get("hit", place)))
    mostly = F.length(F.array_join(_kept_lines(), "\n")) < (1 - MOSTLY_SHARED) * F.length("row.text")
    holders = stored(_marked(placed, spread, broadcast_lines).where("hit is not null")
                     .select(F.col(f"row.`{site}`").cast("string").alias("site"), own.alias("lines"), F.when(mostly, F.col("row.text")).alias("text"))
                     .withColumn("digest", F.xxhash64("text")), "line_dedup")
    suspects = holders.where("text is not null")
    if suspects.isEmpty():
        return spread
    texts = suspects.groupBy(F.col("digest").alias("doc_id")).agg(F.min("text").alias("text"))
    groups = stored(ngram_join.similar_groups(texts).select(F.col("doc_id").alias("digest"), "component_id"), "line_dedup")
    grouped = suspects.select("digest", "site", "lines").join(groups, "digest")
    # The document of a group that counts is one on its first site; all lines of the group count there.
    first = grouped.groupBy("component_id").agg(F.min("site").alias("site"))
    once = grouped.drop("site").join(first, "component_id").select("site", F.explode("lines").alias("line"))
    others = holders.where("text is null").select("site", F.explode("lines").alias("line"))
    return _widespread(others.union(once), min_sites)


def clean_documents(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES,
                    broadcast_lines: int = BROADCAST_LINES) -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``cleaned``, its text without shared lines, and ``removed``, their number.

    A null text stays null, and texts without a shared line are not touched.
    Repeated rows are cleaned alike and count as one document. Up to
    ``broadcast_lines`` shared lines are sent to all tasks, so that the texts
    stay where they are; more are joined by a shuffle.
    """
    rows = _marked(docs, shared_lines(docs, site, min_sites, broadcast_lines), broadcast_lines)
    cut = F.col("hit").isNotNull()
    return rows.select("row", F.when(cut, F.array_join(_kept_lines(), "\n")).otherwise(F.col("row.text")).alias("cleaned"),
                       F.when(cut, F.size(F.filter("hit", lambda x: x))).otherwise(0).alias("removed"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """The rows of ``docs`` with ``text`` cleaned and, where there is one, ``n_chars`` brought up to date."""
    new = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    return clean_documents(docs, site, min_sites).select(*(new.get(x, F.col(f"row.`{x}`")).alias(x) for x in docs.columns))
