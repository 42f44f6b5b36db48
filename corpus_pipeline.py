"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it wrote: poor documents go, boilerplate
lines go, one document of each group of near copies stays, personal data are
masked, and the rest is cut into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmetrics.llm import jobs, line_dedup, ngram_join, packing, pii, quality_rules
from cardmetrics.llm.documents import read, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good_documents(docs, read(spark, sf_dir, "labels"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return line_dedup.remove_boilerplate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return ngram_join.keep_one_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pii.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.bucket_documents(docs, jobs.vocabulary())


STAGES = [("quality rules", keep_good), ("line dedup", remove_shared_lines), ("near copies", drop_near_copies),
          ("personal data", mask_personal_data), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents in ``sf_dir``; each result is written and read back for the next."""
    docs = read(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
