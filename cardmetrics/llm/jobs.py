"""The operators applied to the tables of a data folder, each with its usual settings.

Every job reads whole tables and returns what its operator's docstring says, also
for null, empty and very long texts, repeated rows and tables without rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardmetrics.llm import (alignment, best_fit, byte_bpe, exact_dedup, lexical_search, line_dedup, ngram_join, packing, pii,
                             quality_rules, sharding, toxicity)
from cardmetrics.llm.documents import read
from cardmetrics.llm.vocabulary import read_ranks


def _vocabulary_file(name: str) -> str:
    """A file of the vocabulary folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vocabulary() -> dict[bytes, int]:
    """The 50,256 byte-level tokens of the vocabulary folder."""
    return read_ranks(_vocabulary_file("byte_bpe_50k.tiktoken"))


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_rules.rate_documents(read(spark, data_dir), read(spark, data_dir, "labels"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return packing.pack_documents(read(spark, data_dir), vocabulary())


def group_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    return ngram_join.similar_groups(read(spark, data_dir))


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return toxicity.grade_documents(read(spark, data_dir), read(spark, data_dir, "labels"))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_dedup.exact_duplicates(read(spark, data_dir))


def remove_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_dedup.remove_boilerplate(read(spark, data_dir))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharding.shard_documents(read(spark, data_dir))


def round_trip_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return byte_bpe.round_trip(read(spark, data_dir), vocabulary())


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return pii.personal_data(read(spark, data_dir))


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return lexical_search.best_documents(read(spark, data_dir), read(spark, data_dir, "benchmark"))


def align_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    with open(_vocabulary_file("piece_bpe_32k.model"), "rb") as model:
        return alignment.alignment_digests(read(spark, data_dir), vocabulary(), model.read())


def fill_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    with open(_vocabulary_file("word_bpe_49k.json"), encoding="utf-8") as definition:
        return best_fit.pack_documents(read(spark, data_dir), definition.read())
