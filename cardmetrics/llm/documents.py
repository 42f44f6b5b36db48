"""Reading document tables, and carrying whole rows past an operator's own columns."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmetrics.sources import storage

#: The white space that separates words, as the inside of a regular-expression class.
WHITE_SPACE = r"\x20\x09-\x0D"


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pack(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the whole row as ``row``, so that no column of the input can clash with new ones."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"), F.struct("*").alias("row"))


def unpack(packed: DataFrame) -> DataFrame:
    return packed.select("row.*")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder of the cluster's shared storage and read back.

    Later steps neither compute it again nor lose it with an executor.
    """
    return storage.materialize(df, f"{storage.workspace(df.sparkSession, job)}/{uuid.uuid4().hex}")
