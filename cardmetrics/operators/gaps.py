"""Why transactions lack chargeback data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmetrics.functions.flags import clean_text
from cardmetrics.operators.common import filter_by_keys, join_apart_from_nulls
from cardmetrics.operators.deliveries import CHARGEBACK_FLAGS


def missing_chargeback_causes(unmatched: DataFrame, chargebacks: DataFrame, notices: DataFrame, unmatched_count: int | None = None) -> DataFrame:
    """Every transaction without chargeback data, with the first cause that applies.

    ``unmatched`` should be stored. Causes are ``null_key``, ``respelled_key`` (the
    chargeback report has the key in another spelling, shown as ``matched_ref``),
    ``late_notice`` and ``no_record``. Both reports are first reduced to the keys in question.
    """
    asked = unmatched.select("external_ref", "transaction_date", "source", "country", "state", clean_text(F.col("external_ref")).alias("cleaned"))
    spelled = chargebacks.select(clean_text(F.col("external_ref")).alias("cleaned"), "external_ref")
    spelled = (filter_by_keys(spelled, asked.select("cleaned").where(F.col("cleaned").isNotNull()).distinct(), "cleaned", "left_semi", unmatched_count)
               .groupBy("cleaned").agg(F.min("external_ref").alias("matched_ref")))
    late = notices.where(F.col("chargeback").isin(list(CHARGEBACK_FLAGS))).select("external_ref")
    late = (filter_by_keys(late, asked.select("external_ref").where(F.col("external_ref").isNotNull()).distinct(), "external_ref", "left_semi", unmatched_count)
            .distinct().withColumn("noticed", F.lit(True)))
    found = join_apart_from_nulls(join_apart_from_nulls(asked, spelled, "cleaned", "left"), late, "external_ref", "left")
    cause = (F.when(F.col("external_ref").isNull(), "null_key").when(F.col("matched_ref").isNotNull(), "respelled_key")
             .when(F.col("noticed"), "late_notice").otherwise("no_record"))
    return found.select("external_ref", "transaction_date", "source", "country", "state", cause.alias("cause"), "matched_ref")
