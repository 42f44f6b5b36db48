"""Jobs for the staged models, the transaction view and the three marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmetrics.operators.staging import own_currency_conversion as convert_by_own_rate
from cardmetrics.plans.inputs import Reports


def stage_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed acceptance report: flags, timestamp, date parts, five rates and the USD amount."""
    return Reports(spark, data_dir).staged_acceptance


def stage_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed chargeback report: active and chargeback flags."""
    return Reports(spark, data_dir).staged_chargebacks


def payment_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged transaction with chargeback status, status flags and gross and net revenue."""
    return Reports(spark, data_dir).transactions


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mart, ordered by date."""
    return Reports(spark, data_dir).daily.orderBy(F.col("transaction_date").asc_nulls_last())


def country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country mart, highest net revenue first."""
    return Reports(spark, data_dir).country.orderBy(
        F.col("total_net_revenue_usd").desc_nulls_last(), F.col("country").asc_nulls_last(),
        F.col("currency").asc_nulls_last())


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary mart per date, country and currency."""
    return Reports(spark, data_dir).summary


def own_currency_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD amounts by the row's own currency rate beside the default conversion."""
    return convert_by_own_rate(Reports(spark, data_dir).acceptance_raw)


def conversion_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency, how often and how far the default conversion departs from the own-currency one."""
    rows = convert_by_own_rate(Reports(spark, data_dir).acceptance_raw)
    a, b = F.col("amount_usd"), F.col("amount_usd_own")
    differ = (a.isNull() != b.isNull()) | (
        a.isNotNull() & b.isNotNull() & (F.abs(a - b) > F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))))
    return rows.groupBy("currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(differ).alias("rows_differ"),
        F.sum("amount_usd").alias("default_usd_total"),
        F.sum("amount_usd_own").alias("own_usd_total"),
    )

