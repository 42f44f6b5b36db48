"""Lazily built inputs shared by the jobs of one run."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardmetrics.operators import marts, quality, staging, transactions
from cardmetrics.operators.common import filter_by_keys
from cardmetrics.sources import reports, storage


class Reports:
    """The two processor reports in ``data_dir`` and the models derived from them.

    Nothing is computed until a result is asked for; each property is a lazy
    DataFrame, so Catalyst prunes the columns and rows a job does not use.
    """

    def __init__(self, spark: SparkSession, data_dir: str,
                 acceptance: DataFrame | None = None, chargebacks: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._acceptance = acceptance
        self._chargebacks = chargebacks

    @classmethod
    def from_tables(cls, spark: SparkSession, acceptance_table: str = "acceptance_report",
                    chargeback_table: str = "chargeback_report") -> "Reports":
        """Reports read from named catalog tables or views (checked against the documented columns)."""
        return cls(spark, "", acceptance=reports.check_columns(
                       spark.table(acceptance_table), reports.ACCEPTANCE_SCHEMA, acceptance_table),
                   chargebacks=reports.check_columns(
                       spark.table(chargeback_table), reports.CHARGEBACK_SCHEMA, chargeback_table))

    @classmethod
    def from_csv(cls, spark: SparkSession, acceptance_path: str, chargeback_path: str) -> "Reports":
        """Reports read from the processor's headed CSV exports (header checked, all columns as text)."""
        return cls(spark, "", acceptance=reports.read_csv_report(spark, acceptance_path, reports.ACCEPTANCE_SCHEMA),
                   chargebacks=reports.read_csv_report(spark, chargeback_path, reports.CHARGEBACK_SCHEMA))

    @cached_property
    def acceptance_raw(self) -> DataFrame:
        if self._acceptance is not None:
            return self._acceptance
        return reports.read_acceptance(self.spark, self.data_dir)

    @cached_property
    def chargeback_raw(self) -> DataFrame:
        if self._chargebacks is not None:
            return self._chargebacks
        return reports.read_chargebacks(self.spark, self.data_dir)

    @cached_property
    def staged_acceptance(self) -> DataFrame:
        return staging.stage_acceptance(self.acceptance_raw)

    @cached_property
    def staged_chargebacks(self) -> DataFrame:
        return staging.stage_chargebacks(self.chargeback_raw)

    @cached_property
    def weighted(self) -> DataFrame:
        return transactions.weighted_transactions(self.staged_acceptance, self.staged_chargebacks)

    @cached_property
    def transactions(self) -> DataFrame:
        return transactions.payment_transactions(self.staged_acceptance, self.staged_chargebacks)

    def transactions_of(self, rows: DataFrame, job: str) -> DataFrame:
        """The transaction view of a few staged ``rows``, which are stored first.

        Only chargebacks of their keys are counted, so neither report is shuffled.
        """
        rows = storage.stored(rows, job)
        keys = rows.select("external_ref").where("external_ref is not null").distinct()
        notices = filter_by_keys(self.staged_chargebacks, keys, "external_ref", "left_semi", rows.count())
        return transactions.payment_transactions(rows, notices)

    @cached_property
    def unmatched(self) -> DataFrame:
        return transactions.unmatched_transactions(self.staged_acceptance, self.chargeback_raw)

    @cached_property
    def partials(self) -> DataFrame:
        return marts.summary_partials(self.weighted)

    @cached_property
    def daily(self) -> DataFrame:
        return marts.daily_metrics_from(self.partials)

    @cached_property
    def country(self) -> DataFrame:
        return marts.country_metrics_from(self.partials)

    @cached_property
    def summary(self) -> DataFrame:
        return marts.payment_summary_from(self.partials)

    @cached_property
    def overlap(self) -> DataFrame:
        return quality.key_overlap(self.acceptance_raw, self.chargeback_raw)

    def updates(self, name: str) -> DataFrame:
        return reports.read_report(self.spark, self.data_dir, name)
