"""Jobs that process the reports as streams and return the tables the streams maintain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmetrics.sources import reports, storage
from cardmetrics.streaming import streams as S

# Version of the streams' state and sink layout. It is part of every stream's folder, so a
# change to a stream's stateful logic starts from fresh progress instead of resuming
# from state written by an incompatible earlier version.
STREAM_LAYOUT = "v5"


def _target(spark: SparkSession, job: str, data_dir: str, name: str) -> str:
    """The folder of a stream's progress and results, a new one after its source table was replaced."""
    base = f"{storage.workspace(spark, job, data_dir)}/{STREAM_LAYOUT}"
    return f"{base}/{storage.generation(spark, reports.table_path(data_dir, name), f'{base}/files')}"


def _source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return S.read_stream(spark, reports.table_path(data_dir, name), reports.SCHEMAS[name])


def stream_ingest_acceptance_updates(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest acceptance deliveries as a stream: good rows appended, bad rows quarantined, restartable."""
    target = target or _target(spark, "stream_ingest_acceptance_updates", data_dir, "acceptance_updates")
    S.ingest_acceptance_deliveries(_source(spark, data_dir, "acceptance_updates"), target)
    return storage.read_table(spark, f"{target}/ingested", reports.ACCEPTANCE_UPDATES_SCHEMA)


def stream_daily_counts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Running daily transaction, acceptance and decline counts over the streamed acceptance report."""
    target = target or _target(spark, "stream_daily_counts", data_dir, "acceptance_report")
    S.run_complete_aggregate(S.daily_counts(_source(spark, data_dir, "acceptance_report")), target, "daily_counts")
    return storage.read_table(spark, f"{target}/daily_counts")


def stream_declined_alerts(spark: SparkSession, data_dir: str, threshold: float = 25_000_000,
                           target: str | None = None) -> DataFrame:
    """Declined USD amounts per country and currency from the stream, flagged above ``threshold``."""
    target = target or _target(spark, "stream_declined_alerts", data_dir, "acceptance_report")
    S.run_complete_aggregate(S.declined_by_pair(_source(spark, data_dir, "acceptance_report")), target, "declined")
    table = storage.read_table(spark, f"{target}/declined")
    return table.select("country", "currency", "declined_transactions", "declined_amount_usd",
                        (F.col("declined_amount_usd") > F.lit(float(threshold))).alias("over_threshold"))


def stream_chargeback_status(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Latest chargeback status per transaction maintained from the stream of notices."""
    target = target or _target(spark, "stream_chargeback_status", data_dir, "chargeback_updates")
    S.run_changelog(S.latest_status_changes(_source(spark, data_dir, "chargeback_updates")), target)
    return S.current_status(storage.read_table(spark, f"{target}/changes"))


def stream_dedupe_acceptance(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One row per transaction key from the streamed acceptance report, each key emitted once."""
    target = target or _target(spark, "stream_dedupe_acceptance", data_dir, "acceptance_report")
    S.dedupe_by_key(_source(spark, data_dir, "acceptance_report"), target)
    return storage.read_table(spark, f"{target}/deduped", reports.ACCEPTANCE_SCHEMA)


def stream_dispute_cases(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """A dispute case for each accepted payment charged back, opened once the streams of payments and notices have both told of it."""
    names = ("acceptance_report", "chargeback_updates")
    if target is None:
        base = f"{storage.workspace(spark, 'stream_dispute_cases', data_dir)}/{STREAM_LAYOUT}"
        target = "/".join([base, *(storage.generation(spark, reports.table_path(data_dir, name), f"{base}/files_{name}") for name in names)])
    S.run_changelog(S.dispute_changes(*(_source(spark, data_dir, name) for name in names)), target)
    return S.dispute_cases(storage.read_table(spark, f"{target}/changes"))
