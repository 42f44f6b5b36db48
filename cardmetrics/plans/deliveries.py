"""Jobs applying and analysing late deliveries of both reports."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmetrics.operators import deliveries as D
from cardmetrics.operators import history
from cardmetrics.operators.common import keep_rows
from cardmetrics.plans.inputs import Reports
from cardmetrics.sources import storage
from cardmetrics.sources.reports import ACCEPTANCE_COLUMNS, CHARGEBACK_COLUMNS, table_path

# Default point in time for reconstructing the report: the end of the first quarter.
DEFAULT_AS_OF = "2019-03-31 23:59:59"


def write_merge(spark: SparkSession, base: DataFrame, parts: dict[str, DataFrame], columns, target: str) -> DataFrame:
    """Write a merge's quarantine, conflicts, winners and merged table under ``target``; return the merged table.

    The winners are written first and counted, so a delivery touching few keys
    is broadcast against the base instead of shuffling the whole base report.
    """
    storage.publish(parts["quarantine"], f"{target}/quarantine")
    storage.publish(parts["conflicts"], f"{target}/conflicts")
    winners = storage.materialize(parts["winners"], f"{target}/winners")
    merged = D.apply_winners(base, winners, columns, winners.count())
    storage.publish(merged, f"{target}/merged")
    return storage.read_table(spark, f"{target}/merged")


def merge_acceptance_updates(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert validated acceptance deliveries into the report, latest version per key."""
    r = Reports(spark, data_dir)
    parts = D.merge_acceptance_updates(r.acceptance_raw, r.updates("acceptance_updates"))
    return write_merge(spark, r.acceptance_raw, parts, ACCEPTANCE_COLUMNS,
                       target or storage.run_folder(spark, "merge_acceptance_updates"))


def merge_chargeback_updates(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert validated chargeback notices into the chargeback report, latest notice per key."""
    r = Reports(spark, data_dir)
    parts = D.merge_chargeback_updates(r.chargeback_raw, r.updates("chargeback_updates"))
    return write_merge(spark, r.chargeback_raw, parts, CHARGEBACK_COLUMNS,
                       target or storage.run_folder(spark, "merge_chargeback_updates"))


def acceptance_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The acceptance report as it stood after the deliveries received up to ``as_of``."""
    r = Reports(spark, data_dir)
    return D.merge_acceptance_updates(r.acceptance_raw, r.updates("acceptance_updates"), as_of=as_of)["merged"]


def restated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose accepted or declined state a later delivery changed."""
    r = Reports(spark, data_dir)
    parts = D.merge_acceptance_updates(r.acceptance_raw, r.updates("acceptance_updates"))
    winners = storage.stored(parts["winners"], "restated_transactions")
    return D.restated_transactions(r.acceptance_raw, winners, winners.count())


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acceptance delivery: rows, bad rows, new transactions, restatements and lateness."""
    r = Reports(spark, data_dir)
    updates = r.updates("acceptance_updates")
    mentioned = updates.select("external_ref").where(F.col("external_ref").isNotNull()).distinct().count()
    return D.delivery_summary(r.acceptance_raw, updates, mentioned)


def chargeback_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose chargeback status was reported both ways."""
    return D.chargeback_reversals(Reports(spark, data_dir).updates("chargeback_updates"))


def transaction_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every version of each transaction with the period in which it was current.

    The history and the quarantined delivery rows are stored under ``target``. As
    long as neither the report nor the deliveries change, a rerun returns what is stored.
    """
    r = Reports(spark, data_dir)
    target = target or storage.workspace(spark, "transaction_history", data_dir)
    inputs = storage.fingerprint(spark, *(table_path(data_dir, name) for name in ("acceptance_report", "acceptance_updates")))
    finished = f"{target}/{hashlib.sha1(inputs.encode()).hexdigest()[:12]}"
    if not storage.exists(spark, f"{finished}/history/_SUCCESS"):
        checked = D.with_problem(r.updates("acceptance_updates"), "acceptance")
        storage.publish(keep_rows(checked, F.col("problem").isNotNull()), f"{finished}/quarantine")
        good = storage.stored(keep_rows(checked, F.col("problem").isNull()), "transaction_history")
        changes = storage.stored(history.state_changes(r.acceptance_raw, good, ACCEPTANCE_COLUMNS, good.count()), "transaction_history")
        storage.publish(history.transaction_history(r.acceptance_raw, changes, ACCEPTANCE_COLUMNS, changes.count()), f"{finished}/history")
    return storage.read_table(spark, f"{finished}/history")
