"""Jobs that load the raw reports, build every model, and refresh the marts after deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmetrics.functions.timestamps import written_date
from cardmetrics.operators import deliveries as D
from cardmetrics.operators import marts, publishing
from cardmetrics.operators.history import changed_between
from cardmetrics.operators.staging import stage_acceptance, stage_chargebacks
from cardmetrics.operators.transactions import payment_transactions, weighted_transactions
from cardmetrics.plans.inputs import Reports
from cardmetrics.sources import reports, storage

RAW_REPORTS = ("acceptance_report", "chargeback_report")


def load_raw(spark: SparkSession, frames: dict[str, DataFrame], target: str) -> DataFrame:
    """Check each report's declared text columns, replace its raw table under ``target``, count what was stored.

    The tables are named ``raw.acceptance_report`` and ``raw.chargeback_report`` in the catalog.
    """
    out = None
    spark.sql("CREATE DATABASE IF NOT EXISTS raw")
    for name, df in frames.items():
        checked = reports.check_columns(df, reports.SCHEMAS[name], name)
        storage.publish(checked, f"{target}/{name}")
        stored = storage.read_table(spark, f"{target}/{name}", reports.SCHEMAS[name])
        storage.name_table(spark, f"raw.{name}", f"{target}/{name}", stored.schema)
        row = stored.agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(name).alias("report"), "rows_loaded", F.lit(len(stored.columns)).cast("bigint").alias("columns_loaded"))
        out = row if out is None else out.unionByName(row)
    return out


def load_raw_reports(spark: SparkSession, data_dir: str, target: str | None = None,
                     source_format: str = "parquet") -> DataFrame:
    """Load both reports with their all-text schemas into raw tables; one row per report with rows loaded.

    ``source_format`` is ``parquet`` (``<name>.parquet``) or ``csv`` (headed
    exports in ``<name>.csv``, header checked against the documented columns).
    """
    target = target or storage.workspace(spark, "raw", data_dir)
    if source_format == "csv":
        frames = {name: reports.read_csv_report(spark, f"{data_dir.rstrip('/')}/{name}.csv", reports.SCHEMAS[name])
                  for name in RAW_REPORTS}
    else:
        frames = {name: reports.read_report(spark, data_dir, name) for name in RAW_REPORTS}
    return load_raw(spark, frames, target)


def load_bucketed_reports(spark: SparkSession, data_dir: str, buckets: int, database: str = "raw_by_key") -> None:
    """Load both reports as catalog tables cut by transaction key, for repeated joins of the two without a shuffle.

    Choose ``buckets`` so that one bucket of the larger report fits in a task's memory.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in RAW_REPORTS:
        storage.store_in_buckets(reports.read_report(spark, data_dir, name), f"{database}.{name}",
                                 storage.run_folder(spark, "reports_by_key"), "external_ref", buckets)


def build_models(spark: SparkSession, acceptance: DataFrame, chargebacks: DataFrame, target: str) -> DataFrame:
    """Stage, join and publish the three marts under ``target``; one row per model with its row count.

    Staging and the transaction view are registered as temporary views
    (``stage_acceptance``, ``stage_chargebacks``, ``payment_transactions``, also
    named ``int_payment_transactions``) so they can be queried with SQL; they are
    recomputed on read. The stored marts are named ``mart_daily_metrics``,
    ``mart_country_metrics`` and ``mart_payment_summary`` in the catalog, so that
    other sessions can query them too. The marts are
    built from one (date, country, currency) pre-aggregation that is
    checkpointed, so the big join runs once for all three.
    """
    staged_a, staged_c = stage_acceptance(acceptance), stage_chargebacks(chargebacks)
    staged_a.createOrReplaceTempView("stage_acceptance")
    staged_c.createOrReplaceTempView("stage_chargebacks")
    payment_transactions(staged_a, staged_c).createOrReplaceTempView("payment_transactions")
    partials = storage.materialize(marts.summary_partials(weighted_transactions(staged_a, staged_c)),
                                   f"{target}/_partials")
    schemas = publishing.publish_marts(partials, target)
    stored = publishing.read_marts(spark, target, schemas)
    for name, mart in stored.items():
        storage.name_table(spark, f"mart_{name}", f"{target}/{name}", mart.schema)
    payment_transactions(staged_a, staged_c).createOrReplaceTempView("int_payment_transactions")
    counts = [
        acceptance.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("stage_acceptance").alias("model"), "rows"),
        chargebacks.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("stage_chargebacks").alias("model"), "rows"),
        partials.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("rows")).select(
            F.lit("payment_transactions").alias("model"), "rows"),
    ] + [stored[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model"), "rows")
         for name in publishing.MART_NAMES]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out.select("model", F.col("rows").cast("bigint").alias("rows"))


def build_all_models(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Full build over the reports in ``data_dir``: views, three published marts, rows per model."""
    r = Reports(spark, data_dir)
    target = target or storage.workspace(spark, "marts", data_dir)
    return storage.stored(build_models(spark, r.acceptance_raw, r.chargeback_raw, target), "model_rows")


# Per queryable name: accepted and charged-back transactions, all of them, and net revenue.
_TRANSACTION_TOTALS = ("count(*)", "count_if(is_accepted)", "count_if(is_chargeback)", "sum(net_revenue_usd)")


def query_marts_by_name(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build all models, then read control totals back through the names that analysts query."""
    target = target or storage.workspace(spark, "named_marts", data_dir)
    r = Reports(spark, data_dir)
    build_models(spark, r.acceptance_raw, r.chargeback_raw, target)
    out = None
    for name in ("int_payment_transactions", "mart_daily_metrics", "mart_country_metrics", "mart_payment_summary"):
        if name.startswith("int_"):
            total, accepted, charged, net = _TRANSACTION_TOTALS
        else:
            revenue = next(c for c in spark.table(name).columns if "net_revenue" in c)
            total, accepted, charged, net = (f"sum({c})" for c in (
                "total_transactions", "accepted_transactions", "chargeback_transactions", revenue))
        row = spark.sql(f"""SELECT '{name}' AS model, count(*) AS rows, coalesce({total}, 0) AS total_transactions,
            coalesce({accepted}, 0) AS accepted_transactions, coalesce({charged}, 0) AS chargeback_transactions,
            {net} AS net_revenue_usd FROM {name}""")
        out = row if out is None else out.unionByName(row)
    return out


def _empty_partitions(template: DataFrame, table: str, dates) -> None:
    """Leave no rows under ``dates`` in a dated table; ``template`` has its columns."""
    for d in dates:
        value = "__HIVE_DEFAULT_PARTITION__" if d is None else str(d)
        template.limit(0).drop("transaction_date").coalesce(1).write.mode("overwrite").parquet(f"{table}/transaction_date={value}")


_REPORT_OF = {"acceptance_updates": "acceptance_report", "chargeback_updates": "chargeback_report"}


def _arrived(r: Reports) -> DataFrame:
    """One row per delivery: ``updates``, ``delivery_id``, its number of ``rows`` and a ``digest`` of them."""
    out = None
    for name in _REPORT_OF:
        rows = r.updates(name)
        per_delivery = rows.groupBy("delivery_id").agg(
            F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("digest")
        ).select(F.lit(name).alias("updates"), "*")
        out = per_delivery if out is None else out.unionByName(per_delivery)
    return out


def _applied(spark: SparkSession, target: str, inputs: str, arrived: DataFrame) -> DataFrame | None:
    """The deliveries that the marts under ``target`` contain; None if they must be built anew.

    That is so when there are none yet, when the base reports were replaced, and
    when a delivery that was applied is gone or changed.
    """
    if not storage.exists(spark, f"{target}/base/_SUCCESS") or not storage.exists(spark, f"{target}/applied/_SUCCESS"):
        return None
    applied = storage.read_table(spark, f"{target}/applied", arrived.schema)
    if storage.read_table(spark, f"{target}/base").first()[0] != inputs or not applied.join(arrived, arrived.columns, "left_anti").isEmpty():
        return None
    return applied


def _build_base(spark: SparkSession, r: Reports, target: str, inputs: str, arrived: DataFrame) -> DataFrame:
    """Marts and their partial sums over the two reports alone. The record of the reports comes last, so a stop starts over."""
    partials = storage.stored(marts.summary_partials(r.weighted), "incremental_refresh")
    storage.publish(partials, f"{target}/partials", ["transaction_date"])
    publishing.publish_marts(partials, f"{target}/marts")
    storage.publish(arrived.limit(0).coalesce(1), f"{target}/applied")
    storage.publish(spark.createDataFrame([(inputs,)], "inputs string").coalesce(1), f"{target}/base")
    return storage.read_table(spark, f"{target}/applied", arrived.schema)


def incremental_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply the deliveries that arrived since the last run, and rewrite only the dates they affect.

    Beside the marts, ``target`` keeps their partial sums per date, country and
    currency and a record of the deliveries applied. The first run builds the
    marts over the two reports. Each run then takes the keys that show other rows
    with the new deliveries than without them, and computes the dates on which
    these stand or stood. The daily and summary marts get those dates rewritten;
    the country mart is rolled up anew from the partial sums. Without new
    deliveries no file is written. A run that was stopped is made good by the next one.
    Returns the refreshed daily mart.
    """
    r = Reports(spark, data_dir)
    target = target or storage.workspace(spark, "incremental_refresh", data_dir)
    marts_dir = f"{target}/marts"
    inputs = storage.fingerprint(spark, *(reports.table_path(data_dir, name) for name in RAW_REPORTS))
    arrived = storage.stored(_arrived(r), "incremental_refresh")
    applied = _applied(spark, target, inputs, arrived)
    if applied is None:
        applied = _build_base(spark, r, target, inputs, arrived)
    if not arrived.join(applied, arrived.columns, "left_anti").isEmpty():
        _apply_deliveries(spark, r, target, marts_dir, applied)
        storage.publish(arrived.coalesce(1), f"{target}/applied")
    return storage.read_table(spark, f"{marts_dir}/daily_metrics", marts.daily_metrics_from(marts.summary_partials(r.weighted)).schema)


def _apply_deliveries(spark: SparkSession, r: Reports, target: str, marts_dir: str, applied: DataFrame) -> None:
    merges = {"acceptance_updates": (D.merge_acceptance_updates, r.acceptance_raw, reports.ACCEPTANCE_COLUMNS),
              "chargeback_updates": (D.merge_chargeback_updates, r.chargeback_raw, reports.CHARGEBACK_COLUMNS)}
    changed, merged, merged_before = None, {}, {}
    for name, (merge, base, columns) in merges.items():
        known = F.broadcast(applied.where(F.col("updates") == name).select("delivery_id"))
        parts = merge(base, r.updates(name))
        storage.publish(parts["quarantine"], f"{target}/deliveries/{name}/quarantine")
        later = storage.materialize(parts["winners"], f"{target}/deliveries/{name}/winners")
        earlier = storage.stored(merge(base, r.updates(name).join(known, "delivery_id", "left_semi").select(*r.updates(name).columns))["winners"],
                                 "incremental_refresh")
        keys = changed_between(base, earlier, later, columns)
        changed = keys if changed is None else changed.union(keys)
        merged[name] = D.apply_winners(base, later, columns, later.count())
        merged_before[name] = D.apply_winners(base, earlier, columns, earlier.count())
    changed = storage.stored(changed.distinct(), "incremental_refresh")
    dates = storage.stored(publishing.affected_dates(changed, merged_before["acceptance_updates"], merged["acceptance_updates"]), "incremental_refresh")
    # Only transactions on affected dates are staged and joined again (the date is read from the raw
    # text before any rates are parsed); all other dates keep their stored partial sums.
    dated = merged["acceptance_updates"].withColumn("transaction_date", written_date(F.col("date_time")))
    affected_rows = publishing.restrict_to_dates(dated, dates, dates.count()).drop("transaction_date")
    recomputed = storage.stored(marts.summary_partials(
        weighted_transactions(stage_acceptance(affected_rows), stage_chargebacks(merged["chargeback_updates"]))), "incremental_refresh")
    partials = storage.read_table(spark, f"{target}/partials", recomputed.schema)
    emptied = publishing.refresh_dated_marts(spark, partials, recomputed, dates, marts_dir)
    storage.publish(recomputed, f"{target}/partials", ["transaction_date"], only_present_partitions=True)
    frames = {f"{marts_dir}/{name}": frame for name, frame in publishing.mart_frames(recomputed).items() if name in publishing.DATED_MARTS}
    for table, frame in (frames | {f"{target}/partials": recomputed}).items():
        _empty_partitions(frame, table, emptied)
