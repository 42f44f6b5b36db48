"""Streaming operators over the processor reports read as file streams."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardmetrics.functions.flags import ACCEPTED, DECLINED, is_state
from cardmetrics.operators.common import keep_rows
from cardmetrics.operators.deliveries import with_problem
from cardmetrics.operators.staging import stage_acceptance
from cardmetrics.sources import storage


def read_stream(spark: SparkSession, path: str, schema: T.StructType, bytes_per_batch: str | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema.

    A micro-batch takes all files present, or about ``bytes_per_batch`` (such as
    ``"1t"``) of them.

    ``path`` may be a folder of files or a single file. A single file is given
    to the source as a glob matching only itself, because a file source treats a
    plain path as the folder to list.
    """
    reader = spark.readStream.schema(schema)
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if path.endswith(".parquet"):
        path = path[: -len(".parquet")] + "[.]parquet"
    return reader.parquet(path)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB on local disk, with copies in their checkpoint, not on the heap."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present at its start, then stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")


def ingest_acceptance_deliveries(stream: DataFrame, target: str) -> None:
    """Validate each delivery row; good rows go to ``target/ingested``, bad ones with a reason to ``target/quarantine``.

    One query reads the source once. Each micro-batch is validated once and
    both outputs are written into that batch's own partition (``batch_id``),
    replacing it, so a batch replayed after a stop rewrites the same rows
    instead of adding them again, and the two tables always advance together.
    """
    checked = with_problem(stream, "acceptance")

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        good = keep_rows(tagged, F.col("problem").isNull()).drop("problem")
        bad = keep_rows(tagged, F.col("problem").isNotNull())
        storage.publish(good, f"{target}/ingested", ["batch_id"], only_present_partitions=True, one_task_each=False)
        storage.publish(bad, f"{target}/quarantine", ["batch_id"], only_present_partitions=True, one_task_each=False)
        tagged.unpersist()

    q = (checked.writeStream.option("checkpointLocation", f"{target}/_checkpoints/ingest")
         .foreachBatch(write).trigger(availableNow=True)
         .queryName(f"ingest_{abs(hash(target))}").start())
    run_until_caught_up(q)


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        storage.publish(batch, path)
    return write


def daily_counts(stream: DataFrame) -> DataFrame:
    """Running per-date totals of a staged acceptance stream; nothing is dropped as late."""
    staged = stage_acceptance(stream)
    return staged.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(is_state(F.col("state"), ACCEPTED)).alias("accepted_transactions"),
        F.count_if(is_state(F.col("state"), DECLINED)).alias("declined_transactions"),
    )


def declined_by_pair(stream: DataFrame) -> DataFrame:
    """Running declined counts and USD amounts per (country, currency) of a staged acceptance stream."""
    staged = stage_acceptance(stream)
    declined = is_state(F.col("state"), DECLINED)
    return staged.groupBy("country", "currency").agg(
        F.count_if(declined).alias("declined_transactions"),
        F.coalesce(F.sum(F.when(declined, F.col("amount_usd"))), F.lit(0.0)).alias("declined_amount_usd"),
    )


def run_complete_aggregate(aggregate: DataFrame, target: str, name: str) -> None:
    """Run a streaming aggregation in complete mode, replacing ``target/name`` with the full result each batch.

    State holds one row per group (dates or currency pairs here), so it stays
    small however many rows stream through.
    """
    q = (aggregate.writeStream.outputMode("complete")
         .option("checkpointLocation", f"{target}/_checkpoints/{name}")
         .foreachBatch(_overwrite_each_batch(f"{target}/{name}"))
         .trigger(availableNow=True).queryName(f"{name}_{abs(hash(target))}").start())
    run_until_caught_up(q)


def latest_status_changes(notices: DataFrame) -> DataFrame:
    """Per key, the latest good chargeback notice so far, as a streaming aggregation.

    The running maximum of (received_at, flag) and minimum of (-received_at,
    flag) live in state, so a notice that arrives after a newer one cannot
    override it, and notices tied on the latest time that disagree give NULL.
    """
    good = with_problem(notices, "chargeback").where(F.col("problem").isNull())
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("received_at"))
    return good.groupBy("external_ref").agg(
        F.max(F.struct(F.col("received_at").alias("t"), F.col("chargeback").alias("v"))).alias("_hi"),
        F.min(F.struct((-micros).alias("t"), F.col("chargeback").alias("v"))).alias("_lo"),
    )


def run_changelog(changes: DataFrame, target: str) -> None:
    """Write the keys each batch changed to ``target/changes``, partitioned by batch id.

    Update mode emits only the keys a batch touched; rewriting that batch's
    partition makes a replayed batch harmless.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        storage.publish(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                        f"{target}/changes", ["batch_id"], only_present_partitions=True, one_task_each=False)

    with state_on_disk(changes.sparkSession):
        q = (changes.writeStream.outputMode("update")
             .option("checkpointLocation", f"{target}/_checkpoints/changes")
             .foreachBatch(write).trigger(availableNow=True)
             .queryName(f"changes_{abs(hash(target))}").start())
    run_until_caught_up(q)


def current_status(changes: DataFrame) -> DataFrame:
    """Latest status per key from the changelog: each key's row from its newest batch."""
    latest = changes.groupBy("external_ref").agg(
        F.max_by(F.struct("_hi", "_lo"), F.col("batch_id")).alias("s"))
    final = F.when(F.col("s._hi.v") == F.col("s._lo.v"), F.col("s._hi.v"))
    return latest.select("external_ref", F.col("s._hi.t").alias("received_at"), final.alias("chargeback"),
                         F.coalesce(final == F.lit("TRUE"), F.lit(False)).alias("is_chargeback"))


def dedupe_by_key(stream: DataFrame, target: str) -> None:
    """Append one row per non-NULL transaction key to ``target/deduped``; state remembers every key emitted."""
    deduped = stream.where(F.col("external_ref").isNotNull()).dropDuplicates(["external_ref"])
    with state_on_disk(stream.sparkSession):
        q = (deduped.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{target}/_checkpoints/deduped")
             .trigger(availableNow=True).queryName(f"dedupe_{abs(hash(target))}")
             .start(f"{target}/deduped"))
    run_until_caught_up(q)


_CASE_COLUMNS = ("transaction_date", "country", "currency", "amount")


def dispute_changes(payments: DataFrame, notices: DataFrame) -> DataFrame:
    """Per key, what both streams have told so far: its accepted payments and its chargeback notices.

    The two are one stream with one state per key, so it does not matter which
    arrives first or how much later the other follows.
    """
    accepted = stage_acceptance(payments).where(is_state(F.col("state"), ACCEPTED)).select("external_ref", F.struct(*_CASE_COLUMNS).alias("paid"))
    good = with_problem(notices, "chargeback").where(F.col("problem").isNull())
    told = good.select("external_ref", F.struct("received_at", "chargeback").alias("notice"))
    nothing = lambda stream, name: F.lit(None).cast(stream.schema[name].dataType).alias(name)
    both = accepted.select("*", nothing(told, "notice")).union(told.select("external_ref", nothing(accepted, "paid"), "notice"))
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("notice.received_at"))
    flag = F.col("notice.chargeback").alias("v")
    heard = F.col("notice").isNotNull()
    return both.where(F.col("external_ref").isNotNull()).groupBy("external_ref").agg(
        F.count("paid").alias("payments"),
        *(how(f"paid.{c}").alias(f"{name}_{c}") for c in _CASE_COLUMNS for name, how in (("low", F.min), ("high", F.max), ("known", F.count))),
        F.min(F.when(F.col("notice.chargeback") == "TRUE", F.col("notice.received_at"))).alias("opened_at"),
        F.max(F.when(heard, F.struct(F.col("notice.received_at").alias("t"), flag))).alias("_hi"),
        F.min(F.when(heard, F.struct((-micros).alias("t"), flag))).alias("_lo"))


def dispute_cases(changes: DataFrame) -> DataFrame:
    """The cases as the changelog of :func:`dispute_changes` has them last; closed where the final notice takes the chargeback back."""
    latest = changes.groupBy("external_ref").agg(F.max_by(F.struct(*(c for c in changes.columns if c not in ("external_ref", "batch_id"))), "batch_id").alias("s"))
    rows = latest.select("external_ref", "s.*").where((F.col("payments") > 0) & F.col("opened_at").isNotNull())
    agreed = lambda c: F.when((F.col(f"low_{c}") == F.col(f"high_{c}")) & (F.col(f"known_{c}") == F.col("payments")), F.col(f"low_{c}")).alias(c)
    closed = (F.col("_hi.v") == "FALSE") & (F.col("_lo.v") == "FALSE")
    return rows.select("external_ref", "opened_at", *map(agreed, _CASE_COLUMNS), (~closed).alias("is_open"))
