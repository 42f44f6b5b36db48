"""Where jobs keep the tables they publish, and how they write them.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so every executor can read what another wrote and a lost executor's work can be
recomputed from durable files. Only a local session may fall back to a fresh
temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder: ``spark.checkpoint.dir``, else the context's checkpoint dir.

    A local session with neither gets a new temporary folder, which is also set as
    its checkpoint dir. A cluster session with neither is a configuration error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="cardmetrics-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def workspace(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A folder under the shared folder for one job's tables, one per input folder ``source``."""
    parts = [shared_dir(spark), "cardmetrics", job]
    if source is not None:
        parts.append(hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12])
    return "/".join(parts)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder, so that no later call of ``job`` replaces what this one returns."""
    return f"{workspace(spark, job)}/{uuid.uuid4().hex}"


def publish(df: DataFrame, path: str, partition_by=None, only_present_partitions: bool = False,
            one_task_each: bool = True) -> None:
    """Replace the Parquet table at ``path`` with ``df``, optionally partitioned by ``partition_by``.

    With ``only_present_partitions`` just the partitions present in ``df`` are
    replaced (dynamic partition overwrite) and the rest of the table stays as
    stored; otherwise the whole table is replaced. ``one_task_each=False`` lets
    all tasks write to a partition, for one that holds most of the rows.
    """
    if partition_by and one_task_each:
        # Cluster rows by partition value so each partition is one file written by one task, and use
        # an explicit task count so small tables still write their partitions in parallel.
        df = df.repartition(df.sparkSession.sparkContext.defaultParallelism, *partition_by)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        mode = "dynamic" if only_present_partitions else "static"
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", mode)
    writer.save(path)


def generation(spark: SparkSession, path: str, ledger: str) -> str:
    """A name for the present table at ``path`` that stays while files are only added to it.

    ``ledger`` is a folder that remembers the files seen before. When one of them
    is gone or was rewritten, the table was replaced and gets a new name.
    """
    files = (spark.read.format("binaryFile").load(path)
             .select("path", F.col("modificationTime").cast("string").alias("modified"), "length"))
    now = {tuple(row) for row in files.collect()}
    known = spark.read.parquet(ledger).collect() if exists(spark, ledger) else []
    name = known[0]["generation"] if known and {tuple(row)[1:] for row in known} <= now else uuid.uuid4().hex
    publish(spark.createDataFrame([(name, *row) for row in sorted(now)],
                                  "generation string, path string, modified string, length long").coalesce(1), ledger)
    return name


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a published table; with ``schema`` the columns come back typed and in that order."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A text that changes when a file of the tables at ``paths`` is added, removed or rewritten; only listings are read."""
    files = spark.read.format("binaryFile").load(list(paths))
    digest = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return "{}/{}".format(*files.agg(F.count(F.lit(1)), F.sum(digest)).first())


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder of the shared storage and read back."""
    return materialize(df, run_folder(df.sparkSession, job))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` (in a shared folder) and return it read back.

    The result has a plan of one scan, so later steps neither recompute ``df``
    nor lose it with an executor; a rerun replaces the same table.
    """
    publish(df, path)
    return read_table(df.sparkSession, path, df.schema)


def name_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> None:
    """Let SQL read the published table at ``path`` as ``name``, in every session that shares the catalog.

    The name is a view of the catalog, so it outlasts this session as far as the
    catalog does, and a new build replaces what it shows in one step. A table of
    that name is never touched; it makes the call fail.
    """
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{path}`")


def store_in_buckets(df: DataFrame, name: str, path: str, key: str, buckets: int) -> None:
    """Store ``df`` at ``path``, a new folder, as the catalog table ``name``, cut and sorted by ``key``.

    Joins by ``key`` of tables with equally many buckets need no shuffle. An
    earlier table made here is replaced; its files stay. One that Spark manages is never dropped.
    """
    catalog = df.sparkSession.catalog
    if catalog.tableExists(name):
        if catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and was not made by this function")
        df.sparkSession.sql(f"DROP TABLE {name}")
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name))
