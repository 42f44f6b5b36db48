"""Publishing the marts as tables and refreshing only the dates a delivery touched.

The daily and summary marts are stored partitioned by ``transaction_date`` so a
refresh can replace just the affected dates with dynamic partition overwrite;
the country mart spans all dates and is always replaced whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmetrics.functions.timestamps import written_date
from cardmetrics.operators import marts
from cardmetrics.sources import storage

MART_NAMES = ("daily_metrics", "country_metrics", "payment_summary")
DATED_MARTS = ("daily_metrics", "payment_summary")
# Above this many affected dates the date list is joined with a shuffle instead of broadcast.
BROADCAST_DATES_LIMIT = 100_000


def mart_frames(partials: DataFrame) -> dict[str, DataFrame]:
    return {
        "daily_metrics": marts.daily_metrics_from(partials),
        "country_metrics": marts.country_metrics_from(partials),
        "payment_summary": marts.payment_summary_from(partials),
    }


def publish_marts(partials: DataFrame, target: str) -> dict[str, T.StructType]:
    """Replace all three marts under ``target`` from (date, country, currency) partials; return their schemas."""
    frames = mart_frames(partials)
    for name, df in frames.items():
        storage.publish(df, f"{target}/{name}", ["transaction_date"] if name in DATED_MARTS else None)
    return {name: df.schema for name, df in frames.items()}


def read_marts(spark: SparkSession, target: str, schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
    return {name: storage.read_table(spark, f"{target}/{name}", schemas[name]) for name in MART_NAMES}


def affected_dates(changed_keys: DataFrame, *acceptance_versions: DataFrame) -> DataFrame:
    """Distinct transaction dates (NULL included) that any version of a changed key falls on."""
    dates = None
    for raw in acceptance_versions:
        d = (raw.select("external_ref", "date_time").join(changed_keys, "external_ref", "left_semi")
             .select(written_date(F.col("date_time")).alias("transaction_date")))
        dates = d if dates is None else dates.unionByName(d)
    return dates.distinct()


def restrict_to_dates(df: DataFrame, dates: DataFrame, count: int) -> DataFrame:
    """Rows of ``df`` whose ``transaction_date`` is among ``dates`` (NULL matches NULL).

    ``count`` is the number of dates; the list is broadcast only below
    ``BROADCAST_DATES_LIMIT``, otherwise joined with a shuffle.
    """
    d = dates.withColumnRenamed("transaction_date", "_d")
    if count <= BROADCAST_DATES_LIMIT:
        d = F.broadcast(d)
    return df.join(d, df["transaction_date"].eqNullSafe(d["_d"]), "left_semi")


def combine_partials(stored: DataFrame, recomputed: DataFrame, dates: DataFrame, count: int) -> DataFrame:
    """Stored (date, country, currency) partials with the affected ``dates`` swapped for ``recomputed`` ones."""
    d = dates.withColumnRenamed("transaction_date", "_d")
    if count <= BROADCAST_DATES_LIMIT:
        d = F.broadcast(d)
    kept = stored.join(d, stored["transaction_date"].eqNullSafe(d["_d"]), "left_anti")
    return kept.unionByName(recomputed)


def refresh_dated_marts(spark: SparkSession, stored_partials: DataFrame, recomputed: DataFrame, dates: DataFrame,
                        target: str) -> list:
    """Rewrite only ``dates`` of the daily and summary marts; rebuild the country mart from all partials.

    ``recomputed`` holds the partials of the affected ``dates`` (from the
    merged reports) and ``stored_partials`` those of the last build; both
    should be materialized. The country mart is rebuilt whole from the stored
    partials of other dates plus the recomputed ones, so no unaffected row is
    read again. Dates that end up with no transactions are returned; their
    stored partitions must be dropped by the owner of the mart.
    """
    n_dates = dates.count()
    combined = combine_partials(stored_partials, recomputed, dates, n_dates)
    storage.publish(mart_frames(combined)["country_metrics"], f"{target}/country_metrics")
    frames = mart_frames(recomputed)
    for name in DATED_MARTS:
        storage.publish(frames[name], f"{target}/{name}", ["transaction_date"], only_present_partitions=True)
    present = recomputed.select(F.col("transaction_date").alias("_p")).distinct()
    emptied = dates.join(present, dates["transaction_date"].eqNullSafe(present["_p"]), "left_anti")
    return [row["transaction_date"] for row in emptied.collect()]
