"""Exact medians of large groups without bringing a group together in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weighted_median(values: DataFrame, group: str, bins_per_unit: int = 16) -> DataFrame:
    """``median`` and number of ``rows`` per ``group``, the middle two averaged.

    ``values`` holds each ``value`` (a double) once or more with the number of
    ``rows`` that have it. Rows are first counted per bin of values; only the bins
    in which the middle rows lie are then put in order.
    """
    binned = values.withColumn("bin", F.floor(F.col("value") * bins_per_unit))
    bins = binned.groupBy(group, "bin").agg(F.sum("rows").alias("inside"))
    upward = Window.partitionBy(group).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select(group, "bin", "inside", F.coalesce(F.sum("inside").over(upward), F.lit(0)).alias("before"),
                       F.sum("inside").over(Window.partitionBy(group)).alias("total"))
    bins = bins.select("*", F.explode(F.array(F.expr("(total + 1) div 2"), F.expr("total div 2 + 1"))).alias("middle"))
    bins = bins.where((F.col("before") < F.col("middle")) & (F.col("middle") <= F.col("before") + F.col("inside")))
    in_order = Window.partitionBy(group, "bin").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    near = binned.join(bins.select(group, "bin").distinct(), [group, "bin"], "left_semi").withColumn("up_to", F.sum("rows").over(in_order))
    place = F.col("middle") - F.col("before")
    return (near.join(bins, [group, "bin"]).where((F.col("up_to") - F.col("rows") < place) & (place <= F.col("up_to")))
            .groupBy(group).agg(F.avg("value").alias("median"), F.max("total").alias("rows")))
