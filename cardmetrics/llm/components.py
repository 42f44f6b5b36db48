"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmetrics.llm.documents import stored


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (columns ``a`` and ``b``, no nulls).

    Each pass lets every node join the smallest node next to it and then draws
    the remaining links between those groups, until none is left. With node
    identifiers that are hashes, a constant share of the nodes goes in each
    pass, also along chains. Nodes with many links are reduced before they are
    shuffled. A component is named by one of its nodes.
    """
    rest = stored(links.where("a != b").select("a", "b").distinct(), job)
    labels = None
    while not rest.isEmpty():
        both = rest.union(rest.select("b", "a"))
        joined = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                        .select("node", F.least("node", "near").alias("component")), job)
        if labels is None:
            labels = joined
        else:
            step = joined.select(F.col("node").alias("component"), F.col("component").alias("next"))
            labels = stored(labels.join(step, "component", "left")
                            .select("node", F.coalesce("next", "component").alias("component")), job)
        for end in ("a", "b"):
            rest = rest.join(joined.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("component", end)
        rest = stored(rest.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), job)
    return labels if labels is not None else rest.select(F.col("a").alias("node"), F.col("b").alias("component"))
