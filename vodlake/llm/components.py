"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vodlake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the links ``a``, ``b``.

    Each round merges every node into its smallest neighbour, if that is smaller, and keeps the
    links between what is left. Ids must be hashes or otherwise in random order: each round then
    merges a fixed share of the nodes, and few rounds are needed.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    labels = None
    while labels is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = stored(both.groupBy(F.col("a").alias("old"))
                        .agg(F.least("old", F.min("b")).alias("new")), "merged")
        if labels is None:
            labels = merged.select(F.col("old").alias("node"), F.col("new").alias("component"))
        else:
            labels = stored(labels.join(merged, F.col("component") == F.col("old"), "left")
                            .select("node", F.coalesce("new", "component").alias("component")),
                            "labels")
        for end in ("a", "b"):
            links = links.join(merged, F.col(end) == F.col("old")).drop(end, "old") \
                         .withColumnRenamed("new", end)
        links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    return labels
