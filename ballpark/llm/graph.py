"""Connected components of a graph held in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.llm.storage import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of ``links`` (a, b).

    Each pass ties the larger neighbours of every node to its smallest one, then
    does the same for the smaller neighbours, until all nodes hang directly on
    their component's smallest member.  Only minima are aggregated, so a node with
    very many links is no burden on one task.
    """
    def tie(edges: DataFrame, larger: bool) -> DataFrame:
        # edges: a > b.  Every edge seen from the end whose neighbours are tied.
        seen = edges.select(F.col("b").alias("u"), F.col("a").alias("v")) if larger else None
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        around = both.unionByName(seen) if larger else both
        least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        tied = (seen if larger else both).join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        if not larger:
            tied = tied.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        return tied.where("a <> b")

    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = cut_lineage(tie(tie(edges, True), False).distinct())
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())
