"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.sources.tables import stored


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b`` of one type): the smallest node reachable.

    In turns, every node passes the smallest node it knows of to its neighbours, and then jumps to what that node
    knows of, so a chain of n nodes takes about log n turns. Both are partial aggregates or joins on one node: a node
    with very many links loads no single task. Each turn's result is stored, so that a lost executor costs one turn.
    """
    links = stored(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), f"{label}-links")
    known = stored(links.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), label)
    while True:
        near = (links.join(known.withColumnRenamed("node", "b").hint("rebalance"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("_near")))
        jump = known.select(F.col("node").alias("_at"), F.col("component").alias("_next")).hint("rebalance")
        lower = known.join(near, "node").select("node", F.col("component").alias("_before"), F.least("component", "_near").alias("_now"))
        now = stored(lower.join(jump, F.col("_now") == F.col("_at"))
                     .select("node", F.least("_now", "_next").alias("component"), (F.least("_now", "_next") != F.col("_before")).alias("_moved")), label)
        known = now.drop("_moved")
        if now.where("_moved").isEmpty():
            return known
