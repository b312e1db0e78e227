"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.store import stored


def _to_smallest(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Join each link (node, other) with the smallest node next to `node`, itself included."""
    smallest = neighbours.groupBy("node").agg(F.min("other").alias("near"))
    return links.join(smallest, "node").select("node", "other", F.least("node", "near").alias("root"))


def connected_components(links: DataFrame) -> DataFrame:
    """node, component for every node that a link (node, other) touches; a component's id is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest node
    next to it. The links shrink to stars around the smallest nodes in a number of rounds that grows
    with the logarithm of the longest path.
    """
    links = links.where("node <> other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    links = stored(links, "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        links = _to_smallest(both.where("other > node"), both).select(F.col("other").alias("node"), F.col("root").alias("other")).distinct()
        hung = _to_smallest(links, links)
        below = F.explode(F.array(F.struct("node", F.col("root").alias("other")), F.struct(F.col("other").alias("node"), F.col("root").alias("other"))))
        links = stored(hung.select(below.alias("link")).select("link.*").where("node <> other").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("other").alias("node")).distinct()
    return links.withColumnRenamed("other", "component").unionByName(roots.withColumn("component", F.col("node")))
