"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """`node`, `component` (the smallest node reachable) for every linked node.

    `links` has two columns of node ids.  Each round points the larger
    neighbours of a node, then its smaller ones, to the smallest of them, until
    every component is a star around its smallest node.  A node with many
    neighbours is never gathered: only the minimum is grouped."""
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        around = edges.union(edges.select("component", "node"))
        least = around.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        larger = (around.where("component > node").join(least, "node")
                  .select(F.col("component").alias("node"), F.col("least").alias("component")).distinct().checkpoint())
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        edges = (smaller.where("node != component").union(least.toDF("node", "component")).distinct().checkpoint())
