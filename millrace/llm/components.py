"""Connected components of large graphs by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import stored


def connected_components(edges: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """One row (node, component) per node that has an edge; component is its smallest reachable node.

    Each round links every node's larger neighbours to its smallest one, then
    every node's smaller neighbours likewise. Edge counts never grow, and the
    edges end as stars around the smallest nodes, usually after a few rounds.
    Null ends and self-links are ignored.
    """
    edge = edges.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
    links, before = stored(edge.distinct(), "links"), None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.where("v > u").join(smallest, "u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        links = stored(small, "links")
