"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkexpr.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges (a, b)`` with the smallest node it can reach.

    Returns ``node, root`` for the nodes that have an edge to another node.
    Large-star and small-star steps alternate (Kiveris et al. 2014): each step
    hangs a node's neighbours on the smallest of them, by one grouped minimum
    and one merge join, so that neither a component nor a hub is ever gathered in
    one task or on the driver.  Steps end when the edges form stars.  Loops, repeated edges and null
    ends are ignored.
    """
    edges = stage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Minima are written before the joins: Spark can then split a hub's edges among tasks.
        smallest = stage(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "minima")
        edges = stage(both.hint("merge").join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "edges")
        smallest = stage(edges.groupBy("u").agg(F.min("v").alias("m")), "minima")
        hung = edges.hint("merge").join(smallest, "u")
        edges = stage(
            hung.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
                smallest.select("u", F.col("m").alias("v"))
            ).distinct(),
            "edges",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = now
