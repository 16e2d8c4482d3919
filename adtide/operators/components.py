"""Connected components of a link table, computed by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.session import written


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours on one side of it to the smallest node around."""
    near = _both_ways(edges) if large else edges
    lowest = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    linked = near.join(lowest, "u")
    if large:
        moved = linked.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = linked.select(F.col("v").alias("u"), F.col("low").alias("v")).unionAll(
            lowest.select("u", F.col("low").alias("v")))
    return moved.where("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` (smallest node reachable) for the nodes of ``a, b`` links.

    Links are redirected to the smallest node around until each node points
    straight at its component's smallest; this takes a number of steps that
    grows with the logarithm of the longest chain.  Each step is a few joins,
    so no node's neighbours are ever gathered in one place.  A node that is
    linked with itself alone is left out.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .distinct(), "components")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now
        edges = written(_star(_star(edges, large=True), large=False), "components")
