"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isp_analytics.llm.common import saved


def _hang_larger(links: DataFrame) -> DataFrame:
    """Hang every neighbour larger than a node on the smallest node next to that node."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = saved(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")), "components")
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them; links point from large to small."""
    lowest = saved(links.groupBy("u").agg(F.min("v").alias("low")), "components")
    moved = links.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(lowest.select("u", F.col("low").alias("v"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of ``links``; a component is named by its smallest node.

    Two steps alternate until every node hangs directly on the smallest node of
    its component.  The distance to it shrinks by a constant factor each time, so
    long chains take a logarithmic number of passes.  Ids are longs; links of a
    node with itself and null ends are ignored.
    """
    smaller, larger = F.least(left, right), F.greatest(left, right)
    ends = links.where(F.col(left) != F.col(right)).select(larger.alias("u"), smaller.alias("v")).distinct()
    ends, before = saved(ends, "components"), None
    while True:
        state = ends.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        ends = saved(_hang_smaller(saved(_hang_larger(ends), "components")), "components")
    roots = ends.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return ends.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
