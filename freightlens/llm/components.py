"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.common import written


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of each node at its smallest neighbour.

    The large star moves neighbours above the node, the small star the others.
    Both keep components as they are and shorten the paths in them.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if large else both.where("b < a")
    lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = around.join(lowest, "a")
    if large:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    own = lowest.select("a", F.col("low").alias("b"))
    return moved.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for ``edges`` (``a``, ``b``).

    Alternates large and small stars until every edge points straight at the
    smallest node of its component, which takes about as many rounds as the
    logarithm of the longest path. Nodes without an edge are not listed.
    """
    current = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "component-edges")
    state = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = seen
        current = written(_star(_star(current, large=True), large=False), "component-edges")
