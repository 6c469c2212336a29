"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """Columns node and component (the smallest node that it reaches) for every node of ``links``.

    ``links`` has the columns a and b, each link once or more in any direction. Links are rewired
    towards the smallest neighbour of each node, first to the larger neighbours and then to the
    smaller ones, until every node hangs directly below the smallest of its component. The number of
    rounds grows with the logarithm of the longest path. Every round is a stored table.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        upward = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = upward.groupBy("a").agg(F.min("b").alias("low"))
        downward = (upward.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                    .union(lowest).distinct())
        edges = stored(downward, "components")
        # Equal counts and equal sums over ends mean that nothing moved: rewiring only ever lowers the ends.
        now = edges.agg(F.count("*"), F.sum(F.col("a").cast("decimal(38,0)")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now
