"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloscope.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of `edges` (a, b): node, component (its smallest node).

    Each round links all neighbours of a node to the smallest of them, first the larger
    neighbours, then the smaller ones, until every component is a star.  The number of
    rounds grows with the logarithm of the number of nodes.  Nodes without a link to another
    node do not appear.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                   .where("node != low").distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min("low").alias("lowest"))
        larger = (both.join(lowest, "node").where("low > node")
                  .select(F.col("low").alias("node"), F.least("node", "lowest").alias("low")).distinct())
        lowest = larger.groupBy("node").agg(F.min("low").alias("lowest"))
        smaller = larger.join(lowest, "node").where("low != lowest").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        links = stored(smaller.unionByName(lowest.withColumnRenamed("lowest", "low")).distinct(), "links")
        # A star's centre is no other star's point, and each point has one centre.
        points = links.groupBy("node").agg(F.count("*").alias("centres"))
        if (points.where("centres > 1").isEmpty()
                and links.join(links.select(F.col("node").alias("low")), "low", "left_semi").isEmpty()):
            centres = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            return links.withColumnRenamed("low", "component").unionByName(centres)
