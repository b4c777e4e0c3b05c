"""Connected components of a graph of any size, by alternating large-star and small-star.

Both steps replace edges and keep the components.  Large-star links every
neighbour of a node that is greater than it to the smallest node in reach;
small-star does the same with the smaller neighbours.  In the end each node
points straight at the smallest node of its component.  Every step is an
aggregation and a join, so a node with very many edges is folded before the
shuffle, and the edges are written to the shared folder after each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    reached = edges.join(least, edges["low"] == least["node"])
    return reached.select("high", F.least("low", "least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    moved = edges.join(least, edges["high"] == least["node"]).filter("low > least")
    onward = moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
    return onward.unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges`` (``a``, ``b``).

    Edges may repeat, in either direction; those with a null end or from a node
    to itself link nothing, and nodes without any other edge are left out.
    """
    state = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")))
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = stored(links.distinct(), "edges")
    before, now = None, links.agg(state).first()[0]
    while now != before:
        links = stored(_small_star(_large_star(links)), "edges")
        before, now = now, links.agg(state).first()[0]
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
