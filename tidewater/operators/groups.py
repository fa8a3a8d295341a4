"""Connected components of links, computed in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that a link names; a component is its least node.

    Each round hands every node's least neighbour first to its larger neighbours and then to its
    smaller ones (Kiveris and others, 2014). Neither step tears a component apart, and after a few
    rounds each one is a star around its least node. Rounds are written to the checkpoint folder.
    Links with a null end are ignored; a link from a node to itself names a component of one.
    """
    ends = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct())
    edges, before = ends.where("a != b"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        least = edges.union(edges.select("b", "a")).groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = edges.select(F.col("b").alias("a"), F.col("a").alias("far")).join(least, "a").select(F.col("far").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = materialize(small.select("a", F.col("least").alias("b")).union(small.select("b", "least")).where("a != b").distinct())
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(found, "node", "left_anti")
    return found.union(roots.select("node", F.col("node").alias("component")))
