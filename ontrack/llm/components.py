"""Connected components of a large undirected graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontrack.llm.storage import written


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % F.lit(1 << 40))).first())


def components(edges: DataFrame) -> DataFrame:
    """The least node reachable from each node that has an edge: node, component.

    ``edges`` has columns a and b of one orderable type; self-loops, repeated
    edges and either direction are fine, null ends are ignored. Each round
    links every node's larger neighbours, then its smaller ones, to the least
    node among them, until the edges are stars around the least node of each
    component. The number of rounds grows with the logarithm of the longest
    chain; there is no limit on it. Only one row count and checksum per round
    reach the driver.
    """
    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = written(edges.where(F.col("a") < F.col("b")).distinct(), "edges")
    before = _checksum(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        # Larger neighbours of each node go to the least node near it.
        stars = (both.join(least, "a").where(F.col("b") > F.col("a"))
                 .select(F.col("root").alias("a"), "b").distinct())
        # Each node and its smaller neighbours go to the least of these.
        least = stars.groupBy("b").agg(F.min("a").alias("root"))
        smaller = stars.join(least, "b")
        stars = (smaller.select(F.col("root").alias("a"), F.col("a").alias("b"))
                 .unionByName(smaller.select(F.col("root").alias("a"), "b"))
                 .where(F.col("a") < F.col("b")).distinct())
        edges = written(stars, "edges")
        after = _checksum(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(roots)
