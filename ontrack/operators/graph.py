"""Iterative graph jobs over the route network: components, hub scores, hops.

Each round is a join of the edge list with the current per-airport values
and an aggregation by airport, so a round's work is spread over the edges.
Values are checkpointed every round to the session's checkpoint folder:
lineage stays one round deep and a lost executor costs at most one round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontrack.workspace import checkpoint_root

def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def weighted_edges(flights: DataFrame, src: str = "origin", dst: str = "dest") -> DataFrame:
    """Directed edges with the number of flights on each: src, dst, w."""
    return flights.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.count(F.lit(1)).alias("w"))


def nodes_of(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("airport")).union(edges.select(F.col("dst").alias("airport"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Least airport code reachable from each airport, by repeated label propagation.

    Edges are taken as undirected. Each round every airport takes the least
    label among itself and its neighbours, then the label of that airport, so
    long chains close in few rounds; it stops when no label changes.
    """
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = _checkpointed(both.where(F.col("src") != F.col("dst")).distinct())
    labels = _checkpointed(nodes_of(edges).select("airport", F.col("airport").alias("label")))
    while True:
        offers = (
            both.join(labels.withColumnRenamed("airport", "src"), "src")
            .groupBy(F.col("dst").alias("airport"))
            .agg(F.min("label").alias("offer"))
        )
        nearest = _checkpointed(labels.join(offers, "airport", "left").select(
            "airport",
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("near"),
            (F.col("offer") < F.col("label")).alias("_changed"),
        ))
        known = nearest.select(F.col("airport").alias("near"), F.col("near").alias("label"))
        updated = _checkpointed(nearest.join(known, "near").select("airport", "label", "_changed"))
        changed = not updated.where(F.col("_changed")).isEmpty()
        labels = updated.drop("_changed")
        if not changed:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("airport", F.col("label").alias("component"), "size")


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """Flight-weighted random-walk score of each airport; scores sum to 1.

    score(a) = (1 - d)/N + d * (sum over o of score(o) w(o, a) / W(o)
    + mass of airports without outgoing flights / N). Iterates until no score
    moves by more than ``tolerance`` relative to itself.
    """
    nodes = _checkpointed(nodes_of(edges))
    n = nodes.count()
    if n == 0:
        return nodes.select("airport", F.lit(0.0).alias("score"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    links = _checkpointed(
        edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
    )
    sources = out_w.select(F.col("src").alias("airport"), F.lit(True).alias("_has_out"))
    scores = _checkpointed(
        nodes.join(sources, "airport", "left").select(
            "airport", F.lit(1.0 / n).alias("score"), F.col("_has_out").isNotNull().alias("has_out")
        )
    )
    dangling = scores.where(~F.col("has_out")).agg(F.sum("score")).first()[0] or 0.0
    while True:
        received = (
            links.join(scores.select(F.col("airport").alias("src"), "score"), "src")
            .groupBy(F.col("dst").alias("airport"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        updated = scores.join(received, "airport", "left").select(
            "airport",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("score"),
            "has_out",
            F.col("score").alias("_old"),
        )
        updated = _checkpointed(updated)
        stats = updated.agg(
            F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score")).alias("moved"),
            F.sum(F.when(~F.col("has_out"), F.col("score"))).alias("dangling"),
        ).first()
        scores = updated.drop("_old")
        dangling = stats["dangling"] or 0.0
        if stats["moved"] is not None and stats["moved"] < tolerance:
            break
    return scores.select("airport", "score")


def hops_from(edges: DataFrame, start: str) -> DataFrame:
    """Least number of directed edges from ``start`` to every reachable airport."""
    spark = edges.sparkSession
    links = _checkpointed(edges.select("src", "dst").distinct())
    reached = _checkpointed(spark.createDataFrame([(start, 0)], "airport string, hops int"))
    frontier = reached
    for depth in itertools.count(1):
        step = (
            links.join(frontier.select(F.col("airport").alias("src")), "src")
            .select(F.col("dst").alias("airport"))
            .distinct()
            .join(reached, "airport", "left_anti")
            .select("airport", F.lit(depth).alias("hops"))
        )
        frontier = _checkpointed(step)
        if frontier.isEmpty():
            break
        reached = _checkpointed(reached.unionByName(frontier))
    return reached
