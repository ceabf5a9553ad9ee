"""Approximate, graph and model jobs against exact brute-force answers."""

import math

import graph_brute_force as nx
import pytest
from pyspark.sql import functions as F

from ontrack.functions import fields as fl
from ontrack.operators.cleaning import eligible, flights
from ontrack.operators import graph
from ontrack.plans import network
from ontrack.plans.reports import lines_of


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


def eligible_rows(spark, data_dir):
    return eligible(lines_of(spark, data_dir), 2007).select("carrier", "month", "origin", "dest", "delay").collect()


def test_quantiles_within_rank_error(spark, small):
    rows = eligible_rows(spark, small)
    groups = {}
    for r in rows:
        groups.setdefault((r.carrier, r.month), []).append(r.delay)
    got = network.approx_delay_quantiles(spark, small).collect()
    assert len(got) == len(groups)
    for g in got:
        values = sorted(groups[(g.carrier, g.month)])
        n = len(values)
        assert g.n == n
        for q, v in ((0.5, g.p50), (0.9, g.p90)):
            target = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_routes_within_error(spark, small):
    exact = {}
    for r in eligible_rows(spark, small):
        exact.setdefault((r.carrier, r.month), set()).add((r.origin, r.dest))
    for g in network.approx_distinct_routes(spark, small).collect():
        count = len(exact[(g.carrier, g.month)])
        assert abs(g.routes - count) <= (1 if count < 20 else 0.05 * count)


def test_distinct_tails_within_error(spark, small):
    exact = {}
    rows = flights(lines_of(spark, small)).where(fl.well_formed()).where(
        "year = 2007 and month between 1 and 12 and tail <> ''")
    for r in rows.select("carrier", "month", "tail").collect():
        exact.setdefault((r.carrier, r.month), set()).add(r.tail)
    for g in network.approx_distinct_tails(spark, small).collect():
        count = len(exact.get((g.carrier, g.month), ()))
        assert abs(g.tails - count) <= (1 if count < 20 else 0.05 * count)


def test_heavy_hitters_exact_thresholds(spark, small):
    counts = {}
    rows = eligible_rows(spark, small)
    for r in rows:
        counts[(r.origin, r.dest)] = counts.get((r.origin, r.dest), 0) + 1
    n = len(rows)
    got = {(r.origin, r.dest): r.flights for r in network.heavy_hitter_routes(spark, small).collect()}
    assert set(got) == {k for k, c in counts.items() if c >= 0.005 * n}
    assert all(got[k] == counts[k] for k in got)


def test_components_hops_and_rank(spark, small):
    rows = eligible_rows(spark, small)
    edges = [(r.origin, r.dest) for r in rows]
    comp = nx.components(edges)
    got = {r.airport: (r.component, r.size) for r in network.airport_components(spark, small).collect()}
    assert got == comp
    hub = nx.busiest_origin(edges)
    hops = {r.airport: r.hops for r in network.hops_from_hub(spark, small).collect()}
    assert hops == nx.bfs(edges, hub)
    scores = {r.airport: r.score for r in network.airport_hub_rank(spark, small).collect()}
    expected = nx.pagerank(edges)
    assert set(scores) == set(expected)
    assert math.isclose(sum(scores.values()), 1.0, rel_tol=1e-9)
    for a, s in expected.items():
        assert math.isclose(scores[a], s, rel_tol=1e-6)


def test_classifier_keeps_scored_months_out_and_ranks(spark, data_root):
    from ontrack.operators import models

    data_dir = f"{data_root}/sf0.1"
    feats = models.schedule_features(eligible(lines_of(spark, data_dir), 2007))
    scored, auc = models.late_arrival_model(feats)
    if scored.count() >= 10000:
        assert auc >= 0.62
    scored = scored.select("line_id", "p_late")
    lines = eligible(lines_of(spark, data_dir), 2007).select("line_id", "month", "delay")
    joined = scored.join(lines, "line_id")
    assert joined.where(F.col("month") < 10).isEmpty()
    assert scored.count() == lines.where(F.col("month") >= 10).count()
    assert scored.where((F.col("p_late") < 0) | (F.col("p_late") > 1)).isEmpty()


def test_long_chain_is_one_network(spark):
    stops = [f"{i:04d}" for i in range(260)]
    edges = spark.createDataFrame(list(zip(stops, stops[1:])), "src string, dst string")
    assert {tuple(r) for r in graph.connected_components(edges).select("component", "size").collect()} == {("0000", 260)}
