"""Clustering reads the routes' profiles from a checkpoint, so that no pass over them parses lines again."""

from flight_lines import flight_line, lines_frame

from ontrack.operators import models
from ontrack.operators.cleaning import eligible


def test_clusters_do_not_parse_lines_again(spark):
    lines = [flight_line(origin=origin, delay=delay) for origin, delay in (("ORD", "1.00"), ("JFK", "2.00"), ("IND", "90.00"))]
    clusters = models.cluster_routes(models.route_profiles(eligible(lines_frame(spark, lines), 2007)), k=2)
    assert "regexp_extract_all" not in clusters._jdf.queryExecution().optimizedPlan().toString()
    found = {r.origin: r.cluster for r in clusters.collect()}
    assert found["ORD"] == found["JFK"] != found["IND"]
