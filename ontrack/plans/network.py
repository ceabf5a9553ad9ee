"""Approximate summaries, route-network graph jobs and delay models of a year's flights."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.functions import fields as fl
from ontrack.operators import graph, models, sketches
from ontrack.operators.cleaning import eligible, flights
from ontrack.plans.reports import DEFAULT_YEAR, lines_of

log = logging.getLogger(__name__)

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


def approx_delay_quantiles(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Exact flights and approximate median and 90th percentile delay per carrier and month."""
    return sketches.delay_quantiles(eligible(lines_of(spark, data_dir), year))


def approx_distinct_tails(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Approximate distinct tail numbers per carrier and month."""
    rows = flights(lines_of(spark, data_dir)).where(
        fl.well_formed()
        & F.coalesce(F.col("year") == year, F.lit(False))
        & F.coalesce(F.col("month").between(1, 12), F.lit(False))
    )
    tail = F.when(fl.non_empty(F.col("tail")), F.col("tail"))
    return sketches.distinct_estimate(rows, ["carrier", "month"], tail, "tails")


def approx_distinct_routes(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Approximate distinct origin-destination routes per carrier and month."""
    rows = eligible(lines_of(spark, data_dir), year)
    return sketches.distinct_estimate(rows, ["carrier", "month"], F.struct("origin", "dest"), "routes")


def heavy_hitter_routes(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                        share: float = 0.005) -> DataFrame:
    """Routes carrying at least ``share`` of the year's eligible flights."""
    return sketches.heavy_hitters(eligible(lines_of(spark, data_dir), year), share=share)


def sampled_monthly_mean(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                         fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Monthly mean delay per carrier estimated from a random sample of the lines.

    A hash of the line's id and the seed decides whether it is in the sample,
    so the sample is the same however the table is split.
    Columns: carrier, month, sampled_n, mean, est_flights (sampled_n scaled
    by the fraction) and std_error of the mean.
    """
    sample = lines_of(spark, data_dir).where(
        F.pmod(F.xxhash64("line_id", F.lit(seed)), F.lit(1_000_000)) < round(fraction * 1_000_000))
    return sketches.sampled_means(eligible(sample, year), fraction)


def route_edges(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return graph.weighted_edges(eligible(lines_of(spark, data_dir), year))


def airport_components(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Connected route networks: each airport, the least code in its network, and its size."""
    return graph.connected_components(route_edges(spark, data_dir, year))


def airport_hub_rank(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Flight-weighted random-walk hub score of every airport."""
    return graph.weighted_pagerank(route_edges(spark, data_dir, year))


def busiest_origin(edges: DataFrame) -> str | None:
    """Origin with the most flights, ties to the least code."""
    top = (
        edges.groupBy("src").agg(F.sum("w").alias("flights"))
        .orderBy(F.col("flights").desc(), F.col("src").asc())
        .first()
    )
    return None if top is None else top["src"]


def hops_from_hub(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Least flight legs from the busiest origin to every reachable airport."""
    edges = route_edges(spark, data_dir, year)
    hub = busiest_origin(edges)
    if hub is None:
        return spark.createDataFrame([], "airport string, hops int")
    return graph.hops_from(edges, hub)


def late_arrival_classifier(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Chance of arriving 15+ minutes late for each flight of the last quarter.

    Trained on months 1-9 only; the area under the ROC curve on the scored
    quarter is logged.
    """
    feats = models.schedule_features(eligible(lines_of(spark, data_dir), year))
    scored, auc = models.late_arrival_model(feats)
    log.warning("area under the ROC curve on the scored quarter: %.3f", auc)
    return scored.select("line_id", "p_late")


def arrival_delay_regressor(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Predicted arrival delay minutes for each flight of the last quarter, beside the actual."""
    feats = models.schedule_features(eligible(lines_of(spark, data_dir), year))
    scored, _rmse = models.delay_regression(feats)
    return scored


def route_delay_clusters(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """Routes grouped by their monthly delay profile with k-means."""
    return models.cluster_routes(models.route_profiles(eligible(lines_of(spark, data_dir), year)), k=k)
