"""Models of flight delay from what is known before departure, with Spark ML.

Features come only from the schedule: day of month, day of week, month,
carrier, origin, destination, scheduled departure hour, scheduled elapsed
time and distance. Actual times, delays, cancellation and diversion fields
are never used. Categorical fields are indexed and one-hot encoded; unseen
categories get their own slot, so scoring never fails on a new airport.

Fitting and scoring read their rows many times, so these are stored once in the
session's checkpoint folder; no pass parses a delivered line again.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontrack.functions import fields as fl
from ontrack.workspace import checkpoint_root, fresh_dir

log = logging.getLogger(__name__)

CATEGORICAL = ["carrier", "origin", "dest", "dep_hour_cat", "month_cat", "dow_cat"]
NUMERIC = ["day_of_month", "crs_elapsed", "distance", "dep_minutes"]


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schedule_features(eligible: DataFrame) -> DataFrame:
    """Pre-departure features of eligible flights (parsed frame with named fields)."""
    dep = F.col("crs_dep")
    dep_ok = dep.rlike("^[0-9]{4}$")
    hour = F.when(dep_ok, F.pmod(F.substring(dep, 1, 2).cast("int"), F.lit(24)))
    minutes = F.when(dep_ok, hour * 60 + F.substring(dep, 3, 2).cast("int"))
    return eligible.select(
        "line_id", "month", "carrier", "origin", "dest", "delay",
        F.coalesce(hour, F.lit(-1)).cast("string").alias("dep_hour_cat"),
        F.col("month").cast("string").alias("month_cat"),
        F.coalesce(fl.field(fl.DAY_OF_WEEK), F.lit("")).alias("dow_cat"),
        F.coalesce(fl.integer_value(fl.field(fl.DAY_OF_MONTH)), F.lit(0)).cast("double").alias("day_of_month"),
        F.coalesce(fl.finite_value(fl.field(fl.CRS_ELAPSED_TIME)), F.lit(0.0)).alias("crs_elapsed"),
        F.coalesce(fl.finite_value(fl.field(fl.DISTANCE)), F.lit(0.0)).alias("distance"),
        F.coalesce(minutes, F.lit(0)).cast("double").alias("dep_minutes"),
    )


def _feature_stages():
    # One indexer for all columns counts their values in one pass.
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    numeric = VectorAssembler(inputCols=NUMERIC, outputCol="numeric_raw")
    scaler = StandardScaler(inputCol="numeric_raw", outputCol="numeric", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["numeric"], outputCol="features")
    return [indexer, encoder, numeric, scaler, features]


def late_arrival_model(features: DataFrame, train_months=range(1, 10), score_months=range(10, 13),
                       late_minutes: float = 15.0):
    """Train on ``train_months`` and score ``score_months``.

    Returns (scored rows with line_id, p_late and label, area under ROC).
    Scored months never reach the fit.
    """
    labelled = _stored(features, "late-arrival-features").withColumn("label", (F.col("delay") >= late_minutes).cast("double"))
    train = labelled.where(F.col("month").isin(list(train_months)))
    test = labelled.where(F.col("month").isin(list(score_months)))
    lr = LogisticRegression(maxIter=60, regParam=0.001, elasticNetParam=0.0)
    model = Pipeline(stages=[*_feature_stages(), lr]).fit(train)
    scored = _stored(model.transform(test).select(
        "line_id", vector_to_array(F.col("probability"))[1].alias("p_late"), "label"
    ), "late-arrival-scores")
    auc = None
    if not scored.isEmpty():
        auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="label",
                                            metricName="areaUnderROC").evaluate(scored)
    log.info("late arrival model: area under ROC on scored months = %s", auc)
    return scored, auc


def delay_regression(features: DataFrame, train_months=range(1, 10), score_months=range(10, 13)):
    """Linear model of arrival delay minutes; returns (scored rows, RMSE on scored months)."""
    features = _stored(features, "delay-features")
    train = features.where(F.col("month").isin(list(train_months)))
    test = features.where(F.col("month").isin(list(score_months)))
    lr = LinearRegression(labelCol="delay", maxIter=60, regParam=0.01)
    model = Pipeline(stages=[*_feature_stages(), lr]).fit(train)
    scored = _stored(model.transform(test).select("line_id", "month", F.col("delay").alias("actual"),
                                                  F.col("prediction").alias("predicted")), "delay-predictions")
    rmse = None
    if not scored.isEmpty():
        rmse = RegressionEvaluator(labelCol="actual", predictionCol="predicted", metricName="rmse").evaluate(scored)
    log.info("delay regression: RMSE on scored months = %s", rmse)
    return scored, rmse


def route_profiles(eligible: DataFrame) -> DataFrame:
    """Per route: flights, mean delay and the twelve monthly mean delays (route mean where no flights)."""
    monthly = eligible.groupBy("origin", "dest", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("delay").alias("total")
    )
    per_route = monthly.groupBy("origin", "dest").agg(
        F.sum("n").alias("flights"),
        (F.sum("total") / F.sum("n")).alias("mean_delay"),
        *[F.max(F.when(F.col("month") == k, F.col("total") / F.col("n"))).alias(f"m{k}") for k in range(1, 13)],
    )
    return per_route.select(
        "origin", "dest", "flights", "mean_delay",
        *[F.coalesce(F.col(f"m{k}"), F.col("mean_delay")).alias(f"m{k}") for k in range(1, 13)],
    )


def cluster_routes(profiles: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means clusters of route delay profiles.

    The profiles are checkpointed, so that fitting and assigning don't each compute them.
    """
    checkpoint_root(profiles.sparkSession)
    profiles = profiles.checkpoint()
    assembled = VectorAssembler(inputCols=[f"m{i}" for i in range(1, 13)], outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    return model.transform(assembled).select("origin", "dest", "flights", "mean_delay", "cluster")
