"""One-pass approximate aggregates: quantiles, distinct counts and busy routes.

Spark's approximate aggregates keep a small mergeable sketch per group
(Greenwald-Khanna summaries for quantiles, HyperLogLog++ for distinct
counts), so they run as partial aggregates before the shuffle and their
memory per group does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontrack.workspace import checkpoint_root

# Relative rank error 1/accuracy of percentile_approx.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def delay_quantiles(flights: DataFrame, keys=("carrier", "month"), value: str = "delay",
                    quantiles=(0.5, 0.9)) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per group."""
    qs = F.percentile_approx(F.col(value), list(quantiles), QUANTILE_ACCURACY)
    out = flights.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return out.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_estimate(rows: DataFrame, keys, value, name: str) -> DataFrame:
    """Approximate number of distinct non-null ``value`` per group (0 when none)."""
    return rows.groupBy(*keys).agg(F.approx_count_distinct(value, DISTINCT_RSD).alias(name))


def heavy_hitters(flights: DataFrame, keys=("origin", "dest"), share: float = 0.005) -> DataFrame:
    """Groups holding at least ``share`` of all rows, with their counts.

    The per-group counts come from one aggregation (combined map-side) and
    are checkpointed; the total is summed from them, so the rows are read
    once and only one number reaches the driver.
    """
    checkpoint_root(flights.sparkSession)
    counts = flights.groupBy(*keys).agg(F.count(F.lit(1)).alias("flights")).checkpoint(eager=True)
    total = counts.agg(F.sum("flights")).first()[0] or 0
    return counts.where(F.col("flights") >= F.lit(share * total))


def sampled_means(flights: DataFrame, fraction: float, keys=("carrier", "month"), value: str = "delay") -> DataFrame:
    """Mean of ``value`` per group over a sample, with the sample size and scaled count."""
    return (
        flights.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("sampled_n"), F.avg(value).alias("mean"),
             F.stddev_samp(value).alias("_sd"))
        .withColumn("est_flights", F.round(F.col("sampled_n") / F.lit(fraction)).cast("bigint"))
        .withColumn("std_error", F.col("_sd") / F.sqrt(F.col("sampled_n")))
        .drop("_sd")
    )
