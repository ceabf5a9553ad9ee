"""Grouped aggregates and month vectors of the delay reports.

Aggregations go through ``groupBy().agg()`` so Spark runs a partial
aggregate before the shuffle: however skewed a carrier is, only one partial
row per (task, group) crosses the network. Vectors are built after that,
over at most twelve rows per carrier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontrack.functions import fields as fl
from ontrack.functions.formats import (
    ceil_mean,
    format_pairs,
    format_pairs_2dp,
    format_vector,
    month_slots,
    round_half_up,
    running_slots,
    single_slot,
)
from ontrack.functions.keys import report_shard


def monthly_mean(flights: DataFrame, keys=("carrier", "month"), value: str = "delay") -> DataFrame:
    """Sum, count and mean of ``value`` per group of ``keys``."""
    return (
        flights.groupBy(*keys)
        .agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("n"))
        .withColumn("mean", F.col("total") / F.col("n"))
    )


def with_ceil_mean(monthly: DataFrame, mean: str = "mean") -> DataFrame:
    return monthly.withColumn("ceil_mean", ceil_mean(F.col(mean)))


def with_rounded_mean(monthly: DataFrame, mean: str = "mean") -> DataFrame:
    return monthly.withColumn("rounded", round_half_up(F.col(mean)))


def month_vector(monthly: DataFrame, value: str, key: str = "carrier") -> DataFrame:
    """One twelve-slot vector per key from (key, month, value) rows; 0 where no month."""
    return monthly.groupBy(key).agg(
        month_slots(F.map_from_entries(F.collect_list(F.struct(F.col("month"), F.col(value))))).alias("vector")
    )


def running_month_vector(monthly: DataFrame, value: str, key: str = "carrier") -> DataFrame:
    """Per (key, month), the key's vector filled up to and including that month.

    Each key holds at most twelve rows, so its window partition is tiny.
    """
    every_month = Window.partitionBy(key)
    months = F.map_from_entries(F.collect_list(F.struct(F.col("month"), F.col(value))).over(every_month))
    return monthly.select(key, "month", running_slots(months, F.col("month")).alias("vector"))


def single_month_vector(monthly: DataFrame, value: str) -> DataFrame:
    """Per (carrier, month), a vector with only that month's slot filled."""
    return monthly.select("carrier", "month", single_slot(F.col("month"), F.col(value)).alias("vector"))


def with_shard(df: DataFrame, key: str = "carrier", shards: int = 6) -> DataFrame:
    """Report shard of each row's carrier."""
    return df.withColumn("shard", report_shard(F.col(key), shards))


def number_lines(df: DataFrame, descending: bool) -> DataFrame:
    """line_no within each shard: carrier (descending or ascending), then month.

    Runs on the aggregated report: at most twelve rows per carrier.
    """
    carrier = F.col("carrier").desc() if descending else F.col("carrier").asc()
    order = Window.partitionBy("shard").orderBy(carrier, F.col("month").asc())
    return df.withColumn("line_no", F.row_number().over(order))


def csv_report_lines(monthly: DataFrame, shards: int = 6) -> DataFrame:
    """Report lines of the CSV report from its monthly means.

    Text is the running vector of ceiling means, shards by carrier hash,
    carriers descending within a shard.
    """
    ceil = with_ceil_mean(monthly)
    running = running_month_vector(ceil, "ceil_mean")
    report = with_shard(running.withColumn("text", format_vector(F.col("vector"))), shards=shards)
    return number_lines(report, descending=True).select("shard", "carrier", "month", "line_no", "text")


def table_report_lines(monthly: DataFrame, shards: int = 6) -> DataFrame:
    """Report lines of the keyed-table report: single-month pair lists of rounded means."""
    rounded = with_rounded_mean(monthly)
    single = single_month_vector(rounded, "rounded")
    report = with_shard(single.withColumn("text", format_pairs(F.col("vector"))), shards=shards)
    return number_lines(report, descending=False).select("shard", "carrier", "month", "line_no", "text")


def mean_by_text_key(cells: DataFrame) -> DataFrame:
    """Mean of the numeric delay cells per carrier_year_month key of uncancelled rows.

    Rows whose month cell is not an integer in 1-12 give no key; a key with
    no numeric value keeps an all-zero line.
    """
    month = fl.integer_value(F.col("month"))
    keyed = cells.where(F.col("cancelled") == F.lit("0.00")).select(
        F.concat_ws("_", F.col("carrier"), F.col("year"), F.col("month")).alias("key"),
        month.alias("month_no"),
        fl.finite_value(F.col("arr_delay_minutes")).alias("value"),
    )
    return (
        keyed.where(F.coalesce(F.col("month_no").between(1, 12), F.lit(False)))
        .groupBy("key")
        .agg(F.count("value").alias("n"), F.avg("value").alias("mean"), F.min("month_no").alias("month_no"))
        .select("key", "n", "mean", format_pairs_2dp(F.col("month_no"), F.col("mean")).alias("text"))
    )
