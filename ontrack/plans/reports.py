"""Flight-level delay reports over the delivered lines.

Every job reads the delivered-line table, applies the monthly report's
validity rules (or the looser rules it names) in the scan stage, and
aggregates with a partial aggregate before the shuffle. The year and the
shard count are parameters with the report's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontrack.functions import fields as fl
from ontrack.functions.formats import ceil_mean, format_vector
from ontrack.operators import aggregates as agg
from ontrack.operators.cleaning import eligible, flights, read_flight_csv, report_rules, typed_flights
from ontrack.operators.cleaning import eligible_flights as eligible_flight_rows
from ontrack.operators.keyed import latest_per_key, table_rows
from ontrack.workspace import fresh_dir
from ontrack.sources.reports import write_report
from ontrack.sources.tables import LINES_TABLE, read_lines, table_path

DEFAULT_YEAR = 2007


def lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, LINES_TABLE))


def monthly_means(lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """carrier, month, total, n, mean and ceil_mean of the year's eligible flights."""
    return agg.with_ceil_mean(agg.monthly_mean(eligible(lines, year, extra=())))


def monthly_mean(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Sum, count, mean and ceiling mean of arrival delay per carrier and month."""
    return monthly_means(lines_of(spark, data_dir), year)


def carrier_year_vector(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One twelve-slot vector of monthly ceiling means per carrier, with its text."""
    vec = agg.month_vector(monthly_means(lines_of(spark, data_dir), year), "ceil_mean")
    return vec.select("carrier", "vector", format_vector(F.col("vector")).alias("text"))


def monthly_delay_wide(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Ceiling mean delay per carrier with one column per month, and the year's flights."""
    monthly = monthly_means(lines_of(spark, data_dir), year)
    slots = [
        F.coalesce(F.max(F.when(F.col("month") == k, F.col("ceil_mean"))), F.lit(0)).cast("int").alias(f"m{k}")
        for k in range(1, 13)
    ]
    return monthly.groupBy("carrier").agg(*slots, F.sum("n").cast("bigint").alias("flights"))


def monthly_delay_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count and mean delay per carrier, year and month over every year."""
    return agg.monthly_mean(eligible(lines_of(spark, data_dir), None, extra=()), keys=("carrier", "year", "month"))


def monthly_delay_by_origin(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Flights, mean and ceiling mean delay per origin airport and month."""
    return (
        eligible(lines_of(spark, data_dir), year)
        .groupBy("origin", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("delay").alias("mean"))
        .withColumn("ceil_mean", ceil_mean(F.col("mean")))
    )


def _late(threshold: float = 15.0):
    return F.sum((F.col("delay") >= threshold).cast("bigint"))


def daily_carrier_delay(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Flights, mean delay and flights 15+ minutes late per carrier and flight date."""
    return (
        eligible(lines_of(spark, data_dir), year)
        .groupBy("carrier", F.col("flight_date"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("delay").alias("mean"), _late().alias("late15"))
    )


def year_over_year_delay(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Mean delay per carrier and month in a year beside the year before."""
    rows = flights(lines_of(spark, data_dir)).where(
        report_rules(None) & F.col("year").isin(year, year - 1)
    )
    this, prev = F.col("year") == year, F.col("year") == year - 1
    return (
        rows.groupBy("carrier", "month")
        .agg(
            F.count(F.when(this, 1)).alias("n_this"),
            F.count(F.when(prev, 1)).alias("n_prev"),
            F.avg(F.when(this, F.col("delay"))).alias("mean_this"),
            F.avg(F.when(prev, F.col("delay"))).alias("mean_prev"),
        )
        .withColumn("change", F.col("mean_this") - F.col("mean_prev"))
    )


def cancellation_rate_monthly(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Share of cancelled flights per carrier and month; unreadable flags counted apart."""
    rows = flights(lines_of(spark, data_dir)).where(
        fl.well_formed()
        & F.coalesce(F.col("year") == year, F.lit(False))
        & F.coalesce(F.col("month").between(1, 12), F.lit(False))
        & fl.non_empty(F.col("carrier"))
    )
    flag = F.col("cancelled")
    return (
        rows.groupBy("carrier", "month")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count(F.when(flag == "1.00", 1)).alias("cancelled"),
            F.count(F.when(~F.coalesce(flag.isin("0.00", "1.00"), F.lit(False)), 1)).alias("unknown"),
        )
        .withColumn("rate", F.col("cancelled") / F.col("flights"))
    )


def on_time_rate_monthly(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Share of flights arriving under 15 minutes late per carrier and month."""
    return (
        eligible(lines_of(spark, data_dir), year)
        .groupBy("carrier", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("delay") < 15).cast("bigint")).alias("on_time"))
        .withColumn("rate", F.col("on_time") / F.col("n"))
    )


def delay_group_histogram(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Flights per carrier and 15-minute delay group (groups of 180+ minutes merged into 12)."""
    grp = F.least(F.floor(F.col("delay") / 15), F.lit(12)).cast("int")
    return (
        eligible(lines_of(spark, data_dir), year)
        .groupBy("carrier", grp.alias("grp"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def delay_cause_breakdown(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Minutes of delay per cause per carrier and month, and flights with any cause."""
    rows = eligible(lines_of(spark, data_dir), year).select(
        "carrier", "month",
        *[fl.finite_value(fl.field(i)).alias(name) for name, i in fl.CAUSE_FIELDS.items()],
    )
    causes = list(fl.CAUSE_FIELDS)
    any_cause = F.greatest(*[F.col(c).isNotNull() for c in causes])
    return rows.groupBy("carrier", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in causes],
        F.count(F.when(any_cause, 1)).alias("attributed"),
    )


def tail_daily_rotations(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct flights per tail number and day, with first and last scheduled departure."""
    rows = flights(lines_of(spark, data_dir)).where(
        fl.well_formed()
        & F.coalesce(F.col("year") == year, F.lit(False))
        & (F.col("cancelled") == "0.00")
        & fl.non_empty(F.col("flight_date"))
        & fl.non_empty(F.col("carrier"))
        & fl.non_empty(F.col("tail"))
    )
    return rows.groupBy("carrier", "tail", "flight_date").agg(
        F.count_distinct("line").alias("flights"),
        F.min("crs_dep").alias("first_dep"),
        F.max("crs_dep").alias("last_dep"),
    )


def route_monthly_delay(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Flights, mean delay and 15+ minute late flights per origin, destination and month."""
    return (
        eligible(lines_of(spark, data_dir), year)
        .groupBy("origin", "dest", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("delay").alias("mean"), _late().alias("late15"))
    )


def carrier_month_rank(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Carriers ranked by mean delay within each month, best first; ties share a rank."""
    monthly = agg.monthly_mean(eligible(lines_of(spark, data_dir), year, extra=()))
    by_month = Window.partitionBy("month").orderBy(F.col("mean").asc())
    return monthly.select("month", "carrier", "n", "mean", F.rank().over(by_month).cast("int").alias("rank"))


def shard_balance(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, shards: int = 6) -> DataFrame:
    """Carriers, report lines and flights in each shard of the CSV report."""
    monthly = agg.with_shard(agg.monthly_mean(eligible(lines_of(spark, data_dir), year, extra=())), shards=shards)
    return monthly.groupBy("shard").agg(
        F.count_distinct("carrier").alias("carriers"),
        F.count(F.lit(1)).alias("report_lines"),
        F.sum("n").cast("bigint").alias("flights"),
    )


def origin_delay_outlier_days(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Days whose mean delay at an origin exceeds its daily mean by three deviations."""
    daily = (
        eligible(lines_of(spark, data_dir), year)
        .groupBy("origin", "flight_date")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("delay").alias("day_mean"))
    )
    # At most one row per origin and day reaches the window.
    per_origin = Window.partitionBy("origin")
    scored = daily.select(
        "*",
        F.avg("day_mean").over(per_origin).alias("origin_mean"),
        F.stddev_pop("day_mean").over(per_origin).alias("origin_sd"),
    )
    return scored.where(
        (F.col("origin_sd") > 0) & (F.col("day_mean") > F.col("origin_mean") + 3 * F.col("origin_sd"))
    ).select("origin", "flight_date", "n", "day_mean", "origin_mean", "origin_sd")


def departure_hour_delay(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Flights, mean delay and share 15+ minutes late per scheduled departure hour."""
    rows = eligible(lines_of(spark, data_dir), year).where(F.col("crs_dep").rlike("^[0-9]{4}$"))
    first_two = F.substring(F.col("crs_dep"), 1, 2).cast("int")
    hour = F.when(first_two == 24, F.lit(0)).otherwise(first_two)
    return (
        rows.groupBy(hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("delay").alias("mean"), _late().alias("_late"))
        .withColumn("late_share", F.col("_late") / F.col("n"))
        .drop("_late")
    )


def lossy_key_impact(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Eligible flights and mean delay per carrier and month, straight and through the keyed table."""
    lines = lines_of(spark, data_dir)
    csv_side = agg.monthly_mean(eligible(lines, year, extra=())).select(
        "carrier", "month", F.col("n").alias("csv_n"), F.col("mean").alias("csv_mean")
    )
    winners = latest_per_key(table_rows(lines).select("row_key", "line_id", "entire_row", "landed_at",
                                                      "file_name", "line_no"))
    stored = flights(winners.withColumnRenamed("entire_row", "line")).where(
        report_rules(year) & (F.col("year_text") == str(year))
    )
    table_side = agg.monthly_mean(stored).select(
        "carrier", "month", F.col("n").alias("table_n"), F.col("mean").alias("table_mean")
    )
    return csv_side.join(table_side, ["carrier", "month"], "left").select(
        "carrier", "month", "csv_n",
        F.coalesce(F.col("table_n"), F.lit(0)).cast("bigint").alias("table_n"),
        "csv_mean", "table_mean",
    )


def csv_report(lines: DataFrame, year: int = DEFAULT_YEAR, shards: int = 6) -> DataFrame:
    """The CSV monthly delay report: running ceiling-mean vectors, sharded by carrier."""
    return agg.csv_report_lines(agg.monthly_mean(eligible(lines, year, extra=())), shards=shards)


def monthly_delay_from_csv(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                           output: str | None = None) -> DataFrame:
    """Build the CSV monthly delay report and write it as a six-shard text report.

    Writes ``carrier<TAB>text`` lines under ``output`` (a fresh folder under
    the checkpoint folder when not given; an existing folder is an error) and
    returns the report rows. The report is cached between the write and the
    return: it holds at most twelve rows per carrier.
    """
    report = csv_report(lines_of(spark, data_dir), year).cache()
    write_report(report, output or fresh_dir(spark, "monthly-delay-from-csv"))
    return report


def eligible_flights(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The year's flights the monthly report counts: line_id, carrier, month, delay."""
    return eligible_flight_rows(lines_of(spark, data_dir), year)


def typed_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parseable lines as typed year, month, route and delay."""
    return typed_flights(lines_of(spark, data_dir))


def flight_csv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed delivered lines as the 56 named fields of the layout."""
    return read_flight_csv(lines_of(spark, data_dir))


def running_month_vector(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per carrier and month, the carrier's ceiling-mean vector filled up to that month."""
    return agg.running_month_vector(monthly_means(lines_of(spark, data_dir), year), "ceil_mean")


def report_text_lines(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                      output: str | None = None) -> DataFrame:
    """Write the CSV report with the text sink and read back what it wrote.

    Returns one row per written line: its shard folder, its position in the
    shard's file and the ``carrier<TAB>text`` value.
    """
    from pyspark.sql import functions as F

    path = output or fresh_dir(spark, "report-text")
    write_report(csv_report(lines_of(spark, data_dir), year), path)
    # Each shard is one small file read by one task, so ids follow file order.
    written = spark.read.text(path).select(
        "shard", F.col("value"), F.monotonically_increasing_id().alias("_pos"), F.input_file_name().alias("_f")
    )
    by_shard = Window.partitionBy("shard").orderBy("_f", "_pos")
    return written.select("shard", F.row_number().over(by_shard).alias("line_no"), "value")


def monthly_delay_from_csv_files(spark: SparkSession, csv_path: str, output: str, year: int = DEFAULT_YEAR,
                                 shards: int = 6) -> DataFrame:
    """The CSV monthly delay report straight from raw delivered CSV files (a file or folder)."""
    from ontrack.sources.tables import read_csv_lines

    report = csv_report(read_csv_lines(spark, csv_path), year, shards).cache()
    write_report(report, output, shards)
    return report


def carrier_delay_trend(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                        months: int = 3) -> DataFrame:
    """Per carrier and month: flights, mean delay and the flight-weighted mean of the trailing months.

    trailing_mean covers the carrier's flown months within ``months`` months
    up to and including this one. The window runs over at most twelve
    aggregated rows per carrier.
    """
    monthly = agg.monthly_mean(eligible(lines_of(spark, data_dir), year))
    trailing = Window.partitionBy("carrier").orderBy("month").rangeBetween(-(months - 1), 0)
    return monthly.select(
        "carrier", "month", "n", "mean",
        (F.sum("total").over(trailing) / F.sum("n").over(trailing)).alias("trailing_mean"),
    )


def cancellation_peak_days(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, top: int = 3) -> DataFrame:
    """Each carrier's ``top`` flight dates with the most cancelled flights (ties share a rank).

    Counts lines of the year (well formed, month 1-12, non-empty carrier and
    date) whose cancellation flag is exactly 1.00, per carrier and date; the
    ranking runs over at most one row per carrier and day.
    """
    rows = flights(lines_of(spark, data_dir)).where(
        fl.well_formed()
        & F.coalesce(F.col("year") == year, F.lit(False))
        & F.coalesce(F.col("month").between(1, 12), F.lit(False))
        & fl.non_empty(F.col("carrier"))
        & fl.non_empty(F.col("flight_date"))
        & (F.col("cancelled") == "1.00")
    )
    daily = rows.groupBy("carrier", "flight_date").agg(F.count(F.lit(1)).alias("cancelled"))
    by_carrier = Window.partitionBy("carrier").orderBy(F.col("cancelled").desc())
    ranked = daily.withColumn("rank", F.rank().over(by_carrier).cast("int"))
    return ranked.where(F.col("rank") <= top)
