"""Reports and checks read through the keyed flight table.

The table stores each flight's raw line beside five promoted text cells.
Scans test the stored year and cancellation cells as text, which Parquet
evaluates as pushed filters (and, on the partitioned layout, as partition
filters), then re-parse the raw line for the report's fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.functions import fields as fl
from ontrack.functions.keys import KEY_RANGE_SPLITS, key_part, key_range, row_key
from ontrack.operators import aggregates as agg
from ontrack.operators.cleaning import parse_lines, well_formed_flights
from ontrack.workspace import fresh_dir
from ontrack.sources import flight_table as ft
from ontrack.sources.reports import write_report
from ontrack.sources.tables import FLIGHT_CELLS_TABLE, read_flight_cells, table_path

DEFAULT_YEAR = 2007
CELLS = ["row_key", "entire_row", "carrier", "year", "month", "arr_delay_minutes", "cancelled"]


def cells_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_flight_cells(spark, table_path(data_dir, FLIGHT_CELLS_TABLE))


def scan_cells(cells: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows whose year cell is the year's text and whose cancelled cell is ``0.00``."""
    return cells.where((F.col("year") == F.lit(str(year))) & (F.col("cancelled") == F.lit("0.00")))


def stored_flights(cells: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Scanned rows re-parsed from their raw line and kept under the table report's rules.

    As the report does, the cancellation test on the re-parsed line only
    rejects a flag of exactly ``1``; the stored cell already had to be ``0.00``.
    """
    scanned = scan_cells(cells, year).select("row_key", F.col("entire_row").alias("line"))
    parsed = well_formed_flights(scanned)
    rules = (
        F.coalesce(F.col("year") == year, F.lit(False))
        & F.coalesce(F.col("month").between(1, 12), F.lit(False))
        & ~F.coalesce(F.col("cancelled") == "1", F.lit(False))
        & fl.non_empty(F.col("flight_date"))
        & fl.non_empty(F.col("carrier"))
        & fl.non_empty(F.col("dest"))
        & F.col("delay").isNotNull()
    )
    return parsed.where(rules)


def table_monthly_means(cells: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    return agg.with_rounded_mean(agg.monthly_mean(stored_flights(cells, year)))


def monthly_mean_from_table(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Sum, count, mean and rounded mean delay per carrier and month, through the table."""
    return table_monthly_means(cells_of(spark, data_dir), year)


def table_report(cells: DataFrame, year: int = DEFAULT_YEAR, shards: int = 6) -> DataFrame:
    """The keyed-table report: single-month pair lists of rounded means, sharded by carrier."""
    return agg.table_report_lines(agg.monthly_mean(stored_flights(cells, year)), shards=shards)


def monthly_delay_from_table(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                             output: str | None = None) -> DataFrame:
    """Build the keyed-table report and write it as a six-shard text report."""
    report = table_report(cells_of(spark, data_dir), year).cache()
    write_report(report, output or fresh_dir(spark, "monthly-delay-from-table"))
    return report


def mean_by_text_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stored delay per carrier_year_month key, as twelve two-decimal pairs."""
    return agg.mean_by_text_key(cells_of(spark, data_dir))


def scan_flight_table(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The year's uncancelled rows of the table, cells unchanged."""
    return scan_cells(cells_of(spark, data_dir), year).select(*CELLS)


def scan_table_year(spark: SparkSession, table_root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Same scan on a partitioned table: reads only the year's folders."""
    rows = ft.scan_year(spark, table_root, year)
    return rows.where(F.col("cancelled") == F.lit("0.00")).select(*CELLS)


def reparse_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's fields recovered by re-parsing each stored raw line."""
    parsed = parse_lines(cells_of(spark, data_dir).select("row_key", F.col("entire_row").alias("line")))
    picks = {
        "year": fl.YEAR, "month": fl.MONTH, "flight_date": fl.FLIGHT_DATE, "carrier": fl.CARRIER,
        "origin": fl.ORIGIN, "dest": fl.DEST, "arr_delay_minutes": fl.ARR_DELAY_MINUTES,
        "cancelled": fl.CANCELLED,
    }
    return parsed.where(fl.well_formed()).select("row_key", *[fl.field(i).alias(n) for n, i in picks.items()])


def verify_cells(cells: DataFrame) -> DataFrame:
    """Rows whose key or promoted cells disagree with their stored raw line."""
    parsed = parse_lines(cells.select(*CELLS, F.col("entire_row").alias("line")))
    expected_key = row_key(fl.field(fl.CARRIER), fl.field(fl.YEAR), fl.field(fl.MONTH),
                           fl.field(fl.FLIGHT_DATE), fl.field(fl.ORIGIN))
    pairs = [("carrier", fl.CARRIER), ("year", fl.YEAR), ("month", fl.MONTH),
             ("arr_delay_minutes", fl.ARR_DELAY_MINUTES), ("cancelled", fl.CANCELLED)]
    cells_differ = F.lit(False)
    for name, i in pairs:
        cells_differ = cells_differ | ~F.col(name).eqNullSafe(fl.field(i))
    problem = (
        F.when(~fl.non_empty(F.col("line")) | ~fl.well_formed(), F.lit("unparsable"))
        .when(~F.col("row_key").eqNullSafe(expected_key), F.lit("key"))
        .when(cells_differ, F.lit("cells"))
    )
    return parsed.select("row_key", problem.alias("problem")).where(F.col("problem").isNotNull())


def verify_flight_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every table row's key and cells against its stored raw line."""
    return verify_cells(cells_of(spark, data_dir))


def key_prefix(carrier: str, year: str, month: str) -> str:
    return f"{carrier}_{year}_{month}_"


def prefix_scan(cells: DataFrame, carrier: str, year: str, month: str) -> DataFrame:
    """Rows whose row key starts with carrier_year_month_, byte for byte."""
    prefix = key_prefix(carrier, year, month)
    return cells.where(F.col("row_key").startswith(prefix)).select(*CELLS)


def flight_table_prefix_scan(spark: SparkSession, data_dir: str, carrier: str = "WN",
                             year: str = "2007", month: str = "4") -> DataFrame:
    """Fetch one carrier, year and month's rows by row-key prefix.

    On the sorted flat table the prefix test becomes a pushed Parquet filter
    that skips row groups outside the key range.
    """
    return prefix_scan(cells_of(spark, data_dir), carrier, year, month)


def prefix_scan_table(spark: SparkSession, table_root: str, carrier: str, year: str, month: str) -> DataFrame:
    """Prefix scan on the partitioned table: one year folder and one key range only.

    Every key starting with a non-empty prefix falls in the prefix's own key
    range, since the range splits are single characters.
    """
    prefix = key_prefix(carrier, year, month)
    splits = [s for s in KEY_RANGE_SPLITS if s <= prefix]
    rows = ft.read_table(spark, table_root)
    return rows.where(
        (F.col(ft.KEY_RANGE) == len(splits)) & (F.col("year") == year) & F.col("row_key").startswith(prefix)
    ).select(*CELLS)


def key_range_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and key bounds per year cell and key range of the table."""
    cells = cells_of(spark, data_dir)
    return (
        cells.groupBy(F.col("year"), key_range(F.col("row_key")).alias("key_range"))
        .agg(F.count(F.lit(1)).alias("rows"), F.min("row_key").alias("min_key"), F.max("row_key").alias("max_key"))
    )


def key_range_assign(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the table partitioned by year and key range, sorted by row key, and read it back."""
    root = output or fresh_dir(spark, "flight-table")
    ft.replace_table(spark, cells_of(spark, data_dir), root)
    return ft.read_table(spark, root).select("row_key", "year", ft.KEY_RANGE)


def stored_key_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month read back out of each row key's third piece."""
    cells = cells_of(spark, data_dir)
    return cells.select("row_key", fl.integer_value(key_part(F.col("row_key"), 2)).alias("key_month"))


def single_month_vector(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per carrier and month, a vector holding only that month's rounded mean, through the table."""
    return agg.single_month_vector(table_monthly_means(cells_of(spark, data_dir), year), "rounded")


def monthly_delay_from_table_root(spark: SparkSession, table_root: str, output: str,
                                  year: int = DEFAULT_YEAR, shards: int = 6) -> DataFrame:
    """The keyed-table report from a partitioned table, reading only the year's folders."""
    report = agg.table_report_lines(
        agg.monthly_mean(stored_flights(scan_table_year(spark, table_root, year), year)), shards=shards
    ).cache()
    write_report(report, output, shards)
    return report


def point_lookup(spark: SparkSession, table_root: str, key: str) -> DataFrame:
    """The row of one row key, reading only the folders of the key's key range.

    The key range follows from the key itself, so the partition filter holds
    for any key, a header row's included.
    """
    key_range_of = sum(1 for s in KEY_RANGE_SPLITS if s <= key)
    rows = ft.read_table(spark, table_root)
    return rows.where((F.col(ft.KEY_RANGE) == key_range_of) & (F.col("row_key") == key)).select(*CELLS)
