"""Readers for the delivered-line, manifest and load-log tables and raw CSV files.

Each reader names its columns explicitly, so a scan never infers a schema and
only the columns a job uses reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ["line_id", "landing_id", "file_name", "line_no", "landed_at", "line"]
MANIFEST_COLUMNS = ["landing_id", "file_name", "landed_at", "declared_lines", "period", "feed"]
LOAD_LOG_COLUMNS = ["attempt_id", "landing_id", "started_at", "finished_at", "status", "message"]
FLIGHT_CELL_COLUMNS = [
    "row_key", "entire_row", "carrier", "year", "month",
    "arr_delay_minutes", "cancelled", "written_at",
]

LANDED_AT = "landed_at"

LINES_TABLE = "ontime_lines"
MANIFEST_TABLE = "landed_files"
LOAD_LOG_TABLE = "load_log"
FLIGHT_CELLS_TABLE = "flight_cells"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delivered lines: one row per physical line of a delivered file."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The provider's manifest of deliveries."""
    return spark.read.parquet(path).select(*MANIFEST_COLUMNS)


def read_load_log(spark: SparkSession, path: str) -> DataFrame:
    """Attempts to apply deliveries to the keyed flight table."""
    return spark.read.parquet(path).select(*LOAD_LOG_COLUMNS)


def read_flight_cells(spark: SparkSession, path: str) -> DataFrame:
    """A flat copy of the keyed flight table, one row per row key."""
    return spark.read.parquet(path).select(*FLIGHT_CELL_COLUMNS)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw delivered CSV files (a file or a folder) as delivered-line rows.

    Every physical line becomes one row; nothing is parsed or inferred, and no
    row leaves its task. Below folders named ``landed_at=<time>`` that time is
    ``landed_at``; elsewhere it is the file's modification time.

    ``line_no`` grows from line to line of a file but may leave gaps, as a file is
    read in pieces by tasks that don't know how many lines the others found: it is
    the byte where the piece starts plus the line's place in the task. A task that
    reads a full-size piece reads nothing else, and a line takes a byte at least,
    so a piece never reaches the numbers of the next.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    landed = F.col(LANDED_AT) if LANDED_AT in raw.columns else F.col("_metadata.file_modification_time")
    piece = F.col("_metadata.file_block_start")
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return raw.select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name"),
        landed.cast("timestamp_ntz").alias(LANDED_AT),
        # The line that crosses into a piece belongs to the piece before.
        (piece + place + F.when(piece > 0, 2).otherwise(1)).alias("line_no"),
    ).select(
        F.xxhash64("file_name", "line_no").alias("line_id"), F.xxhash64("file_name", LANDED_AT).alias("landing_id"),
        "file_name", "line_no", LANDED_AT, "line")


def read_delivered_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw delivered CSV files (a file or a folder) as delivered-line rows.

    Every physical line becomes one row; nothing is parsed or inferred here.
    ``file_name`` is the file's path and ``landed_at`` its modification time.
    Lines are numbered in file order without one task per file: the scan's
    split offset and the position inside the split order them, a
    range-partitioned numbering gives ``line_id``, and ``line_no`` counts
    from each file's first line. That sorts all lines: jobs that only need their
    order use :func:`read_csv_lines`.
    """
    from ontrack.operators.ordering import with_global_row_number

    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.monotonically_increasing_id().alias("_in_split"),
    )
    numbered = with_global_row_number(raw, ["file_name", "_split", "_in_split"], "line_id", "bigint")
    firsts = numbered.groupBy("file_name").agg(F.min("line_id").alias("_first"))
    return numbered.join(firsts, "file_name").select(
        "line_id",
        F.xxhash64(F.col("file_name"), F.col("landed_at")).alias("landing_id"),
        "file_name",
        (F.col("line_id") - F.col("_first") + 1).cast("int").alias("line_no"),
        "landed_at",
        "line",
    )
