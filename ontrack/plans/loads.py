"""Loads of delivered lines into the keyed flight table.

A full load checks every line first and replaces the table only when all of
them are loadable; an upsert merges lines into the current table and sets
unloadable lines aside; a resumed load applies only the deliveries the load
log does not show as applied. Each writes a new snapshot and commits it, so
a failed run leaves the previous table current.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.operators.cleaning import unloadable_lines
from ontrack.operators.keyed import (
    INPUT_ORDER,
    accepted,
    checked_rows,
    classified_rows,
    latest_per_key,
    merge_rows,
    refused,
    table_diff,
    table_rows,
    table_updates,
)
from ontrack.operators.ordering import with_global_row_number
from ontrack.workspace import fresh_dir
from ontrack.sources import flight_table as ft
from ontrack.sources.tables import (
    FLIGHT_CELLS_TABLE,
    LINES_TABLE,
    LOAD_LOG_TABLE,
    read_flight_cells,
    read_lines,
    read_load_log,
    table_path,
)

log = logging.getLogger(__name__)

TABLE_OUTPUT = ft.CELL_COLUMNS + [ft.KEY_RANGE]
MERGED_OUTPUT = ft.CELL_COLUMNS + ["written_at"]


@dataclass
class LoadOutcome:
    """Result of a load: whether it replaced the table, the table, and refused lines."""

    applied: bool
    table: DataFrame
    rejected: DataFrame


def load_flight_table_from_csv(spark: SparkSession, csv_path: str, table_root: str) -> LoadOutcome:
    """Full reload of the keyed table from raw delivered CSV files (a file or folder)."""
    from ontrack.sources.tables import read_csv_lines

    return load_table(spark, read_csv_lines(spark, csv_path), table_root)


def import_flat_table(spark: SparkSession, cells: DataFrame, table_root: str) -> DataFrame:
    """Lay a flat export of the keyed table out as the table's first snapshot."""
    ft.replace_table(spark, cells, table_root)
    return ft.read_table(spark, table_root)


def load_table(spark: SparkSession, lines: DataFrame, table_root: str,
               refused_path: str | None = None, current: DataFrame | None = None) -> LoadOutcome:
    """Replace the table with the latest row per key of ``lines``, or refuse the load.

    Every line is checked before the table is replaced; if any is blank,
    short or ends in an open quote, the current table stays and the refused
    lines are returned. The pass that makes the rows also checks the lines. With
    ``refused_path`` a pass before it writes the refused lines there. ``current``
    stands for the table when the folder holds no snapshot yet (a flat export of it).
    """
    rejected = unloadable_lines(lines)
    if refused_path is not None:
        rejected.write.mode("errorifexists").parquet(refused_path)
        rejected = spark.read.parquet(refused_path)
    if refused_path is None or rejected.isEmpty():
        try:
            # Refused lines have no key, so they end up as one row, which the table doesn't take.
            ft.replace_table(spark, table_updates(latest_per_key(checked_rows(lines))), table_root, need_keys=True)
            return LoadOutcome(True, ft.read_table(spark, table_root), rejected)
        except ft.MissingKey:
            pass
    log.warning("load refused: delivered lines cannot be loaded; table left unchanged")
    table = ft.read_table(spark, table_root) if current is None else \
        ft.with_layout_columns(current).drop(ft.YEAR_PART)
    return LoadOutcome(False, table, rejected)


def upsert_table(spark: SparkSession, lines: DataFrame, table_root: str,
                 quarantine_path: str, current: DataFrame | None = None) -> DataFrame:
    """Merge loadable lines into the table, the latest line winning per key.

    A row stays if its own line landed later, as when a stream wrote it meanwhile.
    Unloadable lines go to ``quarantine_path`` with their line_id and reason.
    The merged table becomes current in one commit; a second run with the
    same lines yields the same table. ``current`` stands for the table when
    the folder holds no snapshot yet.
    """
    classified = classified_rows(lines)
    refused(classified).write.mode("errorifexists").parquet(quarantine_path)
    commit = ft.last_commit_number(spark, table_root)
    current = ft.read_table(spark, table_root, landing=True) if current is None else current
    merged = merge_rows(current, table_updates(latest_per_key(accepted(classified))))
    ft.replace_table(spark, merged, table_root, base=commit)
    return ft.read_table(spark, table_root)


def latest_attempts(load_log: DataFrame) -> DataFrame:
    """Per landing_id: attempts and the status of the latest, by started_at then attempt_id."""
    return load_log.groupBy("landing_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.col("status"), F.struct("started_at", "attempt_id")).alias("last_status"),
    )


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery of the lines, with its file name and landing time."""
    return lines.groupBy("landing_id").agg(
        F.min("file_name").alias("file_name"), F.min("landed_at").alias("landed_at")
    )


def pending(lines: DataFrame, load_log: DataFrame) -> DataFrame:
    """Deliveries whose latest attempt is not applied (or that have none), in apply order."""
    todo = (
        deliveries(lines)
        .join(latest_attempts(load_log), "landing_id", "left")
        .where(F.col("last_status").isNull() | (F.col("last_status") != "applied"))
        .select(
            "landing_id", "file_name", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
            F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"), "last_status",
        )
    )
    return with_global_row_number(todo, ["landed_at", "landing_id"], "apply_order")


def resume_load(spark: SparkSession, lines: DataFrame, load_log: DataFrame, table_root: str,
                log_path: str, rejected_path: str, current: DataFrame | None = None) -> DataFrame:
    """Apply every pending delivery to the table and record the attempts.

    Applying all pending deliveries in one merge, the latest line winning per
    key in landing order, leaves the same table as applying them one by one.
    The load log with the new attempts (a started and then an applied row per
    delivery) is written to ``log_path``, the started ones before the merge; unloadable lines go to
    ``rejected_path``. Run again with the new log, nothing is pending.
    """
    known = load_log.select(
        "attempt_id", "landing_id", F.col("started_at").cast("timestamp_ntz"),
        F.col("finished_at").cast("timestamp_ntz"), "status", "message",
    )
    todo = pending(lines, load_log).select("landing_id", "apply_order")
    if todo.isEmpty():
        known.write.mode("errorifexists").parquet(log_path)
        return ft.read_table(spark, table_root) if current is None else ft.with_layout_columns(current).drop(ft.YEAR_PART)
    todo_lines = lines.join(todo.select("landing_id"), "landing_id", "left_semi")
    classified = classified_rows(todo_lines)
    refused(classified).write.mode("errorifexists").parquet(rejected_path)
    started = dt.datetime.now()
    base = load_log.agg(F.max("attempt_id")).first()[0]
    base = -1 if base is None else base

    def attempts(offset: int, finished: dt.datetime | None, status: str) -> DataFrame:
        return todo.select(
            (F.lit(base) + 2 * F.col("apply_order") - 1 + offset).cast("bigint").alias("attempt_id"),
            "landing_id", F.lit(started).cast("timestamp_ntz").alias("started_at"),
            F.lit(finished).cast("timestamp_ntz").alias("finished_at"), F.lit(status).alias("status"),
            F.lit(None).cast("string").alias("message"),
        )

    known.unionByName(attempts(0, None, "started")).write.mode("errorifexists").parquet(log_path)
    outcome = "failed"
    try:
        commit = ft.last_commit_number(spark, table_root)
        current = ft.read_table(spark, table_root, landing=True) if current is None else current
        updates = table_updates(latest_per_key(accepted(classified)))
        ft.replace_table(spark, merge_rows(current, updates), table_root, base=commit)
        outcome = "applied"
    finally:
        attempts(1, dt.datetime.now(), outcome).write.mode("append").parquet(log_path)
    return ft.read_table(spark, table_root)


def newest_log(spark: SparkSession, log_root: str) -> DataFrame | None:
    """The load log that the last run under ``log_root`` left, or None."""
    fs, folder = ft.hadoop_fs(spark, log_root)
    if not fs.exists(folder):
        return None
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    runs = sorted(s.getPath().getName() for s in fs.listStatus(folder)
                  if fs.exists(marker(f"{log_root}/{s.getPath().getName()}/_SUCCESS")))
    return read_load_log(spark, f"{log_root}/{runs[-1]}") if runs else None


# Jobs over a data folder holding the delivered lines, the load log and a flat
# export of the keyed table.

def _lines(spark, data_dir):
    return read_lines(spark, table_path(data_dir, LINES_TABLE))


def _cells(spark, data_dir):
    return read_flight_cells(spark, table_path(data_dir, FLIGHT_CELLS_TABLE))


def _current(spark, data_dir, root):
    """None when the table folder has a snapshot, else the folder's flat export."""
    return None if ft.current_snapshot(spark, root) else _cells(spark, data_dir)


def load_flight_table(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Full reload of the keyed table from the delivered lines, refused if any line is unloadable.

    Without a snapshot in ``table_root`` the table is the folder's flat
    export; the result is the table after the attempt (unchanged when the
    load was refused), with key ranges.
    """
    root = table_root or fresh_dir(spark, "flight-table")
    refused_path = f"{root}/refused/{_run_id()}"
    outcome = load_table(spark, _lines(spark, data_dir), root, refused_path, _current(spark, data_dir, root))
    if not outcome.applied:
        log.warning("refused lines written to %s", refused_path)
    return outcome.table.select(*TABLE_OUTPUT)


def upsert_flight_table(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge every delivered line into the keyed table, quarantining unloadable lines."""
    root = table_root or fresh_dir(spark, "flight-table")
    merged = upsert_table(spark, _lines(spark, data_dir), root, f"{root}/quarantine/{_run_id()}",
                          _current(spark, data_dir, root))
    return merged.select(*MERGED_OUTPUT)


def resume_flight_load(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Apply the deliveries the load log does not show as applied, and return the table.

    The log that an earlier run left in ``table_root`` goes before the data
    folder's, so a run after a successful one applies nothing.
    """
    root = table_root or fresh_dir(spark, "flight-table")
    load_log = newest_log(spark, f"{root}/load_log")
    if load_log is None:
        load_log = read_load_log(spark, table_path(data_dir, LOAD_LOG_TABLE))
    run = _run_id()
    merged = resume_load(spark, _lines(spark, data_dir), load_log, root,
                         f"{root}/load_log/{run}", f"{root}/rejected/{run}", _current(spark, data_dir, root))
    return merged.select(*MERGED_OUTPUT)


def _run_id() -> str:
    return dt.datetime.now().strftime("%Y%m%dT%H%M%S%f")


def check_loadable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line the keyed-table load would refuse, with the reason."""
    return unloadable_lines(_lines(spark, data_dir))


def flight_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loadable line as a keyed-table row, before deduplication."""
    return table_rows(_lines(spark, data_dir)).select("line_id", *ft.CELL_COLUMNS)


def latest_flight_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last loadable line per row key, with the number of lines sharing the key."""
    rows = table_rows(_lines(spark, data_dir)).select("row_key", "line_id", "entire_row", *INPUT_ORDER[:-1])
    return latest_per_key(rows, count_as="n_lines").select("row_key", "line_id", "entire_row", "n_lines")


def flight_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys a full reload would add, replace, keep or remove."""
    return table_diff(_cells(spark, data_dir), _lines(spark, data_dir))


def pending_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries a restarted load still has to apply, in apply order."""
    load_log = read_load_log(spark, table_path(data_dir, LOAD_LOG_TABLE))
    return pending(_lines(spark, data_dir), load_log)

