"""Loads that leave one table version per month, and the removal of old versions."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontrack.operators.keyed import latest_per_key, merge_rows, table_rows, table_updates
from ontrack.plans.reports import lines_of
from ontrack.plans.table_reports import cells_of
from ontrack.sources import flight_table as ft
from ontrack.workspace import fresh_dir

MONTH = "landed_month"
CHANGED = "changed"


def merge_by_month(writer: ft.TableWriter, lines: DataFrame, staging: str, keep: int) -> None:
    """Merge lines into the table in one commit per calendar month of landing, oldest first.

    The lines are parsed once; ``staging`` gets each month's last line per key.
    A commit writes only its month's rows. The oldest version that stays is
    written whole, so that nothing older is needed. After each commit all but the
    ``keep`` newest versions go. A commit's note tells its month and how many rows
    it added or changed.
    """
    spark = writer.spark
    base = ft.last_commit_number(spark, writer.root)
    rows = table_rows(lines).withColumn(MONTH, F.date_format("landed_at", "yyyy-MM"))
    latest = latest_per_key(rows.withColumn("_key", F.struct(MONTH, "row_key")), "_key")
    updates = table_updates(latest).withColumn(MONTH, F.date_format("written_at", "yyyy-MM"))
    updates.write.partitionBy(MONTH).parquet(staging)
    staged = spark.read.schema(updates.schema).parquet(staging)
    judged = with_changes(ft.read_table(spark, writer.root, landing=True), staged)
    months = sorted(judged.groupBy(MONTH).agg(F.count_if(CHANGED).alias("n")).collect(), key=lambda r: r[MONTH])
    for left, month in zip(reversed(range(len(months))), months, strict=True):
        updates = staged.where(F.col(MONTH) == month[MONTH]).drop(MONTH)
        note = json.dumps({MONTH: month[MONTH], "changed_rows": month.n})
        # Loads of few months each would otherwise pile up changes for ever.
        piled = len(months) < keep <= len(ft.layers(spark, ft.current_snapshot(spark, writer.root)))
        if left == keep - 1 or piled:
            base = writer.replace(merge_rows(ft.read_table(spark, writer.root, landing=True), updates), note, base)
        else:
            base = writer.change(updates, note, base)
        writer.remove_old(keep)


def with_changes(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Key and month of each update, and whether it adds a row or gives it another line.

    ``updates`` holds each key's rows of several merges. A key's row before a merge is
    the one whose line landed just before; an update that the table's own row is later
    than changes nothing. Lines are compared by their digests, which are much shorter.
    """
    digest = F.unhex(F.sha2("entire_row", 256)).alias("_digest")
    held = table.select("row_key", F.lit(None).cast("string").alias(MONTH), digest, ft.LANDING, F.lit(True).alias("_held"))
    states = held.unionByName(updates.select("row_key", MONTH, digest, ft.LANDING, F.lit(False).alias("_held")))
    order = F.struct(f"{ft.LANDING}.*", ~F.col("_held"))
    key = Window.partitionBy("row_key")
    # Every line is text, so a row that is new differs from the null it had before.
    differs = ~F.col("_digest").eqNullSafe(F.lag("_digest").over(key.orderBy("_order")))
    later = F.coalesce(F.col("_order") < F.max(F.when(F.col("_held"), F.col("_order"))).over(key), F.lit(False))
    flagged = states.withColumn("_order", order).drop(ft.LANDING).withColumn(CHANGED, differs & ~later)
    return flagged.where(~F.col("_held")).select("row_key", MONTH, CHANGED)


def version_report(spark: SparkSession, root: str) -> DataFrame:
    """Every version of a table that can be read, counted from 0, with its rows and what its note tells."""
    reports = [
        ft.read_snapshot(spark, snapshot).agg(F.count(F.lit(1)).alias("table_rows")).select(
            F.lit(number - 1).alias("version"), F.lit(json.loads(note or "{}").get(MONTH)).cast("string").alias(MONTH),
            "table_rows", F.lit(json.loads(note or "{}").get("changed_rows", 0)).cast("bigint").alias("changed_rows"))
        for number, snapshot, note in ft.versions(spark, root)]
    whole = reports[0]
    for report in reports[1:]:
        whole = whole.unionByName(report)
    return whole


def flight_table_retention(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Load the deliveries month by month over the table's flat export, keeping the ``keep`` newest versions.

    Returns the kept versions as read back after the removal.
    """
    root = fresh_dir(spark, "flight-table-retention")
    writer = ft.TableWriter(spark, f"{root}/table")
    writer.replace(cells_of(spark, data_dir))
    merge_by_month(writer, lines_of(spark, data_dir), f"{root}/months", keep)
    return version_report(spark, writer.root)
