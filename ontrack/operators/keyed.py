"""Keyed flight table rows: row keys, promoted cells, last-write-wins and merges.

Deduplication and merges are ``groupBy(row_key)`` with ``max_by`` over an
explicit order, so the winner is the same on every run and Spark combines
rows map-side before the shuffle: a row key shared by many flights (one
carrier, day and airport) never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontrack.functions import fields as fl
from ontrack.functions.keys import row_key
from ontrack.operators.cleaning import parse_lines
from ontrack.sources.flight_table import LANDING, LANDING_TYPE

CELL_COLUMNS = ["row_key", "entire_row", "carrier", "year", "month", "arr_delay_minutes", "cancelled"]
# Fields that make up a row's key and cells, in the order of the line.
CELL_FIELDS = {
    "year": fl.YEAR, "month": fl.MONTH, "flight_date": fl.FLIGHT_DATE, "carrier": fl.CARRIER, "origin": fl.ORIGIN,
    "arr_delay_minutes": fl.ARR_DELAY_MINUTES, "cancelled": fl.CANCELLED,
}
# Input order of delivered lines; line_id breaks exact ties.
INPUT_ORDER = ["landed_at", "file_name", "line_no", "line_id"]


def input_order() -> Column:
    """Sort key of a delivered line: landed_at, file_name, line_no, then line_id."""
    return F.struct(*[F.col(c) for c in INPUT_ORDER])


def promoted_cells() -> list[Column]:
    """Row key, raw line and the five promoted text cells of a parsed line."""
    return [
        row_key(fl.field(fl.CARRIER), fl.field(fl.YEAR), fl.field(fl.MONTH),
                fl.field(fl.FLIGHT_DATE), fl.field(fl.ORIGIN)).alias("row_key"),
        F.col("line").alias("entire_row"),
        fl.field(fl.CARRIER).alias("carrier"),
        fl.field(fl.YEAR).alias("year"),
        fl.field(fl.MONTH).alias("month"),
        fl.field(fl.ARR_DELAY_MINUTES).alias("arr_delay_minutes"),
        fl.field(fl.CANCELLED).alias("cancelled"),
    ]


def checked_rows(lines: DataFrame) -> DataFrame:
    """Every line as a keyed-table row, before deduplication; ``row_key`` is null if it can't be loaded.

    Keeps line_id and the input-order columns so later steps can pick winners.
    """
    parsed = fl.with_kept_fields(lines, list(CELL_FIELDS.values()))
    cells = fl.materialize(parsed, [fl.field(place).alias(name) for place, name in enumerate(CELL_FIELDS)])
    key = row_key(*[F.col(c) for c in ("carrier", "year", "month", "flight_date", "origin")])
    return cells.select(
        "line_id", F.when(F.col(fl.FIELDS_COL).isNotNull(), key).alias("row_key"), F.col("line").alias("entire_row"),
        "carrier", "year", "month", "arr_delay_minutes", "cancelled", "landed_at", "file_name", "line_no")


def table_rows(lines: DataFrame) -> DataFrame:
    """Every loadable line as a keyed-table row, as :func:`checked_rows` gives them."""
    return checked_rows(lines).where(F.col("row_key").isNotNull())


def classified_rows(lines: DataFrame) -> DataFrame:
    """Every line parsed once: its refusal reason (null when loadable) and its table row.

    Lets a load write its quarantine and its table rows from one parse.
    """
    from ontrack.operators.cleaning import unloadable_reason

    parsed = parse_lines(lines)
    return parsed.select(
        "line_id", unloadable_reason().alias("reason"), *promoted_cells(), "landed_at", "file_name", "line_no"
    )


def refused(classified: DataFrame) -> DataFrame:
    """The quarantine rows of classified lines: line_id, file_name, line_no, reason."""
    return classified.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")


def accepted(classified: DataFrame) -> DataFrame:
    """The table rows of classified lines, as ``table_rows`` gives them."""
    return classified.where(F.col("reason").isNull()).drop("reason")


def latest_per_key(rows: DataFrame, key: str = "row_key", order: Column | None = None,
                   count_as: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (last in input order)."""
    payload = [c for c in rows.columns if c != key]
    if order is None:
        # The order's columns come first in the row itself: file names are long, and a second copy would be shuffled too.
        winner = F.max(F.struct(*INPUT_ORDER, *[c for c in payload if c not in INPUT_ORDER]))
    else:
        winner = F.max_by(F.struct(*payload), order)
    aggs = [winner.alias("_winner")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = rows.groupBy(key).agg(*aggs)
    keep = [key] + [F.col(f"_winner.{c}").alias(c) for c in payload]
    if count_as:
        keep.append(count_as)
    return out.select(*keep)


def table_updates(latest: DataFrame, *also: str) -> DataFrame:
    """Winning lines as rows to merge: written when they landed, with their place in landing order.

    ``also`` names further columns to keep.
    """
    return latest.select(
        *CELL_COLUMNS, F.col("landed_at").cast("timestamp_ntz").alias("written_at"),
        F.struct(*INPUT_ORDER).cast(LANDING_TYPE).alias(LANDING), *also)


def merge_rows(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: each update adds a row or replaces the one with its key, unless that row's line landed later.

    ``updates`` must already hold one row per key. Rows without a place in
    landing order, such as those of a flat export, give way to any update.
    """
    cols = CELL_COLUMNS + ["written_at", LANDING]

    def ranked(df: DataFrame, rank: int) -> DataFrame:
        placed = df if LANDING in df.columns else df.withColumn(LANDING, F.lit(None).cast(LANDING_TYPE))
        return placed.select(*cols, F.lit(rank).alias("_rank"))

    # A struct of nulls ranks lowest.
    order = F.struct(*[F.col(f"{LANDING}.{c}") for c in INPUT_ORDER], F.col("_rank"))
    return latest_per_key(ranked(table, 0).unionByName(ranked(updates, 1)), "row_key", order).select(*cols)


def upsert_lines(table: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge loadable delivered lines into the table, the latest line winning per key.

    written_at of a replaced or added row is its line's landed_at.
    """
    return merge_rows(table, table_updates(latest_per_key(table_rows(lines))))


def table_diff(table: DataFrame, lines: DataFrame) -> DataFrame:
    """Keys added, replaced, unchanged or removed by a full reload from ``lines``."""
    reload = latest_per_key(table_rows(lines).select("row_key", "entire_row", *INPUT_ORDER))
    old = table.select("row_key", F.col("entire_row").alias("old_row"), F.lit(True).alias("_old"))
    new = reload.select("row_key", F.col("entire_row").alias("new_row"), F.lit(True).alias("_new"))
    joined = old.join(new, "row_key", "full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(F.col("old_row").eqNullSafe(F.col("new_row")), F.lit("unchanged"))
        .otherwise(F.lit("replaced"))
    )
    return joined.select("row_key", change.alias("change"), "old_row", "new_row")
