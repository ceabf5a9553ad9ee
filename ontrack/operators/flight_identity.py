"""Actual flights: the delivered lines that describe the same one, and which of them counts.

The keyed table's row key is shared by all of a carrier's flights from an airport
on a day. These six fields tell them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontrack.functions import fields as fl
from ontrack.operators.keyed import input_order

FLIGHT_KEY = {
    "flight_date": fl.FLIGHT_DATE, "carrier": fl.CARRIER, "flight_num": fl.FLIGHT_NUM,
    "origin": fl.ORIGIN, "dest": fl.DEST, "sched_dep": fl.CRS_DEP_TIME,
}


def is_date_text(text: Column) -> Column:
    """A real date written yyyy-MM-dd."""
    return F.coalesce(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & text.try_cast("date").isNotNull(), F.lit(False))


def flight_columns() -> list[Column]:
    """The six identifying fields of parsed lines, as text."""
    return [fl.field(i).alias(name) for name, i in FLIGHT_KEY.items()]


def latest_per_flight(rows: DataFrame, count_as: str | None = None) -> DataFrame:
    """Per flight the values of its last line in input order, and if asked how many lines it had.

    Lines are combined before the shuffle, so a flight delivered many times
    is no larger than others.
    """
    order = ["landed_at", "file_name", "line_no"]
    values = [c for c in rows.columns if c not in FLIGHT_KEY and c not in order]
    last = F.max_by(F.struct(*values), input_order()).alias("_last")
    counts = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    found = rows.groupBy(*FLIGHT_KEY).agg(last, *counts)
    return found.select(*FLIGHT_KEY, "_last.*", *([count_as] if count_as else []))
