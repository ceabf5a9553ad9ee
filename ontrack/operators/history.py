"""States over time: when each value of a key held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(states: DataFrame, key: str, state: str, since: str) -> DataFrame:
    """``version``, ``valid_from`` and ``valid_to`` of every state that differs from the one before.

    ``states`` holds one row per key and moment. A state that returns after
    another is a new version; the current one has no ``valid_to``. So at any
    moment a key has at most one valid state.
    """
    by_time = Window.partitionBy(key).orderBy(since)
    new = (F.row_number().over(by_time) == 1) | ~F.col(state).eqNullSafe(F.lag(state).over(by_time))
    return states.withColumn("_new", new).where("_new").select(
        key, F.row_number().over(by_time).alias("version"), state,
        F.col(since).alias("valid_from"), F.lead(since).over(by_time).alias("valid_to"))


def states_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The states of a history that held at ``moment``, at most one per key."""
    at = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
