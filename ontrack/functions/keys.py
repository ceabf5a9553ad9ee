"""Key, shard and range expressions of the keyed flight table and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bounds of key ranges 1 to 4 of the keyed flight table; keys below
# "E" are in range 0.
KEY_RANGE_SPLITS = ["E", "I", "N", "T"]

# Number of report shards.
REPORT_SHARDS = 6

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def row_key(carrier: Column, year: Column, month: Column, flight_date: Column, origin: Column) -> Column:
    """Carrier, year, month, flight date and origin joined with ``_``, unpadded.

    Missing parts stay empty so every key keeps its four separators.
    """
    parts = [F.coalesce(c, F.lit("")) for c in (carrier, year, month, flight_date, origin)]
    return F.concat_ws("_", *parts)


def key_range(key: Column, splits: list[str] | None = None) -> Column:
    """How many split strings are <= key in binary order (0 to len(splits))."""
    splits = KEY_RANGE_SPLITS if splits is None else splits
    total = F.lit(0)
    for s in splits:
        total = total + (key >= F.lit(s)).cast("int")
    return total


def key_part(key: Column, index: int) -> Column:
    """Piece ``index`` (0-based) of a key split at every ``_``, empty pieces kept."""
    return F.get(F.split(key, "_", -1), index)


def java_string_hash(text: Column) -> Column:
    """Java's ``String.hashCode`` of the text as a signed 32-bit value (bigint).

    Folds 31 * h + unit over the UTF-16 code units, wrapping at 32 bits.
    """
    hexed = F.hex(F.encode(text, "UTF-16BE"))
    units = F.sequence(F.lit(0), (F.length(hexed) / 4 - 1).cast("int"))
    unsigned = F.aggregate(
        F.when(F.length(hexed) > 0, units).otherwise(F.array().cast("array<int>")),
        F.lit(0).cast("bigint"),
        lambda h, i: F.pmod(
            h * 31 + F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("bigint"),
            F.lit(_TWO_32),
        ),
    )
    return F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)


def report_shard(carrier: Column, shards: int = REPORT_SHARDS) -> Column:
    """Report shard of a carrier: |Java string hash| mod shards."""
    return (F.abs(java_string_hash(carrier)) % shards).cast("int")
