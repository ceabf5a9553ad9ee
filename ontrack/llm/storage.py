"""Intermediate tables of the corpus operators.

A step that several later steps read is written once as Parquet below the
session's checkpoint folder and read back. That cuts the lineage, and a lost
executor costs only the tasks it ran, since the files are shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontrack.workspace import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back with its own schema."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Bits of the membership filter below: 2 MB, whatever the number of members.
FILTER_BITS = 1 << 24


def with_likely_members(df: DataFrame, column: str, members: DataFrame, name: str) -> DataFrame:
    """``df`` with a boolean column ``name``: false where ``column`` is surely not in the single column of ``members``.

    The filter behind it is a bitmap of fixed size, at most 2**18 broadcast rows;
    when it fills up it is only true more often.
    """
    member = members.columns[0]
    marks = members.select(F.pmod(F.xxhash64(member), F.lit(FILTER_BITS)).alias("_bit")).groupBy(
        F.expr("_bit div 64").alias("_word")).agg(F.expr("bit_or(shiftleft(1L, cast(_bit % 64 as int)))").alias("_bits"))
    return (df.withColumn("_bit", F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)))
            .withColumn("_word", F.expr("_bit div 64"))
            .join(F.broadcast(marks), "_word", "left")
            .withColumn(name, F.expr("coalesce(shiftright(_bits, cast(_bit % 64 as int)) & 1 = 1, false)"))
            .drop("_word", "_bit", "_bits"))


def likely_members(df: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` may be in the single column of ``members``.

    Drops most rows that a later exact join would drop, before they are shuffled.
    """
    (name,) = free_names(df, "likely")
    return with_likely_members(df, column, members, name).where(name).drop(name)


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """Names like ``wanted`` that no column of ``df`` has in any case."""
    taken, names = {c.lower() for c in df.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        names.append(name)
    return names
