"""Numbering rows in a global order without sending them to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontrack.workspace import checkpoint_root


def with_global_row_number(df: DataFrame, order: list[str], name: str, dtype: str = "int") -> DataFrame:
    """Add ``name``: 1, 2, ... in the order of ``order`` (which must be unique).

    Rows are range-partitioned and sorted on the order columns; each row's
    number is the count of rows in earlier partitions plus its position in
    its own. Only one count per partition reaches the driver. The tagged rows
    are checkpointed, so a lost executor cannot change partition boundaries
    between counting and numbering.
    """
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    counts = sorted((r["_pid"], r["n"]) for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for pid, n in counts:
        offsets += [F.lit(pid), F.lit(total)]
        total += n
    offset = F.element_at(F.create_map(*offsets), F.col("_pid")) if offsets else F.lit(0)
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ranged.withColumn(name, (offset + position + 1).cast(dtype)).drop("_pid", "_mid")
