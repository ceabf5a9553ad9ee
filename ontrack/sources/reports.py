"""Text report sink: ``carrier<TAB>text`` lines, one folder per shard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_report(report: DataFrame, path: str, shards: int = 6) -> None:
    """Write a report with shard, carrier, line_no and text columns.

    Each shard's lines go to ``path/shard=N/`` in line_no order, with no
    header. Fails if ``path`` already exists. The report holds at most twelve
    lines per carrier, so one task per shard is small.
    """
    (
        report.repartition(shards, "shard")
        .sortWithinPartitions("shard", "line_no")
        .select("shard", F.concat_ws("\t", F.col("carrier"), F.col("text")).alias("value"))
        .write.mode("errorifexists")
        .partitionBy("shard")
        .text(path)
    )
