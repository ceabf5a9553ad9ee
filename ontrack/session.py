"""A Spark session configured for the jobs' data volumes.

The jobs are shuffle-light (partial aggregates) but parse-heavy, so the
settings that matter are: adaptive execution to coalesce small shuffle
outputs and split skewed ones, a shuffle partition count sized to the input,
Parquet splits small enough to keep every core busy, and a checkpoint folder
every executor can reach.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes of delivered lines per shuffle partition and per input split.
BYTES_PER_PARTITION = 256 * 1024 * 1024
SPLIT_BYTES = 128 * 1024 * 1024


def recommended_conf(input_bytes: int, cores: int, checkpoint_dir: str) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of delivered lines on ``cores`` cores."""
    partitions = max(cores * 2, -(-input_bytes // BYTES_PER_PARTITION))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(BYTES_PER_PARTITION // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.ui.enabled": "false",
    }


def build_session(app_name: str, input_bytes: int, cores: int, checkpoint_dir: str,
                  master: str | None = None) -> SparkSession:
    """A session with :func:`recommended_conf` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in recommended_conf(input_bytes, cores, checkpoint_dir).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
