"""Where jobs put the folders they write: under the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can
reach; jobs write their tables, reports and stream checkpoints below it. A
local session without that setting gets a fresh folder under the system's
temporary directory, which is only safe when driver and executors share a
machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one if unset in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="ontrack-")
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
