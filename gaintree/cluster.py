"""Cluster configuration: shared checkpoint directory, parallelism and size limits."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.gaintree.broadcastBytes"
TASK_CELLS_SETTING = "spark.gaintree.taskCells"

MAX_TASK_SHARE = 0.25
"""A group above this fraction of the input never runs in a single task, even for small inputs."""


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint dir if unset.

    ``spark.checkpoint.dir`` must be configured on a cluster. Local mode falls back to a temporary
    directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gaintree-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique staging path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/gaintree/{prefix}-{uuid.uuid4().hex}"


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(64 * 2**20)))


def task_cells(spark: SparkSession) -> int:
    """Return the maximum cells (rows times columns) per group that a task processes in memory."""
    return int(spark.conf.get(TASK_CELLS_SETTING, "2000000"))
