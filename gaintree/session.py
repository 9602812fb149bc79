"""Recommended Spark session configuration for these jobs. The library works with any session."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    # Joins that are too large to broadcast rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Patterns and counts compress well and have a high CPU cost per byte, so keep partitions small.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Every tree level runs the same query plans, so cache generated code for reuse across stages.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Query plans are built in loops, where capturing each column's call site doubles build time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder(app_name: str = "gaintree") -> SparkSession.Builder:
    """Return a session builder with :data:`SETTINGS`; the caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
