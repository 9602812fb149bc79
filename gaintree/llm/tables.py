"""Durable staging tables and skew-resistant lookup joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gaintree.cluster import get_parallelism
from gaintree.llm.columns import unused_prefix
from gaintree.operators.staging import StagedFrame, store

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHARES_PER_TASK = 2


def stage(df: DataFrame, **metrics: Column) -> StagedFrame:
    """Write ``df`` to shared storage, observing its size and the given aggregate ``metrics``.

    The staged table survives executor loss, so upstream shuffle files are cleaned up immediately.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return store(df, **metrics)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


class Lookup:
    """A staged lookup table with ``key``, ``n_uses`` and any number of value columns.

    ``n_uses`` estimates how many rows will join on each key. The table is broadcast if its measured
    size is within the session's broadcast threshold. Otherwise a sort-merge join is used, and keys
    with more than half a task's share of the rows are salted across as many buckets as needed.
    """

    def __init__(self, df: DataFrame, **metrics: Column) -> None:
        staged = stage(
            df, all_uses=F.sum("n_uses"), most_uses=F.max("n_uses"), **metrics
        )
        self.df = staged.df
        self.facts = staged.facts
        self.n_rows = staged.n_rows

    def attach(
        self,
        rows: DataFrame,
        key: Column,
        salt_by: Column,
        how: str = "inner",
        **names: str,
    ) -> DataFrame:
        """Join ``rows`` on ``key`` and add lookup columns, given as ``alias="lookup_column"``.

        Skewed keys are salted with a hash of ``salt_by``, so task retries are deterministic.
        """
        spark = rows.sparkSession
        prefix = unused_prefix(rows) + "lookup_"
        lookup_key, hot_key, n_salts, salt = (
            prefix + name for name in ("key", "hot", "n", "salt")
        )
        columns = [
            col("key").alias(lookup_key),
            *(col(v).alias(k) for k, v in names.items()),
        ]
        join_cond = key == col(lookup_key)
        if self.facts["n_bytes"] <= _get_broadcast_threshold(spark):
            return rows.join(broadcast(self.df.select(*columns)), join_cond, how).drop(
                lookup_key
            )

        skew_threshold = (self.facts["all_uses"] or 0) // (
            _SHARES_PER_TASK * get_parallelism(spark)
        ) + 1
        if (self.facts["most_uses"] or 0) <= skew_threshold:
            return rows.join(
                self.df.select(*columns).hint("merge"), join_cond, how
            ).drop(lookup_key)

        n_buckets = greatest(ceil(col("n_uses") / skew_threshold), lit(1))
        # Safe to broadcast: fewer than _SHARES_PER_TASK * parallelism keys exceed the threshold.
        hot_keys_df = self.df.where(n_buckets > 1).select(
            col("key").alias(hot_key), n_buckets.alias(n_salts)
        )
        salted_df = self.df.select(
            *columns, explode(sequence(lit(0), n_buckets - 1)).alias(salt)
        )
        row_salt = pmod(xxhash64(salt_by), coalesce(col(n_salts), lit(1)))
        return (
            rows.join(broadcast(hot_keys_df), key == col(hot_key), "left")
            .join(salted_df.hint("merge"), join_cond & (row_salt == col(salt)), how)
            .drop(lookup_key, hot_key, n_salts, salt)
        )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Parse the session's broadcast join threshold, such as ``10m`` or ``-1``, into bytes."""
    size = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
        .removesuffix("b")
    )
    return int(size.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(size[-1]) + 1)
