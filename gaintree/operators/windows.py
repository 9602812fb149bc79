"""Row numbers and running sums over data that is too large for one window partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from gaintree.cluster import get_parallelism
from gaintree.functions.values import column
from gaintree.operators.joins import join_null_safe
from gaintree.operators.staging import StagedFrame, literal_table, materialize

_ROWS_PER_BLOCK = 4096


def index_rows(
    df: DataFrame, order_by: Sequence[str], from_scan: bool = False
) -> DataFrame:
    """Add a contiguous, zero-based ``row_index`` in ascending ``order_by`` order.

    Tied rows get consecutive indices. To avoid skew, they are spread across tasks by a salt that is
    stable across task retries: their input partition or, with ``from_scan``, their row block within
    it. Only set ``from_scan`` if ``df`` comes from a file scan without a shuffle.
    """
    return index_sorted_rows(df, order_by, from_scan).df


def index_sorted_rows(
    df: DataFrame, order_by: Sequence[str], from_scan: bool = False
) -> StagedFrame:
    """Return the result of :func:`index_rows` together with the row count."""
    block_id = expr(f"monotonically_increasing_id() div {_ROWS_PER_BLOCK}")
    sorted_df = (
        df.withColumn("_origin", block_id if from_scan else spark_partition_id())
        .repartitionByRange(
            get_parallelism(df.sparkSession), *map(column, order_by), "_origin"
        )
        .sortWithinPartitions(*map(column, order_by))
        .drop("_origin")
    )
    return index_presorted_runs(sorted_df, spark_partition_id())


def index_presorted_runs(df: DataFrame, run_key: Column) -> StagedFrame:
    """Add ``row_index`` to presorted rows without shuffling them.

    Rows with the same ``run_key`` must be contiguous within one partition; runs are indexed in
    ascending key order. A run is a partition or a file split, so the per-run statistics collected
    to the driver are no larger than a task list.
    """
    staged = materialize(
        df.withColumns({"_run": run_key, "_serial": monotonically_increasing_id()})
    )
    run_stats = staged.df.groupBy("_run").agg(F.min("_serial"), count("*"))
    runs = sorted(run_stats.collect())
    starts = accumulate((n_rows for _, _, n_rows in runs), initial=0)
    offsets = literal_table(
        df.sparkSession,
        [(key, start - first_id) for (key, first_id, _), start in zip(runs, starts)],
        f"_run {run_stats.schema['_run'].dataType.simpleString()}, _shift bigint",
    )
    row_index = expr("_serial + _shift AS row_index")
    indexed_df = staged.df.join(offsets, "_run").select(
        *map(column, df.columns), row_index
    )
    return StagedFrame(indexed_df, staged.facts)


def add_exclusive_prefix_sum(
    df: DataFrame,
    value: Column,
    output_col: str,
    by: Sequence[str],
    bucket_col: str,
    order_by: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows in each ``by`` group.

    ``bucket_col`` must have bounded cardinality and be non-decreasing in ``order_by``.
    Each bucket is summed in its own window partition, then offset by the preceding buckets' totals.
    """
    preceding = (Window.unboundedPreceding, -1)
    bucket_window = Window.partitionBy(*by).orderBy(bucket_col).rowsBetween(*preceding)
    row_window = (
        Window.partitionBy(*by, bucket_col).orderBy(order_by).rowsBetween(*preceding)
    )
    offsets = (
        df.groupBy(*by, bucket_col)
        .agg(F.sum(value).alias("_total"))
        .select(
            *by,
            bucket_col,
            zeroifnull(F.sum("_total").over(bucket_window)).alias("_shift"),
        )
    )
    partial_sums = df.withColumn(output_col, zeroifnull(F.sum(value).over(row_window)))
    joined_df = join_null_safe(partial_sums, offsets, [*by, bucket_col])
    return joined_df.withColumn(output_col, col(output_col) + col("_shift")).drop(
        "_shift"
    )
