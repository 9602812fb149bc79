"""Running attribute scores and class distributions over a labelled stream.

The state of both jobs is a table of counts. It grows with the number of categories and days rather
than rows, so it needs no watermark and late rows are always included.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, explode, expr, sequence
from pyspark.sql.streaming import StreamingQuery

from gaintree.functions.dates import utc_day
from gaintree.functions.values import category
from gaintree.operators.scores import (
    class_counts,
    score_counts,
    summarize_classes,
    value_class_counts,
)
from gaintree.sources.tables import VersionedTable
from gaintree.streaming.io import start


def score_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the score table published by :func:`start_attribute_scores`."""
    schema = "attr int, n_rows bigint, n_values bigint, gain double, gain_ratio double"
    return VersionedTable(spark, f"{output_dir}/scores", schema)


def start_attribute_scores(
    stream_df: DataFrame,
    features: Sequence[str],
    label: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """After each batch, publish every attribute's gain and gain ratio over all rows so far."""

    def compute_scores(counts: DataFrame) -> DataFrame:
        return score_counts(counts).select(
            "attr", "n_rows", "n_values", "gain", "gain_ratio"
        )

    counts = value_class_counts(stream_df, features, label)
    table = score_table(stream_df.sparkSession, output_dir)
    return _publish_after_each_batch(
        counts, compute_scores, table, output_dir, trigger_interval
    )


def class_distribution_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the window summary table published by :func:`start_class_distribution`."""
    schema = (
        "window_start date, segment string, n_rows bigint, label string, entropy double"
    )
    return VersionedTable(spark, f"{output_dir}/windows", schema)


def start_class_distribution(
    stream_df: DataFrame,
    segment: str,
    label: str,
    event_time: str,
    output_dir: str,
    window_days: int = 7,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish the majority class and class entropy per ``segment`` value and sliding window.

    A window starts at every UTC midnight. Rows are pre-aggregated by day, so only the daily counts
    are exploded into the windows that contain them.
    """

    def aggregate_windows(daily_counts: DataFrame) -> DataFrame:
        window_starts = explode(sequence(date_sub("day", window_days - 1), "day"))
        counts = (
            daily_counts.withColumn("window_start", window_starts)
            .groupBy("window_start", "segment", "class_label")
            .agg(expr("sum(n_rows) AS n_rows"))
        )
        return summarize_classes(counts, ["window_start", "segment"]).drop(
            "n_classes", "n_label"
        )

    group_keys = {"day": utc_day(col(event_time)), "segment": category(col(segment))}
    daily_counts = class_counts(
        stream_df.withColumns(group_keys), label, list(group_keys)
    )
    table = class_distribution_table(stream_df.sparkSession, output_dir)
    return _publish_after_each_batch(
        daily_counts, aggregate_windows, table, output_dir, trigger_interval
    )


def _publish_after_each_batch(
    counts: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
    table: VersionedTable,
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    def publish(current_counts: DataFrame, batch_id: int) -> None:
        table.publish(f"batch-{batch_id}", build_report(current_counts))

    return start(
        counts.writeStream.outputMode("complete").foreachBatch(publish),
        output_dir,
        trigger_interval,
    )
