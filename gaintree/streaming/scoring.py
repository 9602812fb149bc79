"""Streaming classification, and evaluation of predictions against later review decisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, expr, struct
from pyspark.sql.streaming import StreamingQuery

from gaintree.functions.dates import utc_day
from gaintree.operators.staging import StagedFrame, checkpoint
from gaintree.sources.folders import scratch_scope
from gaintree.sources.keyed import BatchLog, key_ranges
from gaintree.sources.tables import read_if_present, write_table
from gaintree.streaming.io import batch_folder, start

_HISTORY_ORDER = ["claim_id", "review_id"]

Classifier = Callable[[DataFrame], DataFrame]
"""Adds ``predicted`` to a batch of rows. On a batch, hot values can bypass a tree's shuffles."""


def start_prediction_log(
    stream_df: DataFrame,
    classify: Classifier,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Classify a stream and append each row exactly once to ``output_dir/predictions``."""

    @scratch_scope()
    def write_predictions(batch_df: DataFrame, batch_id: int) -> None:
        write_table(
            classify(batch_df), batch_folder(f"{output_dir}/predictions", batch_id)
        )

    return start(
        stream_df.writeStream.foreachBatch(write_predictions),
        output_dir,
        trigger_interval,
    )


def start_feedback(
    claims: DataFrame,
    classify: Classifier,
    reviews: DataFrame,
    output_dir: str,
    within_hours: int = 720,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join classified claims to the decisions made on them within ``within_hours`` of filing.

    Either side may arrive first or arbitrarily late, so the join state is stored in
    ``output_dir/history``, clustered by claim, rather than in executor memory. Each batch reads the
    affected key ranges and counts the matches in which at least one side is new.
    """
    decisions = reviews.where("review_kind = 'decide' AND outcome IS NOT NULL")
    event_stream = claims.select(struct("*").alias("claim")).unionByName(
        decisions.select("claim_id", "review_id", "reviewed_at", "outcome"), True
    )

    @scratch_scope()
    def write_match_counts(batch_df: DataFrame, batch_id: int) -> None:
        predictions = classify(batch_df.where("claim IS NOT NULL").select("claim.*"))
        batch_decisions = batch_df.where("claim IS NULL").drop("claim").distinct()
        events = checkpoint(
            predictions.select("claim_id", "filed_at", "predicted").unionByName(
                batch_decisions, True
            )
        )
        log = BatchLog(
            batch_df.sparkSession,
            f"{output_dir}/history",
            events.df.schema,
            _HISTORY_ORDER,
        )
        history_df = log.before(batch_id).where(key_ranges(events.df, "claim_id"))
        merged_events = checkpoint(
            history_df.join(events.lookup(), "claim_id", "semi")
            .selectExpr("*", "false AS is_new")
            .union(events.df.selectExpr("*", "true"))
            .groupBy(events.df.columns)
            .agg(bool_and("is_new").alias("is_new"))
        )
        log.append(batch_id, merged_events.df.where("is_new").drop("is_new"))
        counts = _count_new_matches(merged_events, within_hours)
        write_table(counts, batch_folder(f"{output_dir}/tallies", batch_id))

    return start(
        event_stream.writeStream.foreachBatch(write_match_counts),
        output_dir,
        trigger_interval,
    )


def _count_new_matches(events: StagedFrame, within_hours: int) -> DataFrame:
    filings = events.df.where("review_id IS NULL").selectExpr(
        "claim_id", "filed_at", "predicted", "is_new AS just_filed"
    )
    return (
        events.df.where("review_id IS NOT NULL")
        .select("claim_id", "reviewed_at", "outcome", "is_new")
        .join(events.lookup(filings), "claim_id")
        .where("is_new OR just_filed")
        .where(
            f"reviewed_at BETWEEN filed_at AND filed_at + INTERVAL {within_hours} HOURS"
        )
        .groupBy(utc_day(col("reviewed_at")).alias("review_day"), "predicted")
        .agg(
            expr("count(*) AS n_reviews"),
            expr("count_if(outcome = predicted) AS n_correct"),
        )
    )


def feedback_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return match totals by UTC day: ``(review_day, predicted, n_reviews, n_correct)``."""
    schema = "review_day date, predicted string, n_reviews bigint, n_correct bigint"
    return (
        read_if_present(spark, f"{output_dir}/tallies", schema)
        .groupBy("review_day", "predicted")
        .agg(expr("sum(n_reviews) AS n_reviews"), expr("sum(n_correct) AS n_correct"))
    )
