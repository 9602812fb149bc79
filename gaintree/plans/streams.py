"""Streaming plans that process all available table files and then stop.

Rerunning a plan with the same ``out`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaintree.model import TreeModel
from gaintree.operators.levels import UNLIMITED, Limits
from gaintree.operators.tree import with_paths
from gaintree.plans.catalog import (
    CATEGORICAL,
    LABEL,
    PUMP_FORMAT,
    READABLE_TREE_LIMITS,
    labelled_claims,
    resolve_output_folder,
)
from gaintree.sources.folders import is_committed
from gaintree.sources.tables import read_if_present, read_table, table_path
from gaintree.sources.text import unpack_lines
from gaintree.streaming import growth, ingest, monitoring, revisions, scoring
from gaintree.streaming.io import read_line_stream, read_table_stream


def _read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table_stream(spark, table_path(data_dir, name))


def _load_or_train_model(
    spark: SparkSession, data_dir: str, out: str, limits: Limits
) -> TreeModel:
    """Load ``out/model``, or train and save it if missing, so resumed jobs use the same model."""
    path = f"{out}/model"
    if TreeModel.is_stored(spark, path):
        return TreeModel.load(spark, path)
    claims = labelled_claims(spark, data_dir)
    return TreeModel.fit(claims, CATEGORICAL, LABEL, limits=limits).save(path)


def _read_new_claims_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_stream(spark, data_dir, "new_claims").select(
        "claim_id", "filed_at", *CATEGORICAL
    )


def stream_ingest_text(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate pump files as they land in ``out/input``; count lines by file and category."""
    out = resolve_output_folder(spark, out)
    landing_dir = f"{out}/input"
    if not is_committed(spark, landing_dir):
        unpack_lines(
            read_table(spark, data_dir, "pump_lines"), landing_dir, by_file=True
        )
    ingest.start_text_ingest(
        read_line_stream(spark, landing_dir), PUMP_FORMAT, out
    ).awaitTermination()
    return ingest.ingest_report(spark, out)


def stream_gain_ratios(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update attribute scores from the claims stream and return the latest ones."""
    out = resolve_output_folder(spark, out)
    claims = _read_stream(spark, data_dir, "claims")
    monitoring.start_attribute_scores(
        claims, CATEGORICAL, LABEL, out
    ).awaitTermination()
    return monitoring.score_table(spark, out).read()


def stream_window_class_entropy(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Monitor each product's class distribution over one-week sliding windows of filing time."""
    out = resolve_output_folder(spark, out)
    claims = _read_stream(spark, data_dir, "claims")
    monitoring.start_class_distribution(
        claims, "product", LABEL, "filed_at", out
    ).awaitTermination()
    return (
        monitoring.class_distribution_table(spark, out)
        .read()
        .withColumnRenamed("segment", "product")
    )


def stream_score_claims(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Classify the new claims stream with the saved full tree and write to ``out/predictions``."""
    out = resolve_output_folder(spark, out)
    model = _load_or_train_model(spark, data_dir, out, UNLIMITED)
    claims = _read_new_claims_stream(spark, data_dir)
    schema = StructType.fromDDL(
        "claim_id bigint, predicted string, path string, at_leaf boolean"
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return model.classify(batch_df).select(schema.names)

    scoring.start_prediction_log(claims, score_batch, out).awaitTermination()
    return read_if_present(spark, f"{out}/predictions", schema).select(schema.names)


def stream_prediction_feedback(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report the size-limited tree's daily accuracy on decisions made within 30 days of filing."""
    out = resolve_output_folder(spark, out)
    model = _load_or_train_model(spark, data_dir, out, READABLE_TREE_LIMITS)
    claims = _read_new_claims_stream(spark, data_dir)
    reviews = _read_stream(spark, data_dir, "claim_reviews")
    scoring.start_feedback(
        claims, model.classify, reviews, out, 30 * 24
    ).awaitTermination()
    return scoring.feedback_report(spark, out)


def stream_revised_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the claims contingency table from the reviews stream."""
    out = resolve_output_folder(spark, out)
    claims = read_table(spark, data_dir, "claims")
    reviews = _read_stream(spark, data_dir, "claim_reviews")
    revisions.start_revised_counts(claims, reviews, CATEGORICAL, out).awaitTermination()
    return revisions.count_table(spark, out).read()


def stream_grow_tree(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Grow a tree from the claims stream, splitting a leaf once one attribute is clearly best."""
    out = resolve_output_folder(spark, out)
    claims = _read_stream(spark, data_dir, "claims")
    growth.start_tree_growth(claims, CATEGORICAL, LABEL, out).awaitTermination()
    return with_paths(growth.read_current_tree(spark, out)).select(
        "path",
        "depth",
        "split_attr",
        "gain_ratio",
        "label",
        "n_rows",
        "n_label",
        "stop",
    )
