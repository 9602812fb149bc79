"""Apply reviews that relabel or withdraw claims.

A review is ``(review_id, claim_id, reviewed_at, review_kind, outcome)``. Only the latest valid
review of each claim is applied, so duplicates and out-of-order arrival do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from gaintree.operators.staging import StagedFrame, checkpoint


def is_valid_review() -> Column:
    """Check whether a review is a withdrawal, or a decision with a non-null outcome."""
    return expr(
        "review_kind <=> 'withdraw' OR review_kind <=> 'decide' AND outcome IS NOT NULL"
    )


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest valid ``review`` per ``claim_id``, breaking ties by highest review ID.

    ``review`` is a ``struct<reviewed_at, review_id, outcome>``, so reviews sort chronologically.
    Its outcome is null for a withdrawal.
    """
    review = "struct(reviewed_at, review_id, if(review_kind = 'decide', outcome, NULL) AS outcome)"
    valid_df = reviews.where(is_valid_review())
    return valid_df.groupBy("claim_id").agg(expr(f"max({review}) AS review"))


def get_superseding_reviews(incoming: StagedFrame, applied: DataFrame) -> DataFrame:
    """Return the ``incoming`` reviews that are newer than all ``applied`` reviews of their claim.

    The ``replaced`` column holds the superseded review, if any.
    """
    latest_applied = (
        applied.join(incoming.lookup(), "claim_id", "semi")
        .groupBy("claim_id")
        .agg(F.max("review").alias("replaced"))
    )
    joined_df = incoming.df.join(incoming.lookup(latest_applied), "claim_id", "left")
    return joined_df.where("replaced IS NULL OR review > replaced")


def apply_reviews(
    filed: DataFrame, inserted: DataFrame, latest: DataFrame
) -> DataFrame:
    """Union filed and inserted claims, and update ``outcome`` from their ``latest`` review.

    Each claim must appear only once in the input. Adds the original ``filed_outcome``, the applied
    ``review_id`` and the ``change`` type: ``withdrawn``, ``inserted``, ``updated`` or ``kept``.
    Withdrawn claims have a null outcome.
    """
    change = """CASE WHEN review IS NOT NULL AND review.outcome IS NULL THEN 'withdrawn'
                     WHEN is_new THEN 'inserted'
                     WHEN review IS NULL OR review.outcome <=> outcome THEN 'kept'
                     ELSE 'updated' END"""
    updates = {
        "outcome": expr("if(review IS NULL, outcome, review.outcome)"),
        "filed_outcome": col("outcome"),
        "review_id": col("review.review_id"),
        "change": expr(change),
    }
    claims = filed.withColumn("is_new", lit(False))
    claims = claims.unionByName(inserted.withColumn("is_new", lit(True)), True)
    return (
        claims.join(latest, "claim_id", "left")
        .withColumns(updates)
        .drop("is_new", "review")
    )


def rejected_reviews(reviews: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return distinct rejected reviews with a ``reason`` of ``invalid`` or ``unknown_claim``."""
    valid_df = reviews.where(is_valid_review())
    # Deduplicate IDs before comparing them, so a claim with many reviews does not skew the join.
    ids = valid_df.selectExpr("claim_id", "false AS is_known")
    ids = ids.union(known_ids.selectExpr("claim_id", "true AS is_known"))
    flagged_ids = ids.groupBy("claim_id").agg(expr("bool_or(is_known) AS is_known"))
    unknown_ids = checkpoint(flagged_ids.where("NOT is_known").select("claim_id"))
    orphan_df = valid_df.join(unknown_ids.lookup(), "claim_id", "semi")
    invalid_df = reviews.where(~is_valid_review()).withColumn("reason", lit("invalid"))
    return invalid_df.unionByName(
        orphan_df.withColumn("reason", lit("unknown_claim"))
    ).distinct()
