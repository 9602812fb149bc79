"""Keep the training table, its counts and the published rules up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaintree.jobs.deliveries import add_deliveries
from gaintree.jobs.reviews import merge_reviews
from gaintree.model import fit_tree
from gaintree.operators.reviews import latest_reviews, apply_reviews
from gaintree.operators.staging import materialize
from gaintree.operators.tree import compare_leaves, leaves, tree_rules, with_paths
from gaintree.plans.catalog import (
    CATEGORICAL,
    LABEL,
    labelled_claims,
    resolve_output_folder,
)
from gaintree.sources.tables import read_table, write_table
from gaintree.sources.text import write_rules


def merge_claim_reviews(
    spark: SparkSession, data_dir: str, out: str | None = None, delivery: str = "latest"
) -> DataFrame:
    """Store the claims in ``out``, merge in the reviews and return the non-withdrawn claims."""
    claims, new_claims, reviews = (
        read_table(spark, data_dir, name)
        for name in ("claims", "new_claims", "claim_reviews")
    )
    merged = merge_reviews(
        claims, new_claims, reviews, resolve_output_folder(spark, out), delivery
    )
    return merged.select("claim_id", "office_id", "cause", LABEL, "review_id", "change")


def merge_monthly_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the claims received each month into the count table in ``out`` and return it."""
    claims = labelled_claims(spark, data_dir)
    return add_deliveries(claims, CATEGORICAL, LABEL, resolve_output_folder(spark, out))


def retrain_and_diff_rules(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the pre-review and then the post-review rules to ``out/rules``; return the diff.

    Both trees are trained in one job. The diff is also written to ``out/changes``.
    """
    out = resolve_output_folder(spark, out)
    claims = (
        read_table(spark, data_dir, "claims")
        .select("claim_id", *CATEGORICAL, LABEL)
        .distinct()
    )
    new_claims = read_table(spark, data_dir, "new_claims").select(
        "claim_id", *CATEGORICAL
    )
    reviews = latest_reviews(read_table(spark, data_dir, "claim_reviews"))
    reviewed = apply_reviews(
        claims, new_claims.join(claims, "claim_id", "anti"), reviews
    )
    # Null labels exclude inserted claims from the old tree and withdrawn claims from the new one.
    versions = reviewed.selectExpr(
        *CATEGORICAL,
        f"stack(2, 'old', filed_outcome, 'new', {LABEL}) AS (version, {LABEL})",
    )
    all_leaves = materialize(
        leaves(fit_tree(versions, CATEGORICAL, LABEL, by=["version"]))
    ).df
    old_leaves, new_leaves = (
        all_leaves.where(col("version") == version) for version in ("old", "new")
    )
    write_rules(tree_rules(old_leaves), f"{out}/rules")
    write_rules(tree_rules(new_leaves), f"{out}/rules")
    changes = with_paths(compare_leaves(old_leaves, new_leaves)).select(
        "path", "old_label", "old_rows", "new_label", "new_rows", "change"
    )
    return write_table(changes, f"{out}/changes")
