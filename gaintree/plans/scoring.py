"""Plans for scoring new claims and measuring their drift from the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from gaintree.model import TreeModel
from gaintree.operators import evaluation, explanations
from gaintree.operators.baselines import naive_bayes
from gaintree.operators.descent import checkpoint_tree
from gaintree.operators.growth import grow_tree, stage_patterns
from gaintree.operators.pruning import prune_pessimistic
from gaintree.operators.reshape import value_array
from gaintree.operators.tree import with_paths
from gaintree.plans.catalog import (
    CATEGORICAL,
    FEATURES,
    LABEL,
    NUMERIC,
    READABLE_TREE_LIMITS,
    claim_patterns,
    labelled_claims,
    resolve_output_folder,
)
from gaintree.sources.tables import read_table, write_table


def _new_claim_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    attr_values = value_array(CATEGORICAL).alias("attr_values")
    new_claims = read_table(spark, data_dir, "new_claims")
    return new_claims.groupBy(attr_values).agg(count("*").alias("n_rows"))


def score_new_claims(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit a model, save it to ``out/model`` and write scored new claims to ``out/scored``."""
    out = resolve_output_folder(spark, out)
    model = TreeModel.fit(labelled_claims(spark, data_dir), FEATURES, LABEL, NUMERIC)
    scored = model.save(f"{out}/model").classify(
        read_table(spark, data_dir, "new_claims")
    )
    predictions = scored.select(
        "claim_id", "predicted", "path", "confidence", "at_leaf"
    )
    return write_table(predictions, f"{out}/scored")


def naive_bayes_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify new claims with a naive Bayes baseline computed from the contingency table."""
    new_claims = read_table(spark, data_dir, "new_claims").select(
        "claim_id", *CATEGORICAL
    )
    scored = naive_bayes(
        labelled_claims(spark, data_dir), new_claims, CATEGORICAL, LABEL
    )
    return scored.select("claim_id", "predicted", "probability")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attribute contributions to the size-limited tree's confidence for each new claim."""
    nodes = grow_tree(
        claim_patterns(spark, data_dir), limits=READABLE_TREE_LIMITS, detail=True
    )
    new_claims = read_table(spark, data_dir, "new_claims")
    return explanations.explain_predictions(new_claims, CATEGORICAL, nodes).select(
        "claim_id", "attr", "predicted", "base", "confidence", "contribution"
    )


def fewest_changes_to_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest pruned-tree rule and its required changes per new claim and outcome."""
    nodes = prune_pessimistic(
        checkpoint_tree(grow_tree(claim_patterns(spark, data_dir)))
    )
    new_claims = read_table(spark, data_dir, "new_claims")
    return explanations.find_counterfactuals(new_claims, CATEGORICAL, nodes).select(
        "claim_id", "class_label", "rule", "n_changes", "changes"
    )


def unseen_branch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the nodes and attribute values for which new claims have no matching branch."""
    train_patterns = stage_patterns(claim_patterns(spark, data_dir))
    tree = checkpoint_tree(grow_tree(train_patterns))
    unseen = evaluation.unseen_branches(
        _new_claim_patterns(spark, data_dir), tree, train_patterns.df
    )
    return with_paths(unseen).selectExpr(
        "path", "attr_value", "attr", "n_rows AS n_claims", "seen_in_training"
    )


def node_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in branch distribution between training and new claims at each split."""
    tree = checkpoint_tree(grow_tree(claim_patterns(spark, data_dir)))
    drift = evaluation.node_drift(_new_claim_patterns(spark, data_dir), tree)
    return with_paths(drift).select("path", "n_train", "n_new", "distance")
