"""Plans for training decision trees on claim outcomes and extracting rules and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaintree import model
from gaintree.jobs.publish import publish_rules, publish_table
from gaintree.jobs.resumable import train_by_level
from gaintree.operators import pruning, tree
from gaintree.operators.descent import checkpoint_tree
from gaintree.operators.growth import grow_tree
from gaintree.operators.levels import Limits
from gaintree.operators.node_cuts import to_mixed_patterns
from gaintree.operators.staging import measure
from gaintree.operators.unknowns import grow_with_missing_weights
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
from gaintree.sources import text
from gaintree.sources.tables import read_table

_NODE_STATS_COLUMNS = ("label", "n_rows", "n_label")


def fit_tree(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Train the full tree on the categorical attributes and write its node table to ``out``."""
    nodes = tree.with_paths(grow_tree(claim_patterns(spark, data_dir)))
    saved_nodes = publish_table(nodes, resolve_output_folder(spark, out))
    return saved_nodes.select(
        "path", "depth", "split_attr", "gain_ratio", *_NODE_STATS_COLUMNS, "stop"
    )


def fit_tree_limited(
    spark: SparkSession, data_dir: str, limits: Limits = READABLE_TREE_LIMITS
) -> DataFrame:
    """Train a tree with depth and node size limits to keep it interpretable."""
    nodes = grow_tree(claim_patterns(spark, data_dir), limits=limits)
    return tree.with_paths(nodes).select(
        "path", "depth", "split_attr", *_NODE_STATS_COLUMNS, "stop"
    )


def fit_tree_binned(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train on all attributes, pre-binning numeric ones; write ``out/model`` and ``out/rules``."""
    out = resolve_output_folder(spark, out)
    fitted_model = model.TreeModel.fit(
        labelled_claims(spark, data_dir), FEATURES, LABEL, NUMERIC
    )
    saved_model = fitted_model.save(f"{out}/model")
    text.write_rules(saved_model.rules(), f"{out}/rules")
    return tree.with_paths(saved_model.nodes).select(
        "path", "depth", "split_attr", *_NODE_STATS_COLUMNS, "stop"
    )


def fit_trees_per_office(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train one tree per office in a single job and write a combined node table to ``out``."""
    nodes = model.fit_tree(
        labelled_claims(spark, data_dir), CATEGORICAL, LABEL, by=["office_id"]
    )
    saved_nodes = publish_table(
        tree.with_paths(nodes), resolve_output_folder(spark, out)
    )
    return saved_nodes.select(
        "office_id", "path", "split_attr", *_NODE_STATS_COLUMNS, "stop"
    )


def fit_tree_joined_offices(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train with office area and kind instead of repairer; write the rules using column names."""
    office_features = ["area", "office_kind"]
    features = [*(name for name in CATEGORICAL if name != "repairer"), *office_features]
    offices = measure(
        read_table(spark, data_dir, "offices").select("office_id", *office_features)
    )
    claims = labelled_claims(spark, data_dir).join(
        offices.lookup(), "office_id", "left"
    )
    rules = tree.tree_rules(model.fit_tree(claims, features, LABEL), features)
    return publish_rules(
        rules.select("rule", "n_rows", "n_label"), resolve_output_folder(spark, out)
    )


def fit_tree_node_thresholds(
    spark: SparkSession,
    data_dir: str,
    limits: Limits = Limits(max_depth=6, min_rows=50),
) -> DataFrame:
    """Train a tree that selects numeric split thresholds independently at each node."""
    claims = labelled_claims(spark, data_dir)
    nodes = grow_tree(
        to_mixed_patterns(claims, FEATURES, LABEL, NUMERIC), limits=limits
    )
    return tree.with_paths(nodes).select(
        "path", "split_attr", "threshold", *_NODE_STATS_COLUMNS
    )


def fit_tree_missing_weights(
    spark: SparkSession, data_dir: str, limits: Limits = READABLE_TREE_LIMITS
) -> DataFrame:
    """Train a tree that distributes the weight of claims with missing values over all branches."""
    nodes = grow_with_missing_weights(
        labelled_claims(spark, data_dir), CATEGORICAL, LABEL, limits
    )
    return tree.with_paths(nodes).selectExpr(
        "path", "split_attr", "label", "n_rows AS weight"
    )


def resume_tree_training(
    spark: SparkSession, data_dir: str, out: str | None = None, pause_depth: int = 2
) -> DataFrame:
    """Train in two runs: the first stops after ``pause_depth``, the second resumes from ``out``."""
    out = resolve_output_folder(spark, out)
    train_by_level(claim_patterns(spark, data_dir), out, until_depth=pause_depth)
    nodes = train_by_level(claim_patterns(spark, data_dir), out)
    return tree.with_paths(nodes).select(
        "path", "split_attr", *_NODE_STATS_COLUMNS, "run_no"
    )


def node_split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores and ranks of the candidate attributes at each split of the full tree."""
    candidates = tree.split_candidates(
        grow_tree(claim_patterns(spark, data_dir), detail=True)
    )
    return tree.with_paths(candidates).select(
        "path", "attr", "n_values", "gain", "gain_ratio", "attr_rank"
    )


def attribute_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attribute's reduction in class entropy across the full tree."""
    nodes = grow_tree(claim_patterns(spark, data_dir))
    return tree.attribute_importance(nodes, len(CATEGORICAL))


def readable_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size-limited tree's rules, formatted with column names, and their support."""
    nodes = grow_tree(claim_patterns(spark, data_dir), limits=READABLE_TREE_LIMITS)
    return tree.tree_rules(nodes, CATEGORICAL).select(
        "rule", "n_rows", "n_label", "stop"
    )


def write_rules(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all rules of the full tree to ``out`` as text and read them back."""
    out = resolve_output_folder(spark, out)
    text.write_rules(tree.tree_rules(grow_tree(claim_patterns(spark, data_dir))), out)
    return spark.read.text(out).toDF("rule")


def export_pure_rules(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the pure-leaf rules that leave at least one attribute unused to ``out``."""
    nodes = grow_tree(claim_patterns(spark, data_dir))
    named_rules = tree.tree_rules(nodes, CATEGORICAL, strict=True).withColumnRenamed(
        "rule", "named_rule"
    )
    rules = tree.tree_rules(named_rules).select(
        "rule", "named_rule", col("depth").alias("n_conditions"), "n_rows"
    )
    return publish_rules(rules, resolve_output_folder(spark, out))


def prune_pessimistic(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Prune the full tree by pessimistic error estimates and write its rules to ``out``."""
    pruned = pruning.prune_pessimistic(
        checkpoint_tree(grow_tree(claim_patterns(spark, data_dir)))
    )
    rules = tree.tree_rules(pruned).select("rule", "n_rows", "n_label")
    return publish_rules(rules, resolve_output_folder(spark, out))
