"""Evaluate a tree on held-out data.

Test rows are passed as weighted patterns and traverse the tree once. All metrics are then computed
from per-node counts, so their cost depends on the size of the tree and not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    inline,
    lit,
    posexplode,
    struct,
    zeroifnull,
)

from gaintree.functions import nodes as node_keys
from gaintree.functions.information import snap_to_zero
from gaintree.operators.descent import traverse_tree
from gaintree.operators.joins import join_null_safe
from gaintree.operators.levels import split_value
from gaintree.operators.staging import StagedFrame, checkpoint
from gaintree.operators.windows import add_exclusive_prefix_sum

_SCORE_BUCKETS = 4096


def confusion_matrix(
    test_df: DataFrame, tree: StagedFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion matrix as ``(*by, actual, predicted, n_rows)``."""
    return (
        traverse_tree(test_df, tree, by)
        .groupBy(*by, col("class_label").alias("actual"), "predicted")
        .agg(expr("sum(n_rows) AS n_rows"))
    )


def summarize_trees(
    test_df: DataFrame, trees: StagedFrame, by: Sequence[str]
) -> DataFrame:
    """Compute one summary row for each tree that has test rows.

    Returns ``(*by, n_train, root_attr, n_leaves, n_test, n_correct, n_majority)``, where
    ``n_majority`` counts the test rows that match the root's label (the majority-class baseline).
    """
    tree_stats = trees.df.groupBy(*by).agg(
        expr("max(n_rows) AS n_train"),
        expr("max(if(depth = 0, split_attr, NULL)) AS root_attr"),
        expr("max(if(depth = 0, label, NULL)) AS root_label"),
        expr("count_if(split_attr IS NULL) AS n_leaves"),
    )
    return (
        join_null_safe(
            confusion_matrix(test_df, trees, by), trees.lookup(tree_stats), by
        )
        .groupBy(*by, "n_train", "root_attr", "n_leaves")
        .agg(
            expr("sum(n_rows) AS n_test"),
            expr("sum(if(actual = predicted, n_rows, 0)) AS n_correct"),
            expr("sum(if(actual = root_label, n_rows, 0)) AS n_majority"),
        )
    )


def leaf_quality(test_df: DataFrame, tree: StagedFrame) -> DataFrame:
    """Return each leaf with its total (``n_test``) and correct (``n_correct``) test row counts."""
    test_counts = (
        traverse_tree(test_df, tree)
        .groupBy("node")
        .agg(
            expr("sum(n_rows) AS n_test"),
            expr("sum(if(class_label = predicted, n_rows, 0)) AS n_correct"),
        )
    )
    leaves = tree.df.where("split_attr IS NULL")
    return leaves.join(tree.lookup(test_counts), "node", "left").fillna(
        0, ["n_test", "n_correct"]
    )


def node_quality(test_df: DataFrame, tree: StagedFrame) -> DataFrame:
    """Return every node with its test row counts.

    ``n_test`` counts the rows that reach the node and ``n_correct`` those that match its label.
    ``n_ended`` and ``n_ended_correct`` are the same counts for rows whose traversal ends there.
    """
    visit_counts = (
        traverse_tree(test_df, tree)
        .withColumn("visited", explode(node_keys.path_keys(col("node"))))
        .groupBy("visited", "class_label")
        .agg(
            expr("sum(n_rows) AS n_passed"),
            expr("sum(if(visited = node, n_rows, 0)) AS n_stayed"),
        )
        .withColumnRenamed("visited", "node")
    )
    return (
        tree.df.join(visit_counts, "node", "left")
        .groupBy(*tree.df.columns)
        .agg(
            expr("coalesce(sum(n_passed), 0) AS n_test"),
            expr("sum(if(class_label = label, n_passed, 0)) AS n_correct"),
            expr("coalesce(sum(n_stayed), 0) AS n_ended"),
            expr("sum(if(class_label = label, n_stayed, 0)) AS n_ended_correct"),
        )
    )


def tune_limits(
    test_df: DataFrame,
    tree: StagedFrame,
    max_depths: Sequence[int],
    min_rows: Sequence[int],
) -> DataFrame:
    """Grid-search the limits, returning ``(max_depth, min_rows, n_leaves, n_correct, is_best)``.

    No retraining is needed because a limited tree keeps a subset of the full tree's splits, and each
    split changes the number of leaves and of correct predictions by a fixed delta. The best pair of
    limits has the most correct predictions, then the fewest leaves, then the tightest limits.
    """
    # A split replaces one leaf with its children; the root counts as the child of a null split.
    node_deltas = (
        node_quality(test_df, tree)
        .withColumn("parent", node_keys.parent(col("node")))
        .selectExpr("""
            stack(2, parent, true, NULL, NULL, 1, n_correct,
                     node, split_attr IS NOT NULL, depth, n_rows, -1, n_ended_correct - n_correct)
            AS (split, applies, depth, n_rows, leaves, correct)""")
        .where("applies")
    )
    split_deltas = node_deltas.groupBy("split").agg(
        expr("max(depth) AS depth"),
        expr("max(n_rows) AS n_rows"),
        expr("sum(leaves) AS leaves"),
        expr("sum(correct) AS correct"),
    )
    param_grid = [
        struct(lit(depth).alias("max_depth"), lit(size).alias("min_rows"))
        for depth, size in product(max_depths, min_rows)
    ]
    results = checkpoint(
        split_deltas.select("*", inline(array(*param_grid)))
        .where("split IS NULL OR (depth < max_depth AND n_rows >= min_rows)")
        .groupBy("max_depth", "min_rows")
        .agg(expr("sum(leaves) AS n_leaves"), expr("sum(correct) AS n_correct"))
    ).df
    rank_key = expr("struct(n_correct, -n_leaves, -max_depth, min_rows)")
    return results.withColumn(
        "is_best", rank_key == results.agg(F.max(rank_key)).scalar()
    )


def class_auc(test_df: DataFrame, tree: StagedFrame) -> DataFrame:
    """Return the ROC AUC of each test class as ``(class_label, n_positive, n_negative, auc)``.

    A row's score for a class is that class's fraction of the training rows in the node where its
    traversal ends, so the tree must be grown with ``detail``. Ties count as 0.5. Rows with a score
    of 0 are never materialized; their counts are derived by subtraction from the totals.
    """
    test_counts = checkpoint(
        traverse_tree(test_df, tree)
        .groupBy("node", "class_label")
        .agg(expr("sum(n_rows) AS n")),
        n_test=zeroifnull(F.sum("n")),
    )
    node_sizes = test_counts.df.groupBy("node").agg(expr("sum(n) AS n_node"))
    counts_by_score = checkpoint(
        tree.df.join(test_counts.lookup(node_sizes), "node")
        .select("node", "n_rows", "n_node", inline("classes"))
        .join(test_counts.lookup(), ["node", "class_label"], "left")
        .groupBy("class_label", expr("n_class / n_rows").alias("score"))
        .agg(
            expr("double(coalesce(sum(n), 0)) AS positives"),
            expr("double(sum(n_node - coalesce(n, 0))) AS negatives"),
        )
        .withColumn("bucket", floor(col("score") * _SCORE_BUCKETS))
    ).df
    nonzero_score_stats = (
        add_exclusive_prefix_sum(
            counts_by_score,
            col("negatives"),
            "lower",
            ["class_label"],
            "bucket",
            "score",
        )
        .groupBy("class_label")
        .agg(
            expr("sum(positives) AS positives"),
            expr("sum(negatives) AS negatives"),
            expr("sum(positives * (lower + negatives / 2)) AS wins"),
        )
    )
    zero_score_term = (
        "(n_negative - negatives) * (positives + (n_positive - positives) / 2)"
    )
    return (
        test_counts.df.groupBy("class_label")
        .agg(expr("sum(n) AS n_positive"))
        .withColumn("n_negative", test_counts.facts["n_test"] - col("n_positive"))
        .join(nonzero_score_stats, "class_label", "left")
        .fillna(0)
        .selectExpr(
            "class_label",
            "n_positive",
            "n_negative",
            f"try_divide(wins + {zero_score_term}, double(n_positive) * n_negative) AS auc",
        )
    )


def unseen_branches(
    new_df: DataFrame, tree: StagedFrame, train_df: DataFrame
) -> DataFrame:
    """Find the splits that have no matching branch for patterns in ``new_df``.

    Returns ``(node, attr, attr_value, n_rows, seen_in_training)``. ``seen_in_training`` is true if
    any pattern in ``train_df``, in any node, has that attribute value.
    """
    unmatched = (
        traverse_tree(new_df, tree)
        .where("split_attr IS NOT NULL")
        .groupBy(
            "node", col("split_attr").alias("attr"), split_value().alias("attr_value")
        )
        .agg(expr("sum(n_rows) AS n_rows"))
    )
    seen = train_df.select(
        posexplode("attr_values").alias("attr", "attr_value")
    ).distinct()
    seen = seen.withColumn("seen_in_training", lit(True))
    return unmatched.join(seen, ["attr", "attr_value"], "left").fillna(
        False, "seen_in_training"
    )


def node_drift(new_df: DataFrame, tree: StagedFrame) -> DataFrame:
    """Measure the drift of ``new_df`` at each split, returning ``(node, n_train, n_new, distance)``.

    ``distance`` is the total variation distance between the branch distributions of training and new
    rows, which is 1 minus their overlap. Only internal nodes reached by a new row are included.
    """
    visit_counts = (
        traverse_tree(new_df, tree)
        .select(explode(node_keys.path_keys(col("node"))).alias("node"), "n_rows")
        .groupBy("node")
        .agg(expr("sum(n_rows) AS n_new"))
    )
    train_counts = tree.df.selectExpr("node", "split_attr", "n_rows AS n_train")
    visited_nodes = checkpoint(visit_counts.join(tree.lookup(train_counts), "node"))
    branch_counts = visited_nodes.df.select(
        node_keys.parent(col("node")).alias("node"),
        expr("n_train AS branch_train"),
        expr("n_new AS branch_new"),
    )
    overlap = expr(
        "coalesce(sum(least(branch_train / n_train, branch_new / n_new)), 0)"
    )
    return (
        visited_nodes.df.where("split_attr IS NOT NULL")
        .join(visited_nodes.lookup(branch_counts), "node", "left")
        .groupBy("node", "n_train", "n_new")
        .agg(snap_to_zero(1 - overlap).alias("distance"))
    )
