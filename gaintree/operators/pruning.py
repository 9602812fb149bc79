"""Prune trees bottom-up, replacing a subtree with a leaf whenever the leaf costs no more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from gaintree.functions import nodes as node_keys
from gaintree.functions.information import DEFAULT_Z, wilson_upper_bound
from gaintree.operators.evaluation import node_quality
from gaintree.operators.levels import collapse_splits
from gaintree.operators.staging import StagedFrame, checkpoint

_COST_TOLERANCE = 1e-6


def prune_pessimistic(tree: StagedFrame, z: float = DEFAULT_Z) -> DataFrame:
    """Apply pessimistic error pruning, which needs no test data.

    A leaf's cost is its row count times an upper bound on its error rate. Returns the remaining
    nodes with the ``cost`` of their subtrees. New leaves have the ``stop`` reason ``pruned``.
    """
    n_rows = col("n_rows")
    leaf_cost = n_rows * wilson_upper_bound(n_rows, n_rows - col("n_label"), z)
    node_costs = tree.df.withColumns({"leaf_cost": leaf_cost, "split_cost": lit(0.0)})
    return _prune_by_cost(node_costs, tree.facts["max_depth"])


def prune_reduced_error(tree: StagedFrame, test_patterns: DataFrame) -> DataFrame:
    """Apply reduced-error pruning, using the number of misclassified test rows as the cost.

    Returns the same columns as :func:`prune_pessimistic`, plus the test counts of each node.
    """
    node_costs = node_quality(test_patterns, tree).selectExpr(
        "*",
        "n_test - n_correct AS leaf_cost",
        "n_ended - n_ended_correct AS split_cost",
    )
    return _prune_by_cost(checkpoint(node_costs).df, tree.facts["max_depth"])


def _prune_by_cost(nodes: DataFrame, max_depth: int) -> DataFrame:
    """Collapse nodes whose ``leaf_cost`` is at most ``split_cost`` plus their children's costs."""
    candidates = checkpoint(
        _subtree_costs(nodes, max_depth)
        .where(col("leaf_cost") - col("subtree_cost") > _COST_TOLERANCE)
        .select("node", "subtree_cost")
    )
    candidate_flags = candidates.df.selectExpr("node AS step", "true AS is_kept")
    retained_splits = checkpoint(
        candidates.df.withColumn("step", explode(node_keys.path_keys(col("node"))))
        .join(candidates.lookup(candidate_flags), "step", "left")
        .groupBy("node", "subtree_cost")
        .agg(expr("count(is_kept) = count(*) AS is_attached"))
        .where("is_attached")
        .drop("is_attached")
    )

    # The root has no parent and is always retained.
    parents = retained_splits.df.selectExpr("node AS parent", "true AS has_parent")
    retained_nodes = (
        nodes.withColumn("parent", node_keys.parent(col("node")))
        .join(retained_splits.lookup(parents), "parent", "left")
        .where("has_parent OR depth = 0")
        .join(retained_splits.lookup(), "node", "left")
    )
    pruned = collapse_splits(retained_nodes, col("subtree_cost").isNotNull(), "pruned")
    cost = coalesce("subtree_cost", "leaf_cost").alias("cost")
    return pruned.select(*nodes.drop("leaf_cost", "split_cost").columns, cost)


def _subtree_costs(nodes: DataFrame, max_depth: int) -> DataFrame:
    """Compute each internal node's subtree cost after pruning its descendants.

    Costs propagate up one level per aggregation. Once a node's sum is final, the minimum of its
    leaf cost and subtree cost is added to its parent.
    """
    current = expr("struct(node, depth, leaf_cost, subtree_cost)")
    to_parent = struct(
        node_keys.parent(col("node")).alias("node"),
        expr("depth - 1 AS depth"),
        expr("NULL AS leaf_cost"),
        expr("least(leaf_cost, subtree_cost) AS subtree_cost"),
    )
    agg_exprs = [
        expr("max(leaf_cost) AS leaf_cost"),
        expr("sum(subtree_cost) AS subtree_cost"),
    ]

    is_leaf = col("split_attr").isNull()
    costs = (
        nodes.where(~is_leaf | (col("depth") > 0))
        .withColumn("subtree_cost", when(~is_leaf, col("split_cost")))
        .select(inline(array(when(is_leaf, to_parent).otherwise(current))))
        .groupBy("node", "depth")
        .agg(*agg_exprs)
    )
    for depth in range(max_depth - 1, 0, -1):
        updates = when(col("depth") == depth, array(current, to_parent)).otherwise(
            array(current)
        )
        costs = costs.select(inline(updates)).groupBy("node", "depth").agg(*agg_exprs)
    return costs
