"""Traversal and inference for fitted trees.

Traversal continues while the current node has a branch for the row's value. A row with an unseen
value stops at an internal node and is not dropped. Each step is one equi-join on node and value. For
a small tree, all steps probe the same broadcast table within one stage, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from gaintree.functions import nodes as node_keys
from gaintree.functions.values import column
from gaintree.operators.joins import apply_per_distinct_key, join_null_safe
from gaintree.operators.staging import StagedFrame, checkpoint, measure

_STEP_STRUCT_SQL = (
    "struct(node, split_attr, label AS predicted, n_label / n_rows AS confidence)"
)


def checkpoint_tree(nodes: DataFrame, **metrics: Column) -> StagedFrame:
    """Checkpoint a newly fitted node table for :func:`traverse_tree`."""
    return checkpoint(nodes, max_depth=expr("coalesce(max(depth), 0)"), **metrics)


def prepare_stored_tree(nodes: DataFrame) -> StagedFrame:
    """Prepare a node table read from storage for :func:`traverse_tree`."""
    return measure(nodes, max_depth=expr("coalesce(max(depth), 0)"))


def traverse_tree(
    df: DataFrame, tree: StagedFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Find the deepest node matching each row's ``attr_values`` in the tree for its ``by`` group.

    Adds that ``node``, its ``split_attr`` (null at a leaf), its label as ``predicted`` and that
    label's training proportion as ``confidence``. Rows whose group has no tree are dropped.
    """
    return _walk(df, tree, _traversal_levels(tree), by).select(*df.columns, "_at.*")


def classify(df: DataFrame, values: Column, tree: StagedFrame) -> DataFrame:
    """Add ``predicted``, ``confidence``, ``path`` and ``at_leaf`` for the categorical ``values``.

    Prefer classifying streams per micro-batch, so that hot keys can bypass a large tree's shuffles.
    """
    rows = df.withColumn("_values", values)
    levels = _traversal_levels(tree)

    def traverse(input_df: DataFrame) -> DataFrame:
        return _walk(input_df, tree, levels, values="_values")

    if df.isStreaming or all(level.is_small for level in levels):
        scored = traverse(rows)
    else:
        # Deduplicate first so a large tree's per-level joins only shuffle distinct value combinations.
        scored = apply_per_distinct_key(rows, "_values", traverse)
    output_cols = {
        "predicted": col("_at.predicted"),
        "confidence": col("_at.confidence"),
        "path": node_keys.format_path(col("_at.node")),
        "at_leaf": expr("_at.split_attr IS NULL"),
    }
    return scored.withColumns(output_cols).drop("_values", "_at")


def _traversal_levels(tree: StagedFrame) -> list[StagedFrame]:
    """Return the nodes to join against at each traversal step.

    A large tree is joined level by level. Its upper levels have the skewed join keys but are still
    small enough to broadcast; rows that have finished traversal remain distributed by node.
    """
    depths = range(1, tree.facts["max_depth"] + 1)
    if tree.is_small:
        return [StagedFrame(tree.df.where("depth > 0"), tree.facts)] * len(depths)
    return tree.parts("depth", depths)


def _walk(
    df: DataFrame,
    tree: StagedFrame,
    levels: Sequence[StagedFrame],
    by: Sequence[str] = (),
    values: str = "attr_values",
) -> DataFrame:
    """Add the struct ``_at``, which describes the deepest node that each row reaches."""
    roots = tree.df.where("depth = 0").select(*by, expr(f"{_STEP_STRUCT_SQL} AS _at"))
    if by:
        staged = tree if tree.is_small else measure(roots)
        result = join_null_safe(df, staged.lookup(roots), by)
    else:
        result = df.where(lit(tree.n_rows > 0)).withColumn("_at", roots.scalar())

    branch_cols = [
        *(col(name).alias(f"_tree_{name}") for name in by),
        node_keys.ancestor(col("node"), col("depth") - 1).alias("_parent"),
        node_keys.last_branch_value(col("node")).alias("_value"),
        expr(f"{_STEP_STRUCT_SQL} AS _child"),
    ]
    group_conditions = (f"`{name}` <=> `_tree_{name}`" for name in by)
    branch_conditions = [
        "_at.node = _parent",
        f"get({values}, _at.split_attr) = _value",
    ]
    join_condition = expr(" AND ".join([*group_conditions, *branch_conditions]))
    output_cols = [*map(column, df.columns), expr("coalesce(_child, _at) AS _at")]
    for level in levels:
        branches = level.lookup(level.df.select(branch_cols))
        result = result.join(branches, join_condition, "left").select(output_cols)
    return result
