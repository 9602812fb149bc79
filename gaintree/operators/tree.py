"""Queries over a node table: paths, decision rules and attribute importance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, zeroifnull

from gaintree.functions import nodes as node_keys
from gaintree.functions.information import snap_to_zero
from gaintree.operators.reshape import position_table
from gaintree.operators.scores import rank_candidates
from gaintree.operators.staging import checkpoint


def with_paths(nodes: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Add the formatted ``path`` of each node."""
    return nodes.withColumn("path", node_keys.format_path(col("node"), names))


def leaves(nodes: DataFrame) -> DataFrame:
    """Return the leaf nodes of a node table."""
    return nodes.where("split_attr IS NULL")


def tree_rules(
    nodes: DataFrame,
    names: Sequence[str] | None = None,
    strict: bool = False,
    n_attributes: int | None = None,
) -> DataFrame:
    """Return each leaf with its ``rule`` formatted as ``position=value:position=value:class``.

    ``names`` replaces positions with column names. ``strict`` keeps only the rules of pure leaves
    that leave at least one of the ``n_attributes`` attributes (default ``len(names)``) unused.
    """
    rules = leaves(nodes)
    if strict:
        if n_attributes is None and names is None:
            raise ValueError("strict rules need names or n_attributes")
        attr_count = len(names) if n_attributes is None else n_attributes
        rules = rules.where((col("stop") == "pure") & (col("depth") < attr_count))
    path = node_keys.format_path(col("node"), names)
    return rules.withColumn("rule", node_keys.rule_text(path, col("label")))


def compare_leaves(old_nodes: DataFrame, new_nodes: DataFrame) -> DataFrame:
    """Compare the leaves of two trees with a full outer join on the node key.

    Returns ``(node, old_label, old_rows, new_label, new_rows, change)``, where ``change`` is
    ``added``, ``removed``, ``relabelled`` or ``same``.
    """
    old_leaves = leaves(old_nodes).selectExpr(
        "node", "label AS old_label", "n_rows AS old_rows"
    )
    new_leaves = leaves(new_nodes).selectExpr(
        "node", "label AS new_label", "n_rows AS new_rows"
    )
    change = """CASE WHEN old_label IS NULL THEN 'added'
                     WHEN new_label IS NULL THEN 'removed'
                     WHEN old_label = new_label THEN 'same'
                     ELSE 'relabelled' END"""
    return old_leaves.join(new_leaves, "node", "full").withColumn(
        "change", expr(change)
    )


def split_candidates(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank the candidate attributes at each split of a tree grown with ``detail``.

    Returns ``(*by, node, attr, n_values, gain, gain_ratio, attr_rank)``. The selected attribute
    has rank 1.
    """
    return rank_candidates(nodes.where("split_attr IS NOT NULL"), [*by, "node"])


def attribute_importance(nodes: DataFrame, n_attributes: int) -> DataFrame:
    """Compute each attribute's importance in a tree: ``(attr, n_splits, min_depth, importance)``.

    ``importance`` sums the gain of the attribute's splits, each weighted by its fraction of rows.
    """
    split_stats = checkpoint(
        nodes.where("split_attr IS NOT NULL")
        .groupBy(col("split_attr").alias("attr"))
        .agg(
            expr("count(*) AS n_splits"),
            expr("min(depth) AS min_depth"),
            expr("sum(gain * n_rows) AS bits"),
            expr("max(n_rows) AS largest"),
        ),
        n_root=expr("coalesce(max(largest), 1)"),
    )
    importance = snap_to_zero(zeroifnull("bits") / split_stats.facts["n_root"]).alias(
        "importance"
    )
    attrs = position_table(nodes.sparkSession, range(n_attributes))
    return attrs.join(split_stats.lookup(), "attr", "left").select(
        "attr", zeroifnull("n_splits").alias("n_splits"), "min_depth", importance
    )
