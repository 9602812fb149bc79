"""Grow one tree level: select splits for all open nodes at once and route rows to their children.

A *node table* has one row per node:

=============  ==================================================================================
``node``       key, see :mod:`gaintree.functions.nodes`
``depth``      number of conditions
``split_attr`` position of the attribute that the node splits on; null on leaves
``gain``       information gain of the split; null on leaves
``gain_ratio`` gain ratio of the split; null on leaves
``label``      majority class; ties are broken by the smallest label
``n_rows``     number of training rows in the node
``n_label``    number of those rows in the majority class
``stop``       a leaf's stop reason, the first that applies of ``pure``, ``max_depth``, ``min_rows``,
               ``exhausted`` (every attribute is used) and ``no_split`` (the rest are constant)
=============  ==================================================================================

With leading ``by`` columns, the table holds one tree per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, max_by, struct, when

from gaintree.functions import nodes
from gaintree.operators.scores import ranking_key
from gaintree.operators.staging import StagedFrame, materialize

NODE_SCHEMA = """
    node string, depth int, split_attr int, gain double, gain_ratio double, label string,
    n_rows bigint, n_label bigint, stop string"""

NO_DEPTH_LIMIT = 2**31 - 1

_MAX_CHAINED_JOINS = 4


@dataclass(frozen=True)
class Limits:
    """Stopping criteria: nodes at ``max_depth`` or with fewer than ``min_rows`` rows are not split."""

    max_depth: int = NO_DEPTH_LIMIT
    min_rows: float = 0


UNLIMITED = Limits()


def decide_nodes(
    scores: DataFrame,
    by: Sequence[str] = (),
    limits: Limits = UNLIMITED,
    carry: Sequence[str] = (),
    **node_aggs: Column,
) -> DataFrame:
    """Build node table rows from the attribute scores of open nodes.

    An impure node within the limits splits on its non-constant attribute with the highest gain
    ratio, even at zero gain; ties are broken by the highest position. An attribute already on the
    path is constant, so it is never chosen again. ``carry`` lists extra score columns to pass through
    from the selected attribute, and ``node_aggs`` adds aggregates over all of a node's attributes.
    """
    node_stats = scores.groupBy(*by, "node").agg(
        nodes.depth(col("node")).alias("depth"),
        max_by(struct("attr", "gain", "gain_ratio", *carry), ranking_key()).alias(
            "best"
        ),
        expr("max(struct(n_rows, n_classes, n_label, label)) AS summary"),
        expr("count(attr) AS width"),
        *(aggregate.alias(name) for name, aggregate in node_aggs.items()),
    )
    stop_reason = expr(f"""
        CASE WHEN summary.n_classes = 1 THEN 'pure'
             WHEN depth >= {limits.max_depth} THEN 'max_depth'
             WHEN summary.n_rows < {limits.min_rows} THEN 'min_rows'
             WHEN best.gain_ratio IS NULL THEN if(depth >= width, 'exhausted', 'no_split')
        END""")
    return node_stats.withColumn("stop", stop_reason).selectExpr(
        *(f"`{name}`" for name in by),
        "node",
        "depth",
        "if(stop IS NULL, best.attr, NULL) AS split_attr",
        "if(stop IS NULL, best.gain, NULL) AS gain",
        "if(stop IS NULL, best.gain_ratio, NULL) AS gain_ratio",
        "summary.label",
        "summary.n_rows",
        "summary.n_label",
        "stop",
        *(f"if(stop IS NULL, best.{name}, NULL) AS {name}" for name in carry),
        *node_aggs,
    )


def any_split() -> Column:
    """Return an aggregate expression that is true if any node in the level splits."""
    return expr("coalesce(bool_or(stop IS NULL), false)")


def route_to_children(rows: DataFrame, level: StagedFrame) -> DataFrame:
    """Route patterns from the nodes of ``level`` to their children, dropping those in leaves."""
    splits = level.df.where("stop IS NULL").select("node", "split_attr")
    routed = rows.join(level.lookup(splits), "node").withColumn("node", next_node())
    return routed.drop("split_attr")


def collapse_splits(node_table: DataFrame, keep: Column, reason: str) -> DataFrame:
    """Convert internal nodes where ``keep`` is false into leaves with ``stop`` set to ``reason``."""
    split_columns = {
        name: when(keep, col(name)) for name in ("split_attr", "gain", "gain_ratio")
    }
    return node_table.withColumns(
        {**split_columns, "stop": coalesce("stop", when(~keep, reason))}
    )


def limit_lineage(rows: DataFrame, level: StagedFrame, depth: int) -> DataFrame:
    """Materialize routed rows when recomputing their joins would cost more than rewriting them.

    Broadcast joins are cheap to recompute on every scan, so the rows are materialized only every few
    levels, or after a level that was too large to broadcast.
    """
    if level.is_small and depth % _MAX_CHAINED_JOINS:
        return rows
    return materialize(rows).df


def assign_root_node(rows: DataFrame) -> DataFrame:
    """Assign all rows to the root ``node``."""
    return rows.withColumn("node", lit(nodes.ROOT))


def clear_attributes(rows: DataFrame) -> DataFrame:
    """Empty ``attr_values`` so that scoring only counts classes, for a level known to be all leaves."""
    return rows.withColumn("attr_values", array().cast("array<string>"))


def split_value() -> Column:
    """Return a row's value for the attribute that its node splits on."""
    return expr("get(attr_values, split_attr)")


def next_node() -> Column:
    """Return the key of the child a row is routed to, or null if its node has no ``split_attr``."""
    return nodes.child(col("node"), col("split_attr"), split_value())
