"""Grow multiway gain-ratio trees.

Growth has three phases, following Panda et al., *PLANET* (VLDB 2009):

1. Duplicate rows are aggregated into weighted patterns in one scan of the input.
2. *Large* nodes are split breadth-first by distributed aggregation. There are few of them per
   level, so map-side aggregation leaves very little data to shuffle, regardless of skew.
3. The patterns of all *small* nodes are shuffled once, and tasks build their subtrees locally.

A node is small if its patterns have at most ``spark.gaintree.taskCells`` cells and are at most a
quarter of all patterns. Nodes are never collected to the driver; the tree is always a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    expr,
    lit,
    pmod,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gaintree.cluster import MAX_TASK_SHARE, task_cells
from gaintree.functions import nodes as node_keys
from gaintree.operators.joins import join_null_safe
from gaintree.operators.levels import (
    NODE_SCHEMA,
    UNLIMITED,
    Limits,
    assign_root_node,
    decide_nodes,
    limit_lineage,
    split_value,
)
from gaintree.operators.node_cuts import NodeThresholdSearch, number_columns
from gaintree.operators.scores import pattern_counts, score_counts
from gaintree.operators.staging import StagedFrame, checkpoint, materialize, union_all
from gaintree.operators.subtrees import finish_subtrees

# Keep the average batch well below the size limit so that big subtrees rarely share a batch.
_BATCH_FILL = 1 / 8
_MIN_BATCH_ROWS = 1000

_DETAIL_SCHEMA = """
    classes array<struct<class_label: string, n_class: bigint>>,
    candidates array<struct<attr: int, n_values: bigint, gain: double, gain_ratio: double>>"""
_DETAILS = {
    "classes": "first(classes, true)",
    "candidates": "collect_list(if(n_values > 1, struct(attr, n_values, gain, gain_ratio), NULL))",
}


def stage_patterns(patterns: DataFrame, by: Sequence[str] = ()) -> StagedFrame:
    """Materialize patterns for :func:`grow_tree` so that the caller can reuse them afterwards.

    Patterns start at the root, unless a ``node`` column assigns them to deeper open nodes.
    """
    assigned = patterns if "node" in patterns.columns else assign_root_node(patterns)
    numeric_columns = number_columns(patterns, by).values()
    return materialize(
        assigned.select(
            *by, "node", "attr_values", *numeric_columns, "class_label", "n_rows"
        ),
        width=expr("coalesce(max(size(attr_values)), 0)"),
        below_root=bool_or(col("node") != node_keys.ROOT),
    )


def grow_tree(
    patterns: DataFrame | StagedFrame,
    by: Sequence[str] = (),
    limits: Limits = UNLIMITED,
    detail: bool = False,
) -> DataFrame:
    """Grow a tree on ``(*by, attr_values, class_label, n_rows)`` and return its node table.

    Each ``by`` group gets its own tree and may have a different number of attributes. ``detail``
    adds each node's class counts (``classes``) and candidate split scores (``candidates``).
    Mixed patterns (:mod:`gaintree.operators.node_cuts`) add the column ``threshold`` instead.
    """
    staged = (
        patterns if isinstance(patterns, StagedFrame) else stage_patterns(patterns, by)
    )
    builder = _TreeBuilder(staged, by, limits, detail)
    rows, has_large_nodes = builder.mark_large_nodes()

    levels: list[DataFrame] = []
    while has_large_nodes:
        level = checkpoint(
            builder.decide(rows.where("is_large")),
            any_large=expr("bool_or(array_size(large_branches) > 0)"),
        )
        levels.append(level.df.drop("large_branches"))
        has_large_nodes = level.facts["any_large"]
        rows = builder.route(rows, level)
        if has_large_nodes:
            rows = limit_lineage(rows, level, len(levels))
    return union_all([*levels, builder.finish(rows)])


class _TreeBuilder:
    """Hold the state and implement the steps of a single :func:`grow_tree` call."""

    def __init__(
        self, patterns: StagedFrame, by: Sequence[str], limits: Limits, detail: bool
    ) -> None:
        self.patterns = patterns
        self.by = list(by)
        self.limits = limits
        self.detail = detail
        self.node = [*by, "node"]

        max_task_rows = task_cells(patterns.df.sparkSession) // (
            patterns.facts["width"] + 1
        )
        self.task_size = max(
            1, min(max_task_rows, int(patterns.n_rows * MAX_TASK_SHARE))
        )
        self.batch_size = max(int(max_task_rows * _BATCH_FILL), _MIN_BATCH_ROWS)

        self.numbers = number_columns(patterns.df, by)
        if self.numbers and detail:
            raise ValueError("detail is available for categorical patterns only")
        self.cuts = (
            NodeThresholdSearch(patterns.df, self.numbers, self.task_size)
            if self.numbers
            else None
        )
        self.cut_columns = ["threshold"] if self.cuts else []

    def mark_large_nodes(self) -> tuple[DataFrame, bool]:
        """Flag the patterns that start in a large node, and also return whether there are any."""
        rows = self.patterns.df
        if not self.by and not self.patterns.facts["below_root"]:
            return (
                rows.withColumn("is_large", lit(True)),
                self.patterns.n_rows > self.task_size,
            )
        size_flags = rows.groupBy(*self.node).agg(
            expr(f"count(*) > {self.task_size} AS is_large")
        )
        large_nodes = checkpoint(size_flags.where("is_large"))
        if large_nodes.n_rows == 0:
            return rows, False
        return join_null_safe(rows, large_nodes.lookup(), self.node, "left"), True

    def decide(self, rows: DataFrame) -> DataFrame:
        """Select splits for the nodes in ``rows``; ``large_branches`` lists their large children."""
        large_branch = f"if(n_patterns > {self.task_size}, attr_value, NULL)"
        class_count = "if(n_class > 0, struct(class_label, n_class), NULL)"
        scores = score_counts(
            pattern_counts(rows, self.node),
            self.node,
            per_margin=[expr("sum(n_patterns) AS n_patterns")],
            per_attribute=[
                expr(f"collect_list({large_branch}) AS large_branches"),
                expr(f"collect_list({class_count}) AS classes"),
            ],
        )
        if self.cuts:
            scores = scores.unionByName(
                self.cuts.best(rows, self.node), allowMissingColumns=True
            )
        passthrough_columns = ["large_branches", *self.cut_columns]
        detail_aggs = {name: expr(sql) for name, sql in _DETAILS.items() if self.detail}
        return decide_nodes(
            scores, self.by, self.limits, passthrough_columns, **detail_aggs
        )

    def route(self, rows: DataFrame, level: StagedFrame) -> DataFrame:
        """Route rows to child nodes, dropping rows in leaves and leaving small nodes' rows in place."""
        decision_columns = ["split_attr", *self.cut_columns, "stop", "large_branches"]
        decisions = level.lookup(level.df.select(*self.node, *decision_columns))
        branch = self.cuts.branch() if self.cuts else split_value()
        updates = {
            "node": coalesce(
                node_keys.child(col("node"), col("split_attr"), branch), "node"
            ),
            "is_large": array_contains("large_branches", branch),
        }
        joined = join_null_safe(rows, decisions, self.node, "left")
        return joined.where("stop IS NULL").withColumns(updates).drop(*decision_columns)

    def finish(self, rows: DataFrame) -> DataFrame:
        """Hash-partition the small nodes into batches and build each batch's subtrees in one task."""
        ddl_parts = [NODE_SCHEMA, *(f"{name} double" for name in self.cut_columns)]
        fields = StructType.fromDDL(
            ",".join([*ddl_parts, _DETAIL_SCHEMA] if self.detail else ddl_parts)
        )
        schema = StructType([*(rows.schema[name] for name in self.by), *fields])
        task_kwargs = {
            "by": self.by,
            "numbers": self.numbers,
            "max_depth": self.limits.max_depth,
            "min_rows": self.limits.min_rows,
            "schema": to_arrow_schema(schema),
        }
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_batches = max(n_cores, self.patterns.n_rows // self.batch_size)
        return (
            rows.drop("is_large")
            .withColumn("_batch", pmod(F.hash(*self.node), lit(n_batches)))
            .repartitionById(n_batches, "_batch")
            .groupBy("_batch")
            .applyInArrow(lambda batch: finish_subtrees(batch, **task_kwargs), schema)
        )
