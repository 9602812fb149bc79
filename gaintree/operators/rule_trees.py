"""Reconstruct decision trees from rule books without retraining."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_except,
    coalesce,
    collect_list,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from gaintree.cluster import task_cells
from gaintree.functions import nodes as node_keys
from gaintree.functions.values import parse_number
from gaintree.operators.matching import RuleMatcher
from gaintree.operators.reshape import labelled
from gaintree.operators.rulebooks import RuleBooks
from gaintree.operators.staging import StagedFrame, checkpoint

_NODE = ["rule_book", "path"]

# Binning uses one comparison per threshold, so cap the size of the expression.
_MAX_THRESHOLDS = 64
# Array lookups are linear scans, so attributes with more values use a join instead.
_MAX_LISTED_VALUES = 16


def rebuild_trees(books: RuleBooks, df: DataFrame, label: str) -> DataFrame:
    """Build one tree node per rule book and distinct prefix of its rules' conditions.

    Returns ``(rule_book, path, kind, split_attr, label, n_rows, n_label, n_uncovered)``. A node is
    a ``leaf`` if all its rules end there with the same class, a ``split`` if they all continue with
    the same test, and otherwise a ``clash`` (conflict). Of the labelled rows of ``df`` that reach
    the node, ``n_label`` have the leaf's class and ``n_uncovered`` match none of its children.
    """
    nodes = checkpoint(
        _build_nodes(books).withColumn("node_id", monotonically_increasing_id())
    )
    labelled_df = labelled(df, label, *books.inputs())
    coverage = _compute_node_coverage(
        books, nodes.df.select(*_NODE, "parent", "conditions", "label"), labelled_df
    )
    node_counts = checkpoint(
        coverage.selectExpr(
            *_NODE, "parent", "n_matched AS n_rows", "n_correct AS n_label"
        )
    ).df
    child_totals = (
        node_counts.groupBy("rule_book", "parent")
        .sum("n_rows")
        .toDF(*_NODE, "n_in_children")
    )
    result = nodes.df
    for metrics in (
        node_counts.drop("parent"),
        child_totals,
        _count_unmatched_at_conflicts(books, nodes, labelled_df),
    ):
        result = result.join(nodes.lookup(metrics), _NODE, "left")
    return result.fillna(0, ["n_rows", "n_label"]).selectExpr(
        *_NODE,
        "kind",
        "split_attr",
        "label",
        "n_rows",
        "if(kind = 'leaf', n_label, NULL) AS n_label",
        """CASE WHEN kind = 'split' THEN n_rows - ifnull(n_in_children, 0)
                WHEN has_children THEN ifnull(n_stopped, 0) END AS n_uncovered""",
    )


def _compute_node_coverage(
    books: RuleBooks, nodes: DataFrame, labelled_df: DataFrame
) -> DataFrame:
    """Return ``nodes`` with the metrics from :meth:`RuleMatcher.coverage`.

    Nodes with the same categorical conditions are grouped, regardless of rule book, condition order
    and numeric bounds. Rows are matched to groups and pre-aggregated by class and by bin of the
    numeric features each group tests. Only those counts are matched to nodes. If the bins could
    exceed a task's memory budget, every row is matched directly to the nodes instead.
    """
    numeric_cols = books.numbers()
    thresholds = _collect_thresholds(books, nodes)
    bounds = F.filter(
        "conditions", lambda condition: condition["attr"].isin(list(numeric_cols))
    )
    categorical_conditions = sort_array(array_except("conditions", bounds))
    keyed_nodes = nodes.withColumns(
        {"conditions": categorical_conditions, "bounds": bounds}
    )
    groups = keyed_nodes.groupBy("conditions").agg(
        expr("bool_or(label IS NOT NULL) AS has_leaf"),
        *(
            expr(f"bool_or(array_contains(bounds.attr, {a})) AS tests_{a}")
            for a in numeric_cols
        ),
    )
    if not _bins_fit_in_memory(groups, thresholds):
        return books.matcher(nodes).coverage(
            labelled_df.withColumn("n_rows", expr("1L"))
        )

    category_matcher = RuleMatcher(groups, books.categories())
    bins = {
        f"bin_{a}": _round_up_to_threshold(col, thresholds[a])
        for a, col in numeric_cols.items()
    }
    counts = (
        category_matcher.matches(labelled_df.withColumns(bins))
        .groupBy(
            F.col("rule_id").alias("group_id"),
            expr("if(has_leaf, class_label, NULL) AS class_label"),
            *(expr(f"if(tests_{a}, bin_{a}, NULL) AS bin_{a}") for a in numeric_cols),
        )
        .agg(expr("count(*) AS n_rows"))
    )
    # Replace each node's categorical conditions with one group ID condition at an unused position.
    group_attr = len(books.features)
    group_condition = expr(
        f"struct({group_attr} AS attr, string(rule_id) AS attr_value)"
    )
    grouped_nodes = keyed_nodes.join(category_matcher.rules.lookup(), "conditions")
    bounds_matcher = RuleMatcher(
        grouped_nodes.withColumn(
            "conditions", array_append("bounds", group_condition)
        ).select(nodes.columns),
        {group_attr: expr("string(group_id)")},
        {a: F.col(f"bin_{a}") for a in numeric_cols},
    )
    return bounds_matcher.coverage(counts)


def _collect_thresholds(
    books: RuleBooks, nodes: DataFrame
) -> dict[int, list[float]] | None:
    """Collect distinct thresholds by numeric position, or return None if there are too many."""
    numeric_attrs = books.numeric_positions()
    bounds = nodes.select(inline("conditions")).where(F.col("attr").isin(numeric_attrs))
    thresholds_df = bounds.select(
        "attr", parse_number(substr("attr_value", lit(2)))
    ).distinct()
    rows = thresholds_df.take(_MAX_THRESHOLDS + 1)
    if len(rows) > _MAX_THRESHOLDS:
        return None
    return {
        attr: [threshold for a, threshold in rows if a == attr]
        for attr in numeric_attrs
    }


def _bins_fit_in_memory(
    groups: DataFrame, thresholds: dict[int, list[float]] | None
) -> bool:
    """Check whether one task can hold the bin counts of all groups, including null bins."""
    if thresholds is None:
        return False
    bins_per_attr = (
        expr(f"if(tests_{a}, {len(edges) + 2}, 1)") for a, edges in thresholds.items()
    )
    n_bins = groups.agg(F.sum(math.prod(bins_per_attr, start=lit(1.0)))).first()[0] or 0
    n_columns = len(["group_id", "class_label", *thresholds, "n_rows"])
    return n_bins * n_columns <= task_cells(groups.sparkSession)


def _round_up_to_threshold(value: Column, thresholds: list[float]) -> Column:
    """Round ``value`` up to the nearest threshold or infinity, which satisfies the same bounds."""
    return coalesce(
        *(when(value <= edge, edge) for edge in [*sorted(thresholds), math.inf])
    )


def _count_unmatched_at_conflicts(
    books: RuleBooks, nodes: StagedFrame, labelled_df: DataFrame
) -> DataFrame:
    """Count rows that reach a conflict node but match no child: ``(rule_book, path, n_stopped)``.

    Unlike a split's children, these can overlap, so their counts cannot be summed. Instead, rows
    that match a child are filtered out one attribute at a time, which needs no per-row state.
    Child bounds and values are stored on the conflict node; only high-cardinality attributes
    need an anti join.
    """
    conflicts = nodes.df.where("kind = 'clash'").withColumnRenamed(
        "node_id", "clash_id"
    )
    parents = conflicts.selectExpr(
        "rule_book", "path AS parent", "clash_id AS parent_id"
    )
    children = nodes.df.join(nodes.lookup(parents), ["rule_book", "parent"])
    branches = checkpoint(
        children.select("parent_id", inline(F.slice("conditions", -1, 1)))
    )
    is_child = F.col("clash_id") == F.col("parent_id")

    def parse_bound(attr: int, operator: str) -> Column:
        is_match = (F.col("attr") == attr) & F.col("attr_value").startswith(operator)
        return when(is_match, parse_number(substr("attr_value", lit(2))))

    def collect_values(attr: int) -> Column:
        values = collect_list(when(F.col("attr") == attr, F.col("attr_value")))
        return when(size(values) > 0, values)

    categorical_cols = books.categories()
    numeric_cols = books.numbers()
    cardinalities = (
        branches.df.groupBy("attr", "parent_id")
        .count()
        .groupBy("attr")
        .max("count")
        .collect()
    )
    array_attrs = sorted(
        attr
        for attr, n in cardinalities
        if attr in categorical_cols and n <= _MAX_LISTED_VALUES
    )
    join_attrs = sorted(
        attr
        for attr, n in cardinalities
        if attr in categorical_cols and n > _MAX_LISTED_VALUES
    )
    # A value that satisfies any bound in one direction also satisfies the loosest one.
    tests = struct(
        *(
            F.max(parse_bound(attr, "<")).alias(f"up_to_{attr}")
            for attr in numeric_cols
        ),
        *(
            F.min(parse_bound(attr, ">")).alias(f"above_{attr}")
            for attr in numeric_cols
        ),
        *(collect_values(attr).alias(f"among_{attr}") for attr in array_attrs),
    )
    child_tests = branches.df.groupBy("parent_id").agg(tests.alias("tests"))
    conflict_rules = conflicts.join(child_tests, is_child).select(
        "clash_id", "conditions", "tests.*"
    )
    unmatched_df = books.matcher(conflict_rules).matches(labelled_df)
    for attr, col in numeric_cols.items():
        matches_child = (col <= F.col(f"up_to_{attr}")) | (col > F.col(f"above_{attr}"))
        unmatched_df = unmatched_df.where(~matches_child.eqNullSafe(True))
    for attr in array_attrs:
        matches_child = array_contains(f"among_{attr}", categorical_cols[attr])
        unmatched_df = unmatched_df.where(~matches_child.eqNullSafe(True))
    for attr, branch in zip(join_attrs, branches.parts("attr", join_attrs)):
        matches_child = is_child & (categorical_cols[attr] == F.col("attr_value"))
        unmatched_df = unmatched_df.join(branch.strict_lookup(), matches_child, "anti")
    counts = unmatched_df.groupBy("clash_id").agg(expr("count(*) AS n_stopped"))
    return conflicts.join(counts, "clash_id").select(*_NODE, "n_stopped")


def _build_nodes(books: RuleBooks) -> DataFrame:
    next_condition = get("conditions", "depth")
    conditions = F.col("conditions")
    is_numeric = next_condition["attr"].isin(books.numeric_positions())
    threshold = when(is_numeric, substr(next_condition["attr_value"], lit(2))).alias(
        "threshold"
    )
    test = when(
        next_condition.isNotNull(),
        struct(next_condition["attr"].alias("attr"), threshold),
    )
    terminal_label = when(next_condition.isNull(), F.col("label"))
    kind = (
        when(
            F.min(test).isNull() & (F.min(terminal_label) == F.max(terminal_label)),
            "leaf",
        )
        .when(F.min(terminal_label).isNull() & (F.min(test) == F.max(test)), "split")
        .otherwise("clash")
    )
    parent_conditions = when(
        size(conditions) > 0, F.slice(conditions, 1, size(conditions) - 1)
    )
    return (
        books.parsed()
        .where("well_formed")
        .selectExpr("*", "explode(sequence(0, size(conditions))) AS depth")
        .groupBy("rule_book", F.slice(conditions, 1, F.col("depth")).alias("prefix"))
        .agg(
            kind.alias("kind"),
            when(kind == "split", F.min(test)["attr"]).alias("split_attr"),
            when(kind == "leaf", F.min(terminal_label)).alias("label"),
            F.min(test).isNotNull().alias("has_children"),
        )
        .withColumnRenamed("prefix", "conditions")
        .withColumn("path", node_keys.format_conditions(conditions))
        .withColumn("parent", node_keys.format_conditions(parent_conditions))
    )
