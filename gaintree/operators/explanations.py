"""Explain tree predictions with Shapley values and counterfactuals.

Both depend on every (row, node) pair, but neither needs a cross join. A node affects a row only
through the subset of its conditions that the row satisfies, so results are precomputed once per
subset and matched to the distinct rows with an equi-join. A node of depth ``d`` has ``2 ** d``
subsets, so this approach is intended for shallow, interpretable trees.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    expr,
    inline,
    posexplode,
    struct,
    when,
)

from gaintree.functions import nodes as node_keys
from gaintree.functions.information import SCORE_DECIMALS
from gaintree.operators.descent import traverse_tree, checkpoint_tree
from gaintree.operators.joins import apply_per_distinct_key
from gaintree.operators.matching import RuleMatcher
from gaintree.operators.nearest import NearestRules
from gaintree.operators.reshape import value_array
from gaintree.operators.staging import StagedFrame
from gaintree.operators.tree import tree_rules


def explain_predictions(
    df: DataFrame, features: Sequence[str], nodes: DataFrame
) -> DataFrame:
    """Compute the Shapley ``contribution`` of each ``attr`` to each row's prediction confidence.

    ``nodes`` is a tree grown with ``detail``. Unknown attributes are marginalized over all branches,
    weighted by training row count (Lundberg et al., 2020). Also adds the ``predicted`` class, its
    ``base`` rate in the training data, and ``confidence``, which is ``base`` plus all contributions.
    """
    tree = checkpoint_tree(nodes)
    attrs = range(len(features))
    matcher = _build_matcher(_shapley_terms(tree, attrs), features)

    def explain(distinct_df: DataFrame) -> DataFrame:
        traversed = traverse_tree(
            distinct_df.withColumn("attr_values", col("_values")), tree
        )
        predictions = traversed.select(*distinct_df.columns, "predicted", "confidence")
        contributions = array(*(F.sum(col("parts")[attr]) for attr in attrs)).alias(
            "parts"
        )
        explanation = struct(
            "predicted", F.sum("base").alias("base"), "confidence", contributions
        )
        return (
            matcher.matches(predictions)
            .where("class_label = predicted")
            .groupBy(predictions.columns)
            .agg(explanation.alias("_why"))
            .select(*distinct_df.columns, "_why")
        )

    explained = _apply_per_distinct_row(df, features, explain)
    contribution = col("_part")
    output_columns = {
        "attr": col("_attr"),
        **{name: col("_why")[name] for name in ("predicted", "base", "confidence")},
        "contribution": when(
            F.abs(contribution) < 10.0**-SCORE_DECIMALS, 0.0
        ).otherwise(contribution),
    }
    per_attribute = explained.select(
        "*", posexplode("_why.parts").alias("_attr", "_part")
    )
    return per_attribute.withColumns(output_columns).drop(
        "_values", "_why", "_attr", "_part"
    )


def _shapley_terms(tree: StagedFrame, attrs: range) -> DataFrame:
    """Return the Shapley terms per condition subset as ``(conditions, class_label, base, parts)``.

    Each node contributes its change in class probability relative to its parent. For a row that
    satisfies the known conditions, that change is scaled by the product of the branch fractions of
    the unknown ones. Over all permutations of the node's ``d`` attributes, the term has weight
    ``1 / (k * C(d, k))`` for each of the ``k`` known attributes and ``-1 / ((d - k) * C(d, k))``
    for each of the others.
    """
    node = col("node")
    parents = tree.df.selectExpr(
        "node AS parent", "n_rows AS n_parent", "classes AS before"
    )
    edges = tree.df.join(
        tree.lookup(parents), node_keys.parent(node) == col("parent"), "left"
    )
    fractions = (
        tree.df.select("node", explode(node_keys.path_keys(node)).alias("step"))
        .join(
            edges.selectExpr("node AS step", "depth", "n_rows / n_parent AS fraction"),
            "step",
        )
        .groupBy("node")
        .agg(
            expr(
                "array_compact(sort_array(collect_list(struct(depth, fraction))).fraction)"
            )
        )
        .toDF("node", "fractions")
    )
    deltas_sql = """inline(concat(
        transform(classes, c -> struct(c.class_label, c.n_class / n_rows AS change)),
        transform(ifnull(before, array()),
                  c -> struct(c.class_label, -c.n_class / n_parent AS change))))"""
    path = arrays_zip(node_keys.conditions(node).alias("condition"), "fractions")
    terms = (
        edges.join(fractions, "node")
        .select("*", inline(node_keys.subsets(path)))
        .selectExpr(
            deltas_sql,
            "depth",
            "sort_array(kept.condition) AS conditions",
            "dropped.condition.attr AS unknown",
            """aggregate(dropped.fractions, 1D, (a, b) -> a * b)
               * factorial(size(kept)) * factorial(size(dropped)) / factorial(depth) AS weight""",
        )
    )
    contributions = (
        expr(f"""sum(change * weight * CASE
            WHEN array_contains(conditions.attr, {attr}) THEN 1 / size(conditions)
            WHEN array_contains(unknown, {attr}) THEN -1 / size(unknown) ELSE 0 END)""")
        for attr in attrs
    )
    return terms.groupBy("conditions", "class_label").agg(
        expr("sum(if(depth = 0, change, 0)) AS base"),
        array(*contributions).alias("parts"),
    )


def find_counterfactuals(
    df: DataFrame, features: Sequence[str], nodes: DataFrame
) -> DataFrame:
    """For each row and ``class_label``, find the nearest tree ``rule`` that predicts that class.

    ``changes`` lists, by position, the ``n_changes`` conditions of the rule that the row does not
    satisfy. Ties are broken by the highest training row count, then by the smallest rule.
    """
    rules = tree_rules(nodes).withColumn(
        "conditions", node_keys.conditions(col("node"))
    )
    nearest = NearestRules(rules, len(features))
    matched = _apply_per_distinct_row(
        df, features, lambda rows: nearest.search(rows, col("_values"))
    )
    output_columns = {
        name: col("_offer")[name] for name in ("rule", "n_changes", "changes")
    }
    counterfactuals = matched.withColumns(
        {"class_label": col("_label"), **output_columns}
    )
    return counterfactuals.drop("_values", "_label", "_offer")


def _apply_per_distinct_row(
    df: DataFrame, features: Sequence[str], transform: Callable
) -> DataFrame:
    return apply_per_distinct_key(
        df.withColumn("_values", value_array(features)), "_values", transform
    )


def _build_matcher(rules: DataFrame, features: Sequence[str]) -> RuleMatcher:
    return RuleMatcher(
        rules, {attr: col("_values")[attr] for attr in range(len(features))}
    )
