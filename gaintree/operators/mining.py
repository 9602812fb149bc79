"""Mine class association rules, including those not found in any single tree (Liu et al., 1998)."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_and,
    col,
    expr,
    get,
    inline,
    lit,
    sort_array,
    zeroifnull,
)

from gaintree.functions import nodes as node_keys
from gaintree.operators.levels import assign_root_node, limit_lineage
from gaintree.operators.reshape import aggregate_patterns
from gaintree.operators.staging import materialize, measure, store, union_all


def mine_rules(
    patterns: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_confidence: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Mine rules and return ``(rule, n_conditions, n_rows, n_correct, confidence, lift)``.

    A rule must correctly classify at least ``min_support`` of all rows and ``min_confidence`` of
    the rows it matches. It must also have higher confidence than every rule formed from a proper
    subset of its conditions. Fractions are compared exactly. ``lift`` is the confidence divided by
    the class prior.
    """
    rows = materialize(assign_root_node(patterns), total=zeroifnull(F.sum("n_rows")))
    frequent = measure(
        _frequent_rules(rows.df, math.ceil(rows.facts["total"] * min_support))
    )
    conditions = node_keys.conditions(col("node"))
    general_rules = frequent.df.select(conditions, "label", "n_rows", "n_correct")
    general_rules = general_rules.toDF(
        "kept", "label", "general_rows", "general_correct"
    )
    numer, denom = (lit(number) for number in min_confidence.as_integer_ratio())
    improves_confidence = _decimal_product(
        "n_correct", "general_rows"
    ) > _decimal_product("general_correct", "n_rows")
    path = node_keys.format_path(_canonical_node_key(conditions))
    return (
        frequent.df.where(
            _decimal_product("n_correct", denom) >= _decimal_product("n_rows", numer)
        )
        .select("*", inline(node_keys.subsets(conditions)))
        .where("size(dropped) > 0")
        .join(frequent.lookup(general_rules), ["kept", "label"])
        .groupBy(frequent.df.columns)
        .agg(
            bool_and(improves_confidence).alias("improves"),
            expr("max(if(size(kept) = 0, general_correct / general_rows, 0)) AS prior"),
        )
        .where("improves")
        .select(
            node_keys.rule_text(path, col("label")).alias("rule"),
            node_keys.depth(col("node")).alias("n_conditions"),
            "n_rows",
            "n_correct",
            expr("n_correct / n_rows AS confidence"),
            expr("n_correct / n_rows / prior AS lift"),
        )
    )


def _frequent_rules(rows: DataFrame, min_support_count: int) -> DataFrame:
    """Find frequent rules level by level and return ``(node, n_rows, label, n_correct)``.

    A condition set is extended only if it is frequent for some class and not yet pure. Its rows
    retain only the attributes that can still be added, and the resulting duplicates are aggregated
    at every second level. High-cardinality attributes are added first, so they are dropped first.
    """
    order = _attributes_by_cardinality(rows)
    values = array(*(get("attr_values", attr) for attr in order)).cast("array<string>")
    rows = rows.withColumn("attr_values", values)
    levels = []
    while not levels or levels[-1].n_rows:
        if levels:
            impure_nodes = levels[-1].df.where("n_correct < n_rows")
            rows = rows.join(levels[-1].lookup(impure_nodes), "node", "semi")
            if len(levels) % 2:
                rows = limit_lineage(rows, levels[-1], len(levels))
            else:
                rows = materialize(
                    aggregate_patterns(rows.where("size(attr_values) > 0"), ["node"])
                ).df
            rows = _extend(rows, order)
        rule = f"if(n >= {min_support_count}, struct(class_label AS label, n AS n_correct), NULL)"
        level = (
            rows.groupBy("node", "class_label")
            .agg(expr("sum(n_rows) AS n"))
            .groupBy("node")
            .agg(expr("sum(n) AS n_rows"), expr(f"collect_list({rule}) AS hits"))
        )
        levels.append(store(level.selectExpr("node", "n_rows", "inline(hits)")))
    return union_all(level.df for level in levels)


def _attributes_by_cardinality(rows: DataFrame) -> list[int]:
    distinct_values = rows.selectExpr("posexplode(attr_values) AS (attr, v)").distinct()
    cardinalities = (
        distinct_values.groupBy("attr").count().select("count", "attr").collect()
    )
    return [attr for _, attr in sorted(cardinalities)]


def _extend(rows: DataFrame, order: list[int]) -> DataFrame:
    """Explode each row into one child node per value, retaining the values earlier in ``order``."""
    exploded = rows.selectExpr("*", "posexplode(attr_values) AS (place, v)")
    attr = get(lit(order).cast("array<string>"), "place")
    child_key = node_keys.child(col("node"), attr, col("v"))
    remaining = F.slice("attr_values", 1, col("place"))
    return exploded.withColumns({"node": child_key, "attr_values": remaining}).select(
        rows.columns
    )


def _canonical_node_key(conditions: Column) -> Column:
    def append_condition(node: Column, condition: Column) -> Column:
        return node_keys.child(node, condition["attr"], condition["attr_value"])

    return aggregate(sort_array(conditions), lit(node_keys.ROOT), append_condition)


def _decimal_product(a: str, b: Column | str) -> Column:
    return col(a).cast("decimal(19)") * (col(b) if isinstance(b, str) else b)
