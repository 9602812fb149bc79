"""Tree growth that treats null as a missing value, not a category (Quinlan, 1993, chapter 3).

A row with a missing value for the split attribute goes to every branch, with its weight scaled by
that branch's fraction of the known weight. Copying such rows would multiply them by the number of
branches at every level. Instead, rows are grouped into *cohorts* that have the same known or
missing values along a path. A *shares* table ``(cohort, node, share)`` holds the fraction of each
cohort assigned to each node, and is applied to the cohorts' counts rather than to their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, expr, lit

from gaintree.functions import nodes as node_keys
from gaintree.functions.information import (
    weighted_information_gain,
    majority_label,
    weighted_entropy,
)
from gaintree.functions.values import column
from gaintree.operators.levels import (
    UNLIMITED,
    Limits,
    any_split,
    decide_nodes,
    limit_lineage,
    split_value,
    clear_attributes,
)
from gaintree.operators.reshape import labelled, aggregate_patterns
from gaintree.operators.scores import pattern_counts, score_counts
from gaintree.operators.staging import (
    StagedFrame,
    checkpoint,
    literal_table,
    materialize,
    store,
    union_all,
)

_WEIGHT_DECIMALS = 6


def grow_with_missing_weights(
    df: DataFrame, features: Sequence[str], label: str, limits: Limits = UNLIMITED
) -> DataFrame:
    """Grow the tree level by level. In its node table, ``n_rows`` and ``n_label`` are weights."""
    values = array(*(column(name).cast("string") for name in features)).alias(
        "attr_values"
    )
    patterns = aggregate_patterns(labelled(df, label, values))
    rows = materialize(patterns.withColumn("cohort", lit(node_keys.ROOT))).df
    root_shares = [(node_keys.ROOT, node_keys.ROOT, 1.0)]
    shares = literal_table(
        df.sparkSession, root_shares, "cohort string, node string, share double"
    )

    levels = []
    while True:
        rows_to_score = (
            rows if len(levels) < limits.max_depth else clear_attributes(rows)
        )
        counts = materialize(pattern_counts(rows_to_score, ["cohort"])).df.join(
            shares, "cohort"
        )
        level = checkpoint(
            decide_nodes(
                _score_attributes(counts),
                limits=limits,
                carry=["known"],
                weight=F.max("weight"),
            ),
            any_split=any_split(),
        )
        levels.append(
            level.df.withColumn("n_rows", col("weight")).drop("known", "weight")
        )
        if not level.facts["any_split"]:
            return union_all(levels)
        branch_fractions = _compute_branch_fractions(counts, level)
        rows = _split_cohorts(rows, branch_fractions)
        shares = store(_propagate_weights(branch_fractions)).lookup()
        if len(levels) < limits.max_depth:
            rows = limit_lineage(rows, branch_fractions, len(levels))


def _score_attributes(counts: DataFrame) -> DataFrame:
    """Score attributes per node, including the total ``weight`` and non-null weight ``known``.

    Rows with missing values count as an extra branch in the split information. Gain is computed
    over the rows with known values and scaled by their fraction of the total weight.
    """
    cells = counts.groupBy("node", "attr", "attr_value", "class_label").agg(
        expr("sum(n_rows * share) AS n_rows"),
        expr("attr_value IS NOT NULL AS is_known"),
    )
    known_weight = "if(attr_value IS NULL, NULL, n_value)"
    gain_bits = weighted_information_gain(
        weighted_entropy(known_weight), expr("sum(if(n_class IS NULL, 0, known_bits))")
    )
    scores = score_counts(
        cells,
        ["node"],
        per_margin=[weighted_entropy("if(is_known, n_rows, NULL)").alias("known_bits")],
        per_attribute=[
            expr(f"sum({known_weight}) AS known"),
            expr(f"count({known_weight}) AS n_branches"),
            (gain_bits / F.sum("n_value")).alias("known_gain"),
            majority_label(
                col("class_label"), F.round("n_class", _WEIGHT_DECIMALS)
            ).alias("heaviest"),
        ],
    )
    return scores.withColumns(
        {
            "weight": col("n_rows"),
            "n_rows": F.round("n_rows", _WEIGHT_DECIMALS),
            "label": col("heaviest"),
            "gain": col("known_gain"),
            "gain_ratio": expr(
                "if(n_branches > 1, try_divide(known_gain, split_info), NULL)"
            ),
        }
    )


def _compute_branch_fractions(counts: DataFrame, level: StagedFrame) -> StagedFrame:
    """Compute the ``fraction`` of each split node's known weight per cohort and attribute value."""
    splits = level.df.where("stop IS NULL").selectExpr(
        "node", "split_attr AS attr", "known"
    )
    return checkpoint(
        counts.join(level.lookup(splits), ["node", "attr"])
        .groupBy("node", col("attr").alias("split_attr"), "cohort", "attr_value")
        .agg(
            expr("max(share) AS share"), expr("sum(n_rows * share / known) AS fraction")
        )
    )


def _subcohort_key(value: Column) -> Column:
    """Build a node-style cohort key, prefixing known values so they cannot collide with null."""
    encoded_value = coalesce(concat(lit("'"), value), lit(""))
    return node_keys.child(col("cohort"), col("split_attr"), encoded_value)


def _split_cohorts(rows: DataFrame, branch_fractions: StagedFrame) -> DataFrame:
    """Split each cohort by every attribute that one of its nodes splits on."""
    cohort_splits = branch_fractions.df.select("cohort", "split_attr").distinct()
    joined_df = rows.join(branch_fractions.lookup(cohort_splits), "cohort")
    return joined_df.withColumn("cohort", _subcohort_key(split_value())).drop(
        "split_attr"
    )


def _propagate_weights(branch_fractions: StagedFrame) -> DataFrame:
    """Compute the next level's shares, routing known values to one child and nulls to all."""
    value = col("attr_value")
    child = node_keys.child(col("node"), col("split_attr"), value)
    routed_df = branch_fractions.df.withColumns(
        {"cohort": _subcohort_key(value), "child": child}
    )
    known_df = routed_df.where(value.isNotNull())
    missing_df = routed_df.where(value.isNull())
    child_fractions = known_df.groupBy("node", "child").agg(
        expr("sum(fraction) AS fraction")
    )
    fanout_df = missing_df.select("node", "cohort", "share").join(
        branch_fractions.lookup(child_fractions), "node"
    )
    keys = ["cohort", "child AS node"]
    return known_df.selectExpr(*keys, "share").union(
        fanout_df.selectExpr(*keys, "share * fraction")
    )
