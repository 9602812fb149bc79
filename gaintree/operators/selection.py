"""Feature selection: pairwise, sampled and sparse scoring, and forward selection."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from gaintree.functions.information import snap_to_zero
from gaintree.functions.values import MISSING, category
from gaintree.operators.reshape import (
    answers_at,
    labelled,
    aggregate_patterns,
    position_table,
    to_patterns,
)
from gaintree.operators.scores import attribute_scores, ranking_key, score_counts
from gaintree.operators.staging import literal_table, materialize


def pair_gains(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Score each pair of attributes as a single joint attribute.

    Returns ``(attr_a, attr_b, n_values, gain, gain_ratio, synergy, shared_info)``. ``synergy`` is
    the joint gain minus the two individual gains, and ``shared_info`` is the mutual information
    between the attributes.
    """
    # Pairing an attribute with itself gives its individual score.
    pairs = ", ".join(
        f"struct({a} AS attr_a, {b} AS attr)"
        for a, b in combinations_with_replacement(range(len(features)), 2)
    )
    counts = (
        to_patterns(df, features, label)
        .selectExpr("*", f"inline(array({pairs}))")
        .groupBy(
            "attr_a",
            "attr",
            expr("attr_values[attr_a]").alias("first"),
            expr("attr_values[attr]").alias("second"),
            "class_label",
        )
        .agg(expr("sum(n_rows) AS n_rows"))
        .withColumn("attr_value", struct("first", "second"))
    )
    individual_score = expr("max(if(attr_a = attr_b, struct(gain, split_info), NULL))")
    return (
        score_counts(counts, ["attr_a"])
        .withColumnRenamed("attr", "attr_b")
        .withColumns(
            {
                side: individual_score.over(Window.partitionBy(f"attr_{side}"))
                for side in "ab"
            }
        )
        .where("attr_a < attr_b")
        .select(
            "attr_a",
            "attr_b",
            "n_values",
            "gain",
            "gain_ratio",
            snap_to_zero(expr("gain - a.gain - b.gain")).alias("synergy"),
            snap_to_zero(expr("a.split_info + b.split_info - split_info")).alias(
                "shared_info"
            ),
        )
    )


def sampled_gains(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    row_key: Sequence[str],
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate each attribute's gain from one random sample: ``(attr, n_sample, gain)``.

    Rows are sampled by the hash of ``row_key``, which should be unique even across duplicate rows.
    The sample therefore does not depend on how the input is partitioned.
    """
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), *row_key), 11) / 2**53
    scores = attribute_scores(df.where(uniform_hash < fraction), features, label)
    attrs = position_table(df.sparkSession, range(len(features)))
    return attrs.join(scores, "attr", "left").selectExpr(
        "attr", "coalesce(n_rows, 0) AS n_sample", "gain"
    )


def sparse_scores(records: DataFrame, n_attributes: int) -> DataFrame:
    """Score sparse records, treating missing values as the category ``?``; adds ``n_answered``.

    Only non-missing values are counted. An attribute's missing count per class is the class total
    minus its non-missing count, so cost scales with populated cells, not records times attributes.
    """
    # Each record is also counted once under a null attribute, which gives the class totals.
    non_missing = f"filter(map_entries(answers), cell -> cell.value != '{MISSING}')"
    observed_counts = (
        labelled(records, "class_label", "answers")
        .selectExpr(
            "class_label",
            f"inline(array_append({non_missing}, NULL)) AS (answered, answer)",
        )
        .groupBy("answered", "answer", "class_label")
        .agg(expr("count(*) AS n"))
    )
    entries = f"""
        if(answered IS NULL,
           transform(sequence(0, {n_attributes - 1}), a -> struct(a AS a, '{MISSING}' AS v, n)),
           array(struct(answered AS a, answer AS v, n),
                 struct(answered AS a, '{MISSING}' AS v, -n AS n)))"""
    counts = (
        observed_counts.selectExpr(
            "class_label", f"inline({entries}) AS (attr, attr_value, n)"
        )
        .where(col("attr").between(0, n_attributes - 1))
        .groupBy("attr", "attr_value", "class_label")
        .agg(expr("sum(n) AS n_rows"))
        .where("n_rows > 0")
    )
    n_answered = expr(f"sum(if(attr_value != '{MISSING}', n_value, 0)) AS n_answered")
    return score_counts(counts, per_attribute=[n_answered])


def top_attributes(scores: DataFrame, count: int) -> list[int]:
    """Return the positions of the top ``count`` non-constant attributes, sorted by position."""
    ranked = (
        scores.where("gain_ratio IS NOT NULL")
        .orderBy(ranking_key().desc())
        .select("attr")
    )
    return sorted(row.attr for row in ranked.take(count))


def sparse_patterns(records: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Aggregate labelled sparse records into patterns over the given ``positions``."""
    values = transform(answers_at(positions), category).alias("attr_values")
    return aggregate_patterns(labelled(records, "class_label", values))


def forward_selection(patterns: DataFrame, count: int) -> DataFrame:
    """Greedily select ``count`` attributes, maximising joint gain with those already selected.

    Returns ``(step, attr, joint_gain, n_groups)``. Each step scores all candidates in one pass.
    """
    cells = materialize(patterns).df.select(
        "*", posexplode("attr_values").alias("attr", "value")
    )
    selected_attrs: list[int] = []
    steps = []
    for step in range(1, count + 1):
        joint_value = array(
            "value", *(get("attr_values", attr) for attr in selected_attrs)
        )
        counts = (
            cells.where(~col("attr").isin(selected_attrs))
            .groupBy("attr", joint_value.alias("attr_value"), "class_label")
            .agg(expr("sum(n_rows) AS n_rows"))
        )
        scores = score_counts(counts).select("attr", "gain", "n_values")
        best = scores.orderBy(ranking_key("gain").desc()).first()
        if best is None:
            break
        selected_attrs.append(best.attr)
        steps.append((step, *best))
    schema = "step int, attr int, joint_gain double, n_groups bigint"
    return literal_table(patterns.sparkSession, steps, schema)
