"""Bagging and boosting ensembles of gain-ratio trees."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_distinct,
    expr,
    lit,
    posexplode,
    when,
)

from gaintree.functions.information import majority_label
from gaintree.functions.values import column
from gaintree.operators.descent import (
    traverse_tree,
    checkpoint_tree,
    prepare_stored_tree,
)
from gaintree.operators.growth import grow_tree, stage_patterns
from gaintree.operators.joins import apply_per_distinct_key
from gaintree.operators.levels import Limits
from gaintree.operators.reshape import labelled, to_patterns, value_array
from gaintree.operators.staging import StagedFrame, union_all

BAGGING_LIMITS = Limits(max_depth=6, min_rows=50)
BOOSTING_LIMITS = Limits(max_depth=4, min_rows=50)

# Approximate total of the boosting weights. They are integers so sums never depend on task order.
_TOTAL_WEIGHT = 2**48
# For the same reason, each tree's vote weight is stored as an integer number of millionths.
_VOTE_WEIGHT_SCALE = 1_000_000


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble: node tables keyed by ``tree_no`` and a vote weight for each tree."""

    trees: StagedFrame
    features: Sequence[str]
    votes: Sequence[int]

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` by weighted vote (ties go to the smallest class) and its ``n_votes``."""
        rows = df.withColumn("attr_values", value_array(self.features))
        return apply_per_distinct_key(rows, "attr_values", self._vote).drop(
            "attr_values"
        )

    def _vote(self, df: DataFrame) -> DataFrame:
        vote_weights = lit(list(self.votes)).cast("array<bigint>")
        per_tree_df = df.select("*", posexplode(vote_weights).alias("tree_no", "votes"))
        return (
            traverse_tree(per_tree_df, self.trees, ["tree_no"])
            .groupBy(*df.columns, "predicted")
            .agg(expr("sum(votes) AS votes"))
            .groupBy(*df.columns)
            .agg(
                majority_label(col("predicted"), col("votes")).alias("predicted"),
                expr("max(votes) AS n_votes"),
            )
        )


def bag_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    row_key: str,
    n_trees: int = 9,
    limits: Limits = BAGGING_LIMITS,
    seed: int = 0,
) -> Ensemble:
    """Fit trees on bootstrap samples (Breiman, 1996) in a single pass over ``df``.

    Each row's sample count per tree is Poisson-distributed and derived from the hash of its unique
    ``row_key``, so sampling is deterministic across runs and task retries.
    """
    sample_counts = [
        F.sum(_sample_poisson(seed, tree_no)) for tree_no in range(n_trees)
    ]
    values = value_array(features).alias("attr_values")
    samples = (
        labelled(df, label, values, column(row_key).alias("row_key"))
        .groupBy("attr_values", "class_label")
        .agg(array(*sample_counts).alias("draws"))
        .select(
            "attr_values", "class_label", posexplode("draws").alias("tree_no", "n_rows")
        )
        .where("n_rows > 0")
    )
    return Ensemble(
        checkpoint_tree(grow_tree(samples, ["tree_no"], limits)),
        features,
        [1] * n_trees,
    )


def _sample_poisson(seed: int, tree_no: int) -> Column:
    """Sample from Poisson(1) by applying the inverse CDF to a hash of ``row_key``.

    The CDF table is truncated once further terms are too small to affect a double.
    """
    uniform = f"xxhash64(row_key, {seed}, {tree_no}) / pow(2, 64) + 0.5D"
    pmf = (math.exp(-1) / math.factorial(k) for k in count())
    cdf = list(accumulate(takewhile(lambda p: 1 - p < 1, pmf)))
    when_clauses = " ".join(
        f"WHEN {uniform} < {p}D THEN {k}" for k, p in enumerate(cdf)
    )
    return expr(f"CASE {when_clauses} ELSE {len(cdf)} END")


def boost_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    n_trees: int = 5,
    limits: Limits = BOOSTING_LIMITS,
    learning_rate: float = 0.5,
) -> Ensemble:
    """Fit trees sequentially, upweighting the rows misclassified by the previous tree.

    Implements multi-class AdaBoost (Zhu et al., *SAMME*, 2009). Identical rows always have the same
    weight, so ``df`` is scanned once and only its patterns are reweighted. Training stops early if a
    tree has zero error, in which case only that tree is kept, or is no better than random guessing.
    """
    staged = stage_patterns(to_patterns(df, features, label))
    n_rows, n_classes = staged.df.agg(
        F.sum("n_rows"), count_distinct("class_label")
    ).first()
    initial_weight = max(1, _TOTAL_WEIGHT // (n_rows or 1))
    staged = replace(
        staged, df=staged.df.withColumn("n_rows", col("n_rows") * initial_weight)
    )
    limits = replace(limits, min_rows=limits.min_rows * initial_weight)
    training_error = expr(
        "sum(if(split_attr IS NULL, n_rows - n_label, 0)) / max(n_rows)"
    )

    trees, vote_weights = [], []
    while len(trees) < n_trees:
        tree = checkpoint_tree(grow_tree(staged, limits=limits), error=training_error)
        error = tree.facts["error"]
        alpha = (
            learning_rate * math.log((1 - error) / error * (n_classes - 1))
            if error
            else 0
        )
        if alpha <= 0:
            if not error or not trees:
                trees, vote_weights = [tree.df], [1]
            break
        trees.append(tree.df)
        vote_weights.append(math.ceil(alpha * _VOTE_WEIGHT_SCALE))
        if len(trees) < n_trees:
            staged = stage_patterns(
                _reweight_patterns(staged.df.drop("node"), tree, math.exp(alpha), error)
            )

    indexed_trees = (
        nodes.withColumn("tree_no", lit(i)) for i, nodes in enumerate(trees)
    )
    return Ensemble(
        prepare_stored_tree(union_all(indexed_trees)), features, vote_weights
    )


def _reweight_patterns(
    patterns: DataFrame, tree: StagedFrame, boost: float, error: float
) -> DataFrame:
    """Upweight misclassified patterns by ``boost`` and renormalize to preserve the total weight."""
    factor = when(col("class_label") != col("predicted"), boost).otherwise(1.0)
    weight = ceil(col("n_rows") * factor / (1 - error + error * boost))
    return (
        traverse_tree(patterns, tree)
        .withColumn("n_rows", weight)
        .select(patterns.columns)
    )
