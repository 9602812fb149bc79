"""Plans for evaluating trees and alternative models on held-out claims.

Unless stated otherwise, labelled claims are split by filing time: the first two thirds form the
training set and the rest form the test set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    pmod,
)

from gaintree.functions.dates import utc_quarter
from gaintree.operators import evaluation, pruning
from gaintree.operators.baselines import binary_tree
from gaintree.operators.descent import checkpoint_tree
from gaintree.operators.discretize import binarize, fit_thresholds
from gaintree.operators.ensembles import bag_trees, boost_trees
from gaintree.operators.growth import grow_tree
from gaintree.operators.holdout import (
    held_out_rows,
    holdout_split,
    numbered_holdout,
    training_rows,
)
from gaintree.operators.reshape import aggregate_patterns, to_patterns
from gaintree.operators.staging import StagedFrame, materialize
from gaintree.operators.tree import with_paths
from gaintree.plans.catalog import (
    CATEGORICAL,
    FEATURES,
    FILING_ORDER,
    LABEL,
    NUMERIC,
    labelled_claims,
)

_PREDICTION_COLUMNS = ("row_index", "claim_id", f"{LABEL} AS actual", "predicted")


def _binarize_at_training_thresholds(
    split_df: DataFrame, numeric: Sequence[str]
) -> DataFrame:
    return binarize(split_df, fit_thresholds(training_rows(split_df), numeric, LABEL))


def _tree_and_test_patterns(
    spark: SparkSession,
    data_dir: str,
    numeric: Sequence[str] = (),
    detail: bool = False,
) -> tuple[StagedFrame, DataFrame]:
    features = [*CATEGORICAL, *numeric]
    claims = labelled_claims(spark, data_dir).select(*FILING_ORDER, *features, LABEL)
    split_df = _binarize_at_training_thresholds(
        holdout_split(claims, FILING_ORDER, from_scan=True), numeric
    )
    patterns = materialize(to_patterns(split_df, features, LABEL, ["subset"])).df
    return checkpoint_tree(
        grow_tree(training_rows(patterns), detail=detail)
    ), held_out_rows(patterns)


def _indexed_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = labelled_claims(spark, data_dir).select(*FILING_ORDER, *FEATURES, LABEL)
    return numbered_holdout(claims, FILING_ORDER, from_scan=True)


def holdout_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test set confusion matrix for a tree trained on all attributes."""
    tree, test_patterns = _tree_and_test_patterns(spark, data_dir, NUMERIC)
    return evaluation.confusion_matrix(test_patterns, tree)


def holdout_class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class AUC on the test set, using node class proportions as scores."""
    tree, test_patterns = _tree_and_test_patterns(spark, data_dir, detail=True)
    return evaluation.class_auc(test_patterns, tree)


def tune_tree_limits(
    spark: SparkSession, data_dir: str, min_rows: Sequence[int] = (2, 20, 200)
) -> DataFrame:
    """Report test accuracy and rule count for each combination of max depth and ``min_rows``."""
    tree, test_patterns = _tree_and_test_patterns(spark, data_dir)
    return evaluation.tune_limits(
        test_patterns, tree, range(len(CATEGORICAL) + 1), min_rows
    )


def prune_reduced_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune subtrees that do not reduce test set error and return the remaining nodes."""
    tree, test_patterns = _tree_and_test_patterns(spark, data_dir)
    return with_paths(pruning.prune_reduced_error(tree, test_patterns)).selectExpr(
        "path", "label", "split_attr IS NULL AS is_leaf", "n_test", "cost AS n_errors"
    )


def cross_validate_tree(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Report accuracy and tree shape per fold, assigning folds by ``claim_id`` mod ``n_folds``."""
    fold = pmod("claim_id", lit(n_folds)).cast("int")
    claims = labelled_claims(spark, data_dir).withColumn("fold", fold)
    patterns = materialize(to_patterns(claims, CATEGORICAL, LABEL, ["fold"])).df
    other_folds = explode(array_remove(lit(list(range(n_folds))), col("fold")))
    train_patterns = aggregate_patterns(
        patterns.withColumn("fold", other_folds), ["fold"]
    )
    trees = checkpoint_tree(grow_tree(train_patterns, ["fold"]))
    return evaluation.summarize_trees(patterns, trees, ["fold"]).selectExpr(
        "fold",
        "n_train",
        "n_test",
        "root_attr",
        "n_leaves",
        "n_correct",
        "n_correct / n_test AS accuracy",
    )


def quarterly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each quarter with a tree trained on claims filed and received before it began."""
    quarter_cols = {
        "quarter_start": utc_quarter(col("filed_at")),
        "known_in": utc_quarter(greatest("filed_at", "received_at")),
    }
    claims = labelled_claims(spark, data_dir).withColumns(quarter_cols)
    patterns = materialize(
        to_patterns(claims, CATEGORICAL, LABEL, list(quarter_cols)),
        tested=collect_set("quarter_start"),
    )
    test_quarters = lit(patterns.facts["tested"]).cast("array<date>")
    later_quarters = explode(
        F.filter(test_quarters, lambda quarter: quarter > col("known_in"))
    )
    group_cols = ["quarter_start"]
    train_patterns = aggregate_patterns(
        patterns.df.withColumn("quarter_start", later_quarters), group_cols
    )
    results = evaluation.summarize_trees(
        patterns.df, checkpoint_tree(grow_tree(train_patterns, group_cols)), group_cols
    )
    return results.select(
        "quarter_start", "n_train", "n_test", "n_correct", "n_majority"
    )


def bagged_tree_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test claim by majority vote of nine trees trained on bootstrap samples."""
    split_df = _binarize_at_training_thresholds(
        _indexed_holdout_split(spark, data_dir), NUMERIC
    )
    ensemble = bag_trees(
        training_rows(split_df), FEATURES, LABEL, row_key="row_index", n_trees=9
    )
    return ensemble.classify(held_out_rows(split_df)).selectExpr(
        *_PREDICTION_COLUMNS, "int(n_votes)"
    )


def boosted_tree_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test claim by the weighted vote of five boosted trees."""
    split_df = _binarize_at_training_thresholds(
        _indexed_holdout_split(spark, data_dir), NUMERIC
    )
    ensemble = boost_trees(training_rows(split_df), FEATURES, LABEL, n_trees=5)
    return ensemble.classify(held_out_rows(split_df)).selectExpr(*_PREDICTION_COLUMNS)


def binary_tree_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test claim with a standard binary decision tree as a baseline."""
    split_df = _indexed_holdout_split(spark, data_dir)
    predictions = binary_tree(
        training_rows(split_df), held_out_rows(split_df), CATEGORICAL, NUMERIC, LABEL
    )
    return predictions.selectExpr(*_PREDICTION_COLUMNS, "confidence")
