"""Feature selection and training on the sparse questionnaire.

Missing answers are treated as the category ``?``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from gaintree.jobs.publish import publish_rules
from gaintree.operators.growth import grow_tree
from gaintree.operators.parsing import attribute_names
from gaintree.operators.reshape import cells_to_sparse_records, pivot_attributes
from gaintree.operators.scores import rank_attributes
from gaintree.operators.selection import (
    forward_selection,
    sparse_patterns,
    sparse_scores,
    top_attributes,
)
from gaintree.operators.staging import materialize
from gaintree.operators.tree import tree_rules
from gaintree.plans.catalog import N_QUESTIONS, resolve_output_folder
from gaintree.sources.tables import read_table, write_table

_QUESTIONS = attribute_names(N_QUESTIONS)


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_cells")


def _read_sparse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells_to_sparse_records(_cells(spark, data_dir), ["row_id"])


def wide_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per record, with one column per question and the class label last."""
    return pivot_attributes(_cells(spark, data_dir), ["row_id"], _QUESTIONS)


def pivot_cells_to_rows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write :func:`wide_records` to ``out`` and return each record's answers as one array."""
    wide_df = write_table(
        wide_records(spark, data_dir), resolve_output_folder(spark, out)
    )
    answers = array(*_QUESTIONS).alias("attr_values")
    return wide_df.select("row_id", answers, "n_cells", "class_label")


def sparse_attribute_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all questions by gain ratio and include their answer counts."""
    ranked = rank_attributes(
        sparse_scores(_read_sparse_records(spark, data_dir), N_QUESTIONS)
    )
    return ranked.select(
        "attr", "n_answered", "gain", "split_info", "gain_ratio", "attr_rank"
    )


def forward_attribute_selection(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Run greedy forward selection, picking the question that adds the most gain each round."""
    patterns = sparse_patterns(
        _read_sparse_records(spark, data_dir), range(N_QUESTIONS)
    )
    return forward_selection(patterns, count).withColumnRenamed("step", "round_no")


def fit_tree_from_cells(
    spark: SparkSession, data_dir: str, out: str | None = None, count: int = 6
) -> DataFrame:
    """Train a tree on the top ``count`` questions and write its rules to ``out``."""
    records = materialize(_read_sparse_records(spark, data_dir)).df
    positions = top_attributes(sparse_scores(records, N_QUESTIONS), count)
    nodes = grow_tree(sparse_patterns(records, positions))
    rules = tree_rules(nodes, names=[str(position) for position in positions])
    return publish_rules(
        rules.select("rule", "n_rows", "n_label"), resolve_output_folder(spark, out)
    )
