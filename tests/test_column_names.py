"""Tests that scores, trees and predictions are independent of input column names."""

from __future__ import annotations

import pytest

import gaintree
from gaintree.operators.baselines import binary_tree, naive_bayes
from gaintree.operators.growth import grow_tree
from gaintree.operators.node_cuts import to_mixed_patterns
from gaintree.operators.rulebooks import RuleBooks
from gaintree.operators.staging import literal_table
from gaintree.sources.tables import write_table
from tests.compare import assert_same_rows

PLAIN_NAMES = ["outlook", "wind", "humidity", "temp_f", "humidity_pct", "play"]
EDGE_CASE_NAMES = [
    "class_label",
    "branch",
    "attr_values",
    "sepal.length",
    "n_rows",
    "the `class`",
]


def audit(df, features, label):
    lines = [("book", 1, "0=sunny:4=>80:no")]
    lines = literal_table(
        df.sparkSession, lines, "rule_book string, line_no int, rule_text string"
    )
    return RuleBooks(lines, features, features[3:]).audit(df, label)


OPERATIONS = {
    "scores": gaintree.gain_ratio,
    "cells": gaintree.melt_attributes,
    "cuts": lambda df, x, y: gaintree.best_threshold(df, x[3:], y),
    "split": lambda df, x, y: gaintree.split_rows(df, x[3], into="side"),
    "tree": lambda df, x, y: grow_tree(to_mixed_patterns(df, x, y, x[3:])),
    "model": lambda df, x, y: gaintree.TreeModel.fit(df, x, y, x[3:]).classify(df),
    "bayes": lambda df, x, y: naive_bayes(df, df, x, y),
    "two-way tree": lambda df, x, y: binary_tree(df, df, x[:3], x[3:], y),
    "audit": audit,
}


@pytest.mark.parametrize("use", OPERATIONS)
def test_results_do_not_depend_on_column_names(weather, use):
    df = weather.select(PLAIN_NAMES)
    assert_same_rows(
        *(
            OPERATIONS[use](df.toDF(*cols), cols[:-1], cols[-1])
            for cols in (EDGE_CASE_NAMES, PLAIN_NAMES)
        )
    )


GROUPED_OPERATIONS = {
    "purity": lambda df, by: gaintree.node_purity(df, "play", by),
    "branches": lambda df, by: gaintree.branch_entropy(df, ["outlook"], "play", by),
    "scores": lambda df, by: gaintree.gain_ratio(
        df, ["outlook", "by_0"], "play", by=by
    ),
    "choice": lambda df, by: gaintree.best_attribute(
        df, ["outlook", by[0]], "play", by
    ),
    "candidates": lambda df, by: gaintree.candidate_thresholds(df, ["by_0"], by),
    "cuts": lambda df, by: gaintree.best_threshold(df, ["by_0"], "play", by),
    "trees": lambda df, by: gaintree.fit_tree(df, ["outlook"], "play", by=by).drop(
        "candidates"
    ),
}


@pytest.mark.parametrize("use", GROUPED_OPERATIONS)
def test_results_do_not_depend_on_grouping_column_names(weather, use):
    df = weather.select(
        "outlook", "temp_f", "play", "wind", "humidity", "wind", "humidity"
    )
    edge_case_names = ["site.id", "x", "best", "the `site`"]
    plain_names = ["g", "h", "i", "j"]
    actual, expected = (
        GROUPED_OPERATIONS[use](df.toDF("outlook", "by_0", "play", *by), by)
        for by in (edge_case_names, plain_names)
    )
    assert actual.columns == [*edge_case_names, *expected.columns[4:]]
    assert_same_rows(actual, expected)


def test_grouping_column_cannot_collide_with_output_column(weather):
    with pytest.raises(ValueError, match="another name"):
        gaintree.class_counts(
            weather.withColumnRenamed("wind", "n_rows"), "play", ["n_rows"]
        )


def test_dotted_id_column_round_trips_through_melt_write_and_pivot(spark, tmp_path):
    df = literal_table(
        spark, [(1, "a", "y"), (2, "b", "n")], "`row.id` int, x string, y string"
    )
    long_df = write_table(
        gaintree.melt_attributes(df, ["x"], "y", ["row.id"]), str(tmp_path / "t")
    )
    wide_df = gaintree.pivot_attributes(long_df, ["row.id"], ["x"])
    assert_same_rows(wide_df.drop("n_cells"), df.collect())


def test_split_rows_rejects_column_name_collision(weather):
    with pytest.raises(ValueError, match="another name"):
        gaintree.split_rows(weather.withColumnRenamed("wind", "branch"), "outlook")
