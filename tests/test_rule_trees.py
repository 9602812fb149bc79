"""Tests for row counts at tree nodes and at conflict nodes, whose children can overlap."""

from __future__ import annotations

import re

import pytest

from gaintree.cluster import BROADCAST_SETTING, TASK_CELLS_SETTING
from gaintree.operators.matching import RuleMatcher
from gaintree.operators.rule_trees import rebuild_trees
from gaintree.operators.rulebooks import RuleBooks
from gaintree.operators.staging import literal_table

ROWS = [
    ("a", "p", 1.0, "x"),
    ("a", "q", 5.0, "x"),
    ("a", "q", 5.0, "x"),
    ("b", None, 5.0, "y"),
    ("b", "q", 2.0, "y"),
    ("b", "q", 8.0, "y"),
    ("b", "q", 8.5, "y"),
    ("b", "q", None, "y"),
    ("b", "q", float("nan"), "y"),
    ("b", "q", float("inf"), "y"),
    ("b", "q", 5.0, None),
]
BOOKS = {
    "mixed": ["0=a:x", "1=p:x", "1=?:y", "2=<1:x", "2=<2.0:y", "2=>8:y", "2=>9:y"],
    "nested": [
        "0=a:x",
        "0=a:1=p:x",
        "0=a:0=b:y",
        "0=b:x",
        "0=b:y",
        "0=c:x",
        "0=c:1=q:y",
    ],
    "covered": [":x", "0=a:x", "0=b:y"],
}


def build_trees_from_rule_books(
    spark, books=BOOKS, features=("a", "b", "n"), numeric=("n",)
):
    rule_rows = [(book, rule) for book, rules in books.items() for rule in rules]
    rules_df = literal_table(spark, rule_rows, "rule_book string, rule_text string")
    df = literal_table(spark, ROWS, "a string, b string, n double, y string")
    return rebuild_trees(RuleBooks(rules_df, features, numeric), df, "y")


def get_conflict_counts(nodes_df):
    conflicts = nodes_df.where("kind = 'clash'").collect()
    return {
        (node.rule_book, node.path): (node.n_rows, node.n_uncovered)
        for node in conflicts
    }


def test_groups_rows_by_node_not_by_feature_values(spark, capsys):
    build_trees_from_rule_books(spark).explain("formatted")
    grouping_keys = re.findall(
        r"(?:Keys \[|hashpartitioning\().*", capsys.readouterr().out
    )
    assert grouping_keys and not any("_in_" in keys for keys in grouping_keys)


@pytest.mark.parametrize("limits", [{}, {BROADCAST_SETTING: "0"}])
def test_row_is_uncovered_only_if_no_child_matches(spark, settings, limits):
    settings(limits)
    assert get_conflict_counts(build_trees_from_rule_books(spark)) == {
        ("mixed", ""): (10, 4),
        ("nested", "0=a"): (3, 2),
        ("nested", "0=b"): (7, None),
        ("nested", "0=c"): (0, 0),
        ("covered", ""): (10, 0),
    }


def test_supports_all_categorical_or_all_numeric_features(spark):
    categorical_df = build_trees_from_rule_books(
        spark, {"book": ["0=a:x", "1=?:y"]}, ["a", "b"], []
    )
    numeric_df = build_trees_from_rule_books(
        spark, {"book": ["0=<2:x", "0=>5:y"]}, ["n"], ["n"]
    )
    assert (
        get_conflict_counts(categorical_df)
        == get_conflict_counts(numeric_df)
        == {("book", ""): (10, 6)}
    )


@pytest.fixture
def met_by_nodes(monkeypatch):
    """Capture the records that ``RuleMatcher.coverage`` compares with the node bounds."""
    captured = []
    original_coverage = RuleMatcher.coverage

    def coverage_spy(matcher, df):
        captured.extend(df.collect())
        return original_coverage(matcher, df)

    monkeypatch.setattr(RuleMatcher, "coverage", coverage_spy)
    return captured


def test_aggregates_rows_by_bin_and_class_before_matching(spark, met_by_nodes):
    build_trees_from_rule_books(
        spark, {"one": ["2=<5:x", "2=>5:y"], "other": ["2=>5.0:x"]}
    )
    assert sorted(record.n_rows for record in met_by_nodes) == [2, 2, 3, 3]


@pytest.mark.parametrize("limits", [{}, {TASK_CELLS_SETTING: "0"}])
def test_node_counts_handle_boundary_missing_and_repeated_values(
    spark, settings, limits
):
    settings(limits)
    book = [
        "2=<5:0=a:x",
        "0=a:2=<5e0:y",
        "2=>8:y",
        "2=>1:2=<8:y",
        "1=?:1=?:y",
        "0=a:0=b:x",
    ]
    nodes = build_trees_from_rule_books(spark, {"book": book, None: [":x"]}).collect()
    assert [node.n_rows for node in nodes if node.rule_book is None] == [0]
    assert {
        node.path: (node.n_rows, node.n_label) for node in nodes if node.rule_book
    } == {
        "": (10, None),
        "2=<5": (5, None),
        "2=<5:0=a": (3, 3),
        "0=a": (3, None),
        "0=a:2=<5e0": (3, 0),
        "0=a:0=b": (0, 0),
        "2=>8": (1, 1),
        "2=>1": (6, None),
        "2=>1:2=<8": (5, 3),
        "1=?": (1, None),
        "1=?:1=?": (1, 1),
    }


def test_skips_binning_with_too_many_thresholds(spark, met_by_nodes):
    nodes_df = build_trees_from_rule_books(
        spark, {"fine": [f"2=<{tenths / 10}:x" for tenths in range(100)]}
    )
    row_counts = {node.path: node.n_rows for node in nodes_df.collect()}
    assert [row_counts[f"2=<{threshold}"] for threshold in (0.9, 4.9, 5.0, 9.9)] == [
        0,
        2,
        5,
        7,
    ]
    assert [record.n_rows for record in met_by_nodes] == [1] * 10


def test_uses_anti_join_only_for_attributes_with_many_children(spark):
    book = ["0=a:x", "1=?:y", *(f"1=unused{i}:y" for i in range(50))]
    nodes_df = build_trees_from_rule_books(spark, {"book": book})
    assert (
        nodes_df._jdf.queryExecution().optimizedPlan().toString().count("LeftAnti") == 1
    )
    assert get_conflict_counts(nodes_df) == {("book", ""): (10, 6)}
