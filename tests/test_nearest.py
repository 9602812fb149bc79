"""Tests for the nearest rule per class, against a brute-force search of all row/rule pairs."""

from __future__ import annotations

import random

import pytest

from gaintree.cluster import BROADCAST_SETTING
from gaintree.operators import joins
from gaintree.operators.explanations import find_counterfactuals
from gaintree.operators.staging import literal_table
from tests.compare import assert_same_rows


def format_conditions(conditions):
    return ":".join(f"{attr}={value}" for attr, value in conditions)


def assert_nearest(spark, leaves, rows):
    """Assert that ``find_counterfactuals`` matches a brute-force nearest-rule search.

    ``leaves`` are ``(conditions, label, n_rows)``, and ``rows`` are tuples of categorical values.
    """

    def build_node_key(conditions):
        return "".join(
            f":{attr}={value.replace(':', '%3A')}" for attr, value in conditions
        )

    def score_rule(row, conditions, label, n_rows):
        unmet = sorted(
            (attr, value) for attr, value in conditions if (row[attr] or "?") != value
        )
        return (
            len(unmet),
            -n_rows,
            f"{format_conditions(conditions)}:{label}",
            format_conditions(unmet),
        )

    expected = []
    for row in rows:
        for label in {label for _, label, _ in leaves}:
            n_changes, _, rule, changes = min(
                score_rule(row, *x) for x in leaves if x[1] == label
            )
            expected.append((*row, label, rule, n_changes, changes))

    features = [f"a{attr}" for attr in range(len(rows[0]))]
    df = literal_table(spark, rows, ", ".join(f"{name} string" for name in features))
    nodes_df = literal_table(
        spark,
        [
            (build_node_key(conditions), None, label, n_rows)
            for conditions, label, n_rows in leaves
        ],
        "node string, split_attr int, label string, n_rows bigint",
    )
    assert_same_rows(find_counterfactuals(df, features, nodes_df), expected)


def test_uses_sort_merge_join_when_rules_exceed_broadcast_limit(
    spark, settings, monkeypatch, capsys
):
    def explain_and_store(df, store=joins.store, **kwargs):
        df.explain()
        return store(df, **kwargs)

    settings({BROADCAST_SETTING: "0"})
    monkeypatch.setattr(joins, "store", explain_and_store)
    assert_nearest(
        spark, [([(0, "a")], "x", 1), ([(0, "b")], "y", 1)], [("a",), ("c",)]
    )
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("n_attributes", [5, 30])
def test_finds_nearest_rules_for_narrow_and_wide_rows(spark, n_attributes):
    rng, attrs = random.Random(1), range(n_attributes)
    paths = (
        [(a, rng.choice("ab?")) for a in rng.sample(attrs, rng.randint(3, 5))]
        for _ in attrs
    )
    leaves = [(path, rng.choice("xyz"), rng.randint(1, 3)) for path in paths]
    rows = [
        tuple(rng.choice(["a", "b", "?", None, "unseen"]) for _ in attrs)
        for _ in range(60)
    ]
    assert_nearest(spark, leaves, [*rows, rows[0], ("unseen",) * n_attributes])


def test_rules_with_identical_text_keep_distinct_conditions(spark):
    leaves = [([(0, "a"), (1, "b")], "x", 2), ([(0, "a:1=b")], "x", 2)]
    assert_nearest(
        spark, leaves, [("a", "b"), ("a:1=b", "c"), ("c", "b"), ("a", "c"), ("c", "c")]
    )
