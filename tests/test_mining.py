"""Tests for rule mining, which aggregates rows as processed attributes are dropped."""

from __future__ import annotations

from itertools import product
from types import SimpleNamespace

import pytest

from gaintree.cluster import BROADCAST_SETTING
from gaintree.operators import mining
from gaintree.operators.reshape import to_patterns
from gaintree.operators.staging import literal_table
from tests.brute.rule_analysis import mine_class_rules
from tests.compare import assert_same_rows


def assert_mined_rules_match_reference(spark, rows):
    features = [f"a{attr}" for attr in range(len(rows[0]) - 1)]
    df = literal_table(
        spark, rows, ", ".join(f"{name} string" for name in [*features, "y"])
    )
    examples = [
        (tuple("?" if v is None else v for v in row), y) for *row, y in rows if y
    ]
    expected = list(mine_class_rules(SimpleNamespace(examples=examples)))
    assert expected
    assert_same_rows(mining.mine_rules(to_patterns(df, features, "y")), expected)


def test_row_count_drops_after_highest_cardinality_attribute_is_processed(
    spark, monkeypatch
):
    row_counts, original_extend = [], mining._extend

    def spy_extend(df, *args):
        row_counts.append(df.count())
        return original_extend(df, *args)

    monkeypatch.setattr(mining, "_extend", spy_extend)
    flags = list(product("01", repeat=3)) * 150
    rows = [
        (a, b, c, str(row_id), "xy"[a == b]) for row_id, (a, b, c) in enumerate(flags)
    ]
    assert_mined_rules_match_reference(spark, rows)
    assert row_counts[0] == len(rows) and max(row_counts[1:]) < 20


@pytest.mark.parametrize("limits", [{}, {BROADCAST_SETTING: "0"}])
def test_rules_preserve_attribute_order_with_null_special_and_duplicate_values(
    spark, settings, limits
):
    settings(limits)
    a_values = [None, "a:b"]
    b_values = ["", "%3A", "1=2", "?"]
    rows = [
        (a, b, "xy"[(i + j) % 2])
        for i, a in enumerate(a_values)
        for j, b in enumerate(b_values)
    ]
    assert_mined_rules_match_reference(
        spark, [*rows, *rows[:3], (None, None, "y"), ("a:b", "", None)]
    )
