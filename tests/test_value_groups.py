"""Tests that compare bounded-search value grouping with an exhaustive pairwise search."""

from __future__ import annotations

import random
from collections import Counter

from gaintree.operators.staging import literal_table
from gaintree.operators.value_groups import group_values
from tests.brute.rule_analysis import value_groups
from tests.compare import assert_same_rows


def test_bounded_search_matches_exhaustive_search(spark):
    rng = random.Random(0)
    features = ["even", "skewed", "pure", "unrelated"]
    rows = [
        [
            str(x)
            for x in (
                rng.randrange(24),
                int(rng.paretovariate(1)),
                i % 18,
                i // 30,
                i % 3,
            )
        ]
        for i in range(240)
    ]
    expected = []
    for attr in range(len(features)):
        counts = {row[attr]: Counter() for row in rows}
        for row in rows:
            counts[row[attr]][row[-1]] += 1
        groups, gain_ratio = value_groups(counts)
        expected += [
            (attr, v, counts[v].total(), g[0], gain_ratio) for g in groups for v in g
        ]
    df = literal_table(
        spark, rows, ", ".join(f"{name} string" for name in [*features, "y"])
    )
    assert_same_rows(group_values(df, features, "y"), expected)


def test_unique_ids_are_grouped_by_class(spark):
    df = spark.range(1000, 2500).selectExpr("id", "id % 3 AS y")
    groups = group_values(df, ["id"], "y").select("attr_value", "group_name").collect()
    class_groups = {(int(value) % 3, name) for value, name in groups}
    assert len(groups) == 1500 and len(class_groups) == 3
    assert len({name for _, name in class_groups}) == 2
