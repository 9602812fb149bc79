"""Precision tests for scores, trees and intervals, using weights to simulate trillions of rows."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal, localcontext

import pytest

from gaintree.cluster import TASK_CELLS_SETTING
from gaintree.operators.growth import grow_tree
from gaintree.operators.intervals import discretize_cells
from gaintree.operators.scores import pattern_counts, score_counts
from gaintree.operators.staging import literal_table
from tests.brute.learning import group_by
from tests.compare import assert_same_rows

SIZES = [factor * 10**power for power in range(3, 12) for factor in (10, 15, 37)]


def tied(n):
    """Return weighted rows for which both attributes have a gain ratio of exactly 1."""
    return [(["u", "u"], "a", n), (["v", "u"], "b", 2), (["u", "v"], "c", 1)]


def lopsided(n):
    return [
        *tied(n),
        (["u", "u"], "b", n // 3),
        (["v", "u"], "a", 5),
        (["u", "w"], "a", 7),
    ]


CASES = {f"{case.__name__}-{n}": case(n) for case in (tied, lopsided) for n in SIZES}


def exact_gain_ratio(rows, attr):
    def weighted_entropy(key):
        sizes = [
            Decimal(sum(row[2] for row in group))
            for group in group_by(rows, key).values()
        ]
        return sum(n * (sum(sizes) / n).ln() for n in sizes)

    with localcontext(prec=60):
        split_info = weighted_entropy(lambda row: row[0][attr])
        joint_entropy = weighted_entropy(lambda row: (row[0][attr], row[1]))
        return float(
            (split_info + weighted_entropy(lambda row: row[1]) - joint_entropy)
            / split_info
        )


@pytest.fixture(scope="module")
def patterns(spark):
    rows = [(name, *row) for name, case in CASES.items() for row in case]
    schema = "name string, attr_values array<string>, class_label string, n_rows bigint"
    return literal_table(spark, rows, schema)


def test_gain_ratios_are_accurate_to_twelve_decimal_places(patterns):
    scores = score_counts(pattern_counts(patterns, ["name"]), ["name"]).collect()
    assert len(scores) == 2 * len(CASES)
    for row in scores:
        assert row.gain_ratio == pytest.approx(
            exact_gain_ratio(CASES[row.name], row.attr), abs=1e-12
        )
        assert 0 <= row.gain <= min(row.entropy, row.split_info)


def test_task_local_and_distributed_training_build_same_tree(patterns, settings):
    task_local_nodes = grow_tree(patterns, ["name"]).collect()
    settings({TASK_CELLS_SETTING: "0"})
    assert_same_rows(grow_tree(patterns, ["name"]), task_local_nodes)
    for root in (node for node in task_local_nodes if node.depth == 0):
        scores = (
            (round(exact_gain_ratio(CASES[root.name], attr), 9), attr)
            for attr in (0, 1)
        )
        assert root.split_attr == max(scores)[1]


@pytest.mark.parametrize("task_cells", ["0", "2000000"])
def test_rare_class_gets_own_interval_under_extreme_imbalance(
    spark, settings, task_cells
):
    settings({TASK_CELLS_SETTING: task_cells})
    class_counts = {a: [("a", n), ("b", n // 3), ("c", 9)] for a, n in enumerate(SIZES)}
    cells = [
        (a, float(x), *entry)
        for a, counts in class_counts.items()
        for x, entry in enumerate(counts)
    ]
    schema = "attr int, x double, class_label string, n_rows bigint"
    bins = discretize_cells(literal_table(spark, cells, schema)).collect()
    assert Counter(
        (row.attr, row.bin_no, row.label, row.n_rows) for row in bins
    ) == Counter(cells)
