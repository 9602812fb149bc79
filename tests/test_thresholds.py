"""Tests for split threshold selection on numeric attributes."""

from __future__ import annotations

import math
import random

import pytest

import gaintree
from gaintree.cluster import TASK_CELLS_SETTING
from gaintree.operators.intervals import multiway_intervals
from gaintree.operators.ranges import assign_ranges
from gaintree.operators.staging import literal_table
from gaintree.operators.sweep import best_cuts
from tests.brute import learning as ml
from tests.compare import assert_same_rows

CELLS_SCHEMA = "attr int, x double, class_label string, n_rows bigint"


def test_textbook_candidate_and_best_thresholds(weather):
    candidates_df = gaintree.candidate_thresholds(weather, ["humidity_pct"])
    expected = [67.5, 72.5, 77.5, 82.5, 85.5, 88.0, 90.5, 93.0, 95.5]
    assert sorted(row.threshold for row in candidates_df.collect()) == expected

    best = sorted(
        gaintree.best_threshold(weather, ["temp_f", "humidity_pct"], "play").collect()
    )
    assert [row.threshold for row in best] == [84.0, 82.5]
    assert [row.gain_ratio for row in best] == pytest.approx(
        [0.305471, 0.151836], abs=1e-6
    )


def test_fit_uses_gain_ratio_prefers_higher_threshold_on_ties_and_skips_constants(
    spark,
):
    columns = {
        "by_ratio": ["1", "2", "3", "4", "5"],
        "tied": [None, "1", "2", "3", None],
        "spellings": ["1", "1.0", "2", None, None],
        "constant": ["7", "7", "7", "NaN", None],
    }
    schema = ", ".join(f"{name} string" for name in [*columns, "y"])
    df = literal_table(spark, zip(*columns.values(), "aabab", strict=True), schema)
    thresholds = gaintree.fit_thresholds(df, list(columns), "y")
    assert thresholds == {
        "by_ratio": 4.5,
        "tied": 2.5,
        "spellings": 1.5,
        "constant": None,
    }


def test_binarize_maps_threshold_to_lower_bin_and_non_finite_values_to_null(spark):
    values = [2.5, 2.6, None, math.nan, math.inf]
    df = literal_table(
        spark, zip(values, values, strict=True), "x double, uncut double"
    )
    expected = [("<2.5", "2.5"), (">2.5", "2.6"), *[(None, None)] * 3]
    assert gaintree.binarize(df, {"x": 2.5, "uncut": None}).collect() == expected


@pytest.mark.parametrize(
    ("criterion", "measure"), [("gain_ratio", "ratio"), ("gain", "gain")]
)
def test_range_pruning_preserves_best_split(spark, criterion, measure):
    rng = random.Random(3)
    columns = {}
    for attr in range(150):
        n_classes, noise = rng.choice([1, 2, 3, 40]), rng.random()
        values = [float(rng.randrange(100)) for _ in range(rng.choice([2, 6, 30, 200]))]
        columns[attr] = [
            (
                None if rng.random() < attr % 3 / 10 else x,
                str(
                    rng.randrange(n_classes)
                    if rng.random() < noise
                    else int(x / 37) % n_classes
                ),
            )
            for x in values
        ]
    cells = [
        (attr, x, label, 1) for attr, points in columns.items() for x, label in points
    ]
    ranged_cells = assign_ranges(
        literal_table(spark, cells, CELLS_SCHEMA), range(0, 100, 7)
    )
    expected = [
        (attr, split.threshold, split.score.gain, split.score.ratio)
        for attr, points in columns.items()
        if (split := ml.best_cut(points, measure, missing_branch=True))
    ]
    actual = best_cuts(ranged_cells, ["attr"], criterion).select(
        "attr", "threshold", "gain", "gain_ratio"
    )
    assert_same_rows(actual, expected)


def test_unbalanced_split_score_is_numerically_stable_with_trillions_of_rows(spark):
    cells = [(0, float(x), label, 10**11 + x) for x in range(50) for label in "ab"]
    ranged_cells = assign_ranges(
        literal_table(spark, [*cells, (0, 60.0, "rare", 1)], CELLS_SCHEMA), range(50)
    )
    best = best_cuts(ranged_cells, ["attr"]).first()
    assert (best.threshold, best.n_right) == (54.5, 1)
    assert best.gain_ratio == pytest.approx(1, abs=1e-4)


def test_separator_splits_adjacent_doubles(spark):
    low = math.nextafter(1.0, 2)
    cells_df = literal_table(
        spark, [(0, low, "a", 1), (0, math.nextafter(low, 2), "b", 1)], CELLS_SCHEMA
    )
    best = best_cuts(assign_ranges(cells_df, []), ["attr"]).first()
    assert best.separator == low < best.threshold


@pytest.mark.parametrize("task_cells", ["0", "1000000"], ids=["aggregated", "in tasks"])
def test_multiway_splitting_stops_when_gain_is_insufficient(
    spark, settings, task_cells
):
    settings({TASK_CELLS_SETTING: task_cells})
    rng = random.Random(4)
    labels = rng.choices("abcd", k=60)
    # Increase the noise per column to cover informative, borderline and uninformative splits.
    columns = {
        f"x{step}": [round(rng.gauss(ord(label), step / 20), 1) for label in labels]
        for step in range(40)
    }
    schema = ", ".join([*(f"{name} double" for name in columns), "y string"])
    df = literal_table(spark, zip(*columns.values(), labels, strict=True), schema)
    expected = [
        (attr, bin_no, *interval)
        for attr, values in enumerate(columns.values())
        for bin_no, interval in enumerate(
            ml.intervals(list(zip(values, labels, strict=True)))
        )
    ]
    assert_same_rows(multiway_intervals(df, list(columns), "y"), expected)
