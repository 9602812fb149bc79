"""Tests for attribute scoring and reshaping on the textbook weather dataset."""

from __future__ import annotations

import pytest

import gaintree
from tests.compare import assert_same_rows

FEATURES = ["outlook", "temperature", "humidity", "wind"]


def test_class_entropy(weather):
    assert gaintree.class_entropy(weather, "play").first() == pytest.approx(
        (14, 2, 0.940286)
    )


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (gaintree.information_gain, [0.246750, 0.029223, 0.151836, 0.048127]),
        (gaintree.split_info, [1.577406, 1.556657, 1.0, 0.985228]),
        (gaintree.gain_ratio, [0.156428, 0.018773, 0.151836, 0.048849]),
    ],
)
def test_textbook_scores(weather, operator, expected):
    scores = [
        score for _, score in sorted(operator(weather, FEATURES, "play").collect())
    ]
    assert scores == pytest.approx(expected, abs=1e-6)


def test_scores_are_invariant_to_repartitioning_and_dataset_duplication(weather):
    duplicated_df = weather.union(weather).repartition(5)
    assert_same_rows(
        *(gaintree.gain_ratio(df, FEATURES, "play") for df in (weather, duplicated_df))
    )


def test_constant_attribute_has_null_gain_ratio_and_is_never_selected(weather):
    df = weather.selectExpr("*", "'x' AS constant")
    assert gaintree.gain_ratio(df, ["constant"], "play").collect() == [(0, None)]
    assert (
        gaintree.best_attribute(df, ["wind", "constant"], "play").first().best_attr == 0
    )
    assert gaintree.best_attribute(df, ["constant"], "play").first().best_attr is None


def test_pivot_inverts_melt_with_duplicate_cells(weather):
    melted_df = gaintree.melt_attributes(weather, FEATURES, "play", ["row_id"])
    pivoted_df = gaintree.pivot_attributes(
        melted_df.union(melted_df), ["row_id"], FEATURES
    )
    assert_same_rows(
        pivoted_df.drop("n_cells"), weather.select("row_id", *FEATURES, "play")
    )


def test_split_rows_keeps_listed_branches_and_drops_split_attribute(weather):
    df = weather.selectExpr("nullif(outlook, 'rain') AS outlook", "play")
    split_df = gaintree.split_rows(df, "outlook", ["overcast", None])
    assert split_df.columns == ["play", "branch"]
    assert_same_rows(split_df.groupBy("branch").count(), [("overcast", 4), ("?", 5)])


def test_numeric_columns_skips_nulls(weather):
    df = weather.selectExpr("nullif(temp_f, 85) AS a", "wind AS b", "NULL AS c")
    expected = [(0, 13, 13, True), (1, 14, 0, False), (2, 0, 0, False)]
    assert_same_rows(gaintree.numeric_columns(df, ["a", "b", "c"]), expected)
