"""Tests that approximate plans stay within their error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest

from gaintree.plans.attributes import sampled_attribute_gains
from gaintree.plans.cuts import approx_threshold_scores
from gaintree.plans.datasets import approx_field_cardinality
from tests.brute import learning as ml
from tests.brute.tables import NUMERIC_ATTRS, load
from tests.brute.text_jobs import fields_by_position
from tests.compare import assert_same_rows


@pytest.fixture(params=["odd", "empty", "sf0.01"])
def folder(request, odd_dir, empty_dir, data_root):
    return {"odd": odd_dir, "empty": empty_dir}.get(
        request.param, str(data_root / request.param)
    )


def test_percentile_thresholds_have_bounded_rank_error_and_exact_scores(spark, folder):
    rows_by_attr = ml.group_by(
        sorted(approx_threshold_scores(spark, folder).collect()), lambda row: row.attr
    )
    for attr in NUMERIC_ATTRS:
        column = ml.column(load(folder).mixed_examples, attr)
        points = sorted(point for point in column if ml.is_finite(point[0]))
        values, n, rows = (
            [x for x, _ in points],
            len(points),
            rows_by_attr.get(attr, []),
        )
        assert [row.pct for row in rows] == (list(range(1, 100)) if n else [])
        assert [row.threshold for row in rows] == sorted(row.threshold for row in rows)
        for row in rows:
            n_below = bisect_left(values, row.threshold)
            n_left = bisect_right(values, row.threshold)
            assert n_below < n_left == row.n_left and row.n_rows == n
            assert n_below - 1 - n / 1000 <= row.pct / 100 * n <= n_left + 1 + n / 1000
            score = ml.score_branches(
                [ml.classes(points[:n_left]), ml.classes(points[n_left:])]
            )
            assert row.gain_ratio == pytest.approx(score.ratio, abs=1e-9)
        scored = sorted(
            (round(r.gain_ratio, 9), r.pct) for r in rows if r.gain_ratio is not None
        )
        assert [row.pct for row in rows if row.is_best] == [
            pct for _, pct in scored[-1:]
        ]


def test_cardinalities_are_within_five_percent(spark, folder):
    estimates = {
        row[:2]: row for row in approx_field_cardinality(spark, folder).collect()
    }
    for entry, attr, cells in fields_by_position(load(folder)):
        row, exact = estimates.pop((entry.dataset, attr)), len(
            {text for text, _ in cells}
        )
        assert row.n_rows == len(cells)
        assert abs(row.n_values - exact) <= max(2, exact * 0.05)
        assert row.id_like == (row.n_values > row.n_rows / 2)
    assert not estimates


def test_sampled_gains_are_deterministic_and_within_error_bounds(spark, folder):
    examples = load(folder).examples
    rows = sampled_attribute_gains(spark, folder).collect()
    assert_same_rows(sampled_attribute_gains(spark, folder), rows)
    assert sorted(row.attr for row in rows) == list(range(7))
    (sample_size,) = {row.n_sample for row in rows}
    assert abs(sample_size - len(examples) / 10) <= 2 * math.sqrt(len(examples)) + 1
    for row in rows:
        if sample_size == 0:
            assert row.gain is None
        else:
            exact = ml.score(examples, row.attr)
            bias = 2 * exact.n_values * len(ml.classes(examples)) / sample_size
            assert (
                abs(row.gain - exact.gain)
                <= 8 * math.sqrt(exact.gain / sample_size) + bias
            )


def test_sample_does_not_depend_on_file_splits(spark, settings, data_root, tmp_path):
    claims = pq.read_table(data_root / "sf0.01/claims.parquet")
    pq.write_table(claims, tmp_path / "claims.parquet", row_group_size=1000)
    expected = sampled_attribute_gains(spark, str(tmp_path)).collect()
    settings({"spark.sql.files.maxPartitionBytes": "100k"})
    assert_same_rows(sampled_attribute_gains(spark, str(tmp_path)), expected)
