"""Tests that losing shuffle output mid-run does not change row indices, thresholds or trees."""

from __future__ import annotations

import pytest

from gaintree.cluster import TASK_CELLS_SETTING
from gaintree.plans import cuts, reshaping, trees
from tests.compare import assert_same_rows
from tests.faults import run_with_shuffle_loss


@pytest.mark.parametrize(
    "plan", [reshaping.holdout_split, cuts.best_thresholds, trees.fit_tree_limited]
)
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, data_root, settings, plan
):
    settings(
        {
            TASK_CELLS_SETTING: "0",
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )

    def run_plan():
        return plan(spark, str(data_root / "sf0.001")).collect()

    assert_same_rows(run_with_shuffle_loss(spark, run_plan), run_plan())
