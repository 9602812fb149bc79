"""Tests for loading claims and merging reviews without redundant shuffles."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from gaintree.cluster import BROADCAST_SETTING
from gaintree.jobs import reviews as job
from gaintree.operators.staging import literal_table
from gaintree.sources import keyed
from tests.compare import assert_same_rows

CLAIMS = [(1, "a", "x"), (1, "a", "x"), (2, None, None), (3, "c", "x"), (4, "d", "x")]
CLAIMS += [(None, "e", "x")] * 2
OPEN_CLAIMS = [(1, "open"), (5, "f"), (5, "f"), (6, "g"), (None, "h")]
REVIEWS = [
    (1, 1, 0, "decide", "y"),
    (2, 3, 0, "withdraw", None),
    (3, 5, 0, "decide", "y"),
    (4, 9, 0, "decide", "y"),
    (6, 2, 0, "decide", None),
] * 2


def run_merge_reviews(spark, output_dir):
    schema = "review_id long, claim_id long, reviewed_at long, review_kind string, outcome string"
    return job.merge_reviews(
        literal_table(spark, CLAIMS, "claim_id long, cause string, outcome string"),
        literal_table(spark, OPEN_CLAIMS, "claim_id long, cause string"),
        literal_table(spark, REVIEWS, schema),
        str(output_dir),
        "first",
    )


@pytest.mark.parametrize("limits", [{}, {BROADCAST_SETTING: "0"}])
def test_deduplicates_rows_with_null_and_duplicate_ids(
    spark, settings, tmp_path, limits
):
    settings(limits)
    assert_same_rows(
        run_merge_reviews(spark, tmp_path),
        [
            (1, "a", "y", 1, "updated"),
            (2, None, None, None, "kept"),
            (4, "d", "x", None, "kept"),
            (5, "f", "y", 3, "inserted"),
            (None, "e", "x", None, "kept"),
        ],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "review_id", "reason"
    )
    assert_same_rows(rejected_df, [(4, "unknown_claim"), (6, "invalid")])


def test_unreviewed_ids_are_filtered_before_review_validation(
    spark, tmp_path, monkeypatch
):
    captured_ids = set()
    original_rejected_reviews = job.rejected_reviews

    def spy_rejected_reviews(reviews, known_ids):
        captured_ids.update(row.claim_id for row in known_ids.collect())
        return original_rejected_reviews(reviews, known_ids)

    monkeypatch.setattr(job, "rejected_reviews", spy_rejected_reviews)
    monkeypatch.setattr(job, "key_ranges", lambda *_: lit(True))
    run_merge_reviews(spark, tmp_path)
    assert captured_ids == {1, 3, 5}


def count_shuffle_records(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffle_records(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffle_records(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    n_written = metric.get().value() if metric.isDefined() else 0
    return n_written + sum(
        count_shuffle_records(children.apply(i)) for i in range(children.size())
    )


@pytest.mark.parametrize("hot_id", ["7", "NULL"])
def test_rows_are_shuffled_once_and_hot_keys_are_deduplicated_map_side(spark, hot_id):
    df = spark.range(5000).selectExpr(
        f"if(id % 5 = 2, {hot_id}, id) AS claim_id", "'a' AS cause"
    )
    deduplicated_df = keyed.deduplicate_by_key(df, "claim_id").orderBy("claim_id")
    assert_same_rows(deduplicated_df.collect(), df.distinct())
    assert (
        4001
        <= count_shuffle_records(deduplicated_df._jdf.queryExecution().executedPlan())
        < 4050
    )
