"""Tests that corpus operators return the same results after losing shuffle output mid-run."""

from __future__ import annotations

import pytest

from gaintree.llm import queries
from tests.compare import assert_same_rows
from tests.faults import run_with_shuffle_loss

SHUFFLE_QUERIES = [
    queries.source_mix,
    queries.nearest_embeddings,
    queries.duplicate_documents,
    queries.duplicate_embeddings,
]


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, data_root, settings, query
):
    settings(
        {
            "spark.sql.shuffle.partitions": "6",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )

    def run_query():
        return query(spark, str(data_root / "sf0.001")).collect()

    assert_same_rows(run_with_shuffle_loss(spark, run_query), run_query())
