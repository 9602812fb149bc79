"""Tests for model persistence and the clustered tables used by incremental jobs."""

from __future__ import annotations

from dataclasses import replace

import pytest

from gaintree import TreeModel, model
from gaintree.sources.keyed import BatchLog, key_ranges, write_clustered
from tests.compare import assert_same_rows


@pytest.fixture
def stored(weather, tmp_path):
    return TreeModel.fit(weather, ["outlook", "temp_f"], "play", ["temp_f"]).save(
        str(tmp_path)
    )


def test_model_can_overwrite_its_own_path(stored, tmp_path):
    rules = stored.rules().collect()
    assert_same_rows(stored.save(str(tmp_path)).rules(), rules)


def test_crash_between_writes_preserves_previous_model(
    spark, stored, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("made-up crash")

    monkeypatch.setattr(model, "write_attributes", fail)
    with pytest.raises(OSError, match="made-up crash"):
        replace(stored, nodes=stored.nodes.limit(1), thresholds={"temp_f": 0.0}).save(
            str(tmp_path)
        )
    loaded = TreeModel.load(spark, str(tmp_path))
    assert loaded.thresholds == stored.thresholds == {"temp_f": 84.0}
    assert_same_rows(loaded.nodes, stored.nodes)


def test_key_ranges_enable_data_skipping_on_clustered_table(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxRecordsPerFile": "1000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    unsorted_df = spark.range(50_000).selectExpr("id * 7919 % 50000 AS claim_id")
    clustered_df = write_clustered(unsorted_df, str(tmp_path), ["claim_id"])
    batch_df = spark.range(3).selectExpr("17 + id * 20000 AS claim_id")
    matched_df = clustered_df.where(key_ranges(batch_df, "claim_id"))
    assert_same_rows(matched_df, batch_df)
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 3000
    assert clustered_df.where(key_ranges(batch_df.limit(0), "claim_id")).isEmpty()


def test_batch_log_compacts_batches_and_appends_idempotently(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), spark.range(0).schema, ["id"])
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        log.append(batch_id, spark.range(batch_id, batch_id + 1))
    assert log.n_batches() == 5
    for batch_id in range(6):
        assert_same_rows(log.before(batch_id), [(i,) for i in range(batch_id)])
    assert len({path.rpartition("/")[0] for path in log.before(5).inputFiles()}) == 2
