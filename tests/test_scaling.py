"""Tests for scalability and fault tolerance, which matter only on large inputs and real clusters."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

import gaintree
from gaintree.cluster import (
    BROADCAST_SETTING,
    CHECKPOINT_SETTING,
    TASK_CELLS_SETTING,
    ensure_checkpoint_dir,
)
from gaintree.operators import growth
from gaintree.operators.joins import apply_per_distinct_key
from gaintree.operators.matching import RuleMatcher
from gaintree.operators.reshape import to_patterns
from gaintree.operators.staging import checkpoint, materialize
from gaintree.plans import attributes, rules
from gaintree.sources.folders import exists, scratch_scope
from tests.compare import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_gain_ratios_use_single_pruned_scan_without_joins(spark, odd_dir, plan_of):
    plan = plan_of(attributes.attribute_gain_ratios(spark, odd_dir))
    assert (
        plan.count("ReadSchema") == 1 and "PushedFilters: [IsNotNull(outcome)]" in plan
    )
    assert not any(term in plan for term in ("remarks", "Join", "Python"))


def test_rules_are_matched_by_hash_join(spark, odd_dir, plan_of):
    plan = plan_of(rules.audit_rule_books(spark, odd_dir))
    assert (
        "BroadcastHashJoin" in plan
        and "NestedLoop" not in plan
        and "Cartesian" not in plan
    )


def test_small_tree_classifies_without_shuffle(weather, tmp_path, plan_of):
    model = gaintree.TreeModel.fit(weather, ["outlook", "wind"], "play").save(
        str(tmp_path)
    )
    plan = plan_of(model.classify(weather))
    assert "hashpartitioning" not in plan and "NestedLoop" not in plan


def test_broadcasts_only_tables_known_to_be_small(spark, settings, plan_of):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_SETTING: "5000"})
    df = spark.range(50)
    narrow, wide = (checkpoint(df.withColumn("text", lit("x" * n))) for n in (1, 1000))
    assert "Broadcast" in plan_of(df.join(narrow.lookup(), "id"))
    assert "Broadcast" not in plan_of(df.join(wide.lookup(), "id"))
    assert "Broadcast" not in plan_of(df.join(materialize(df).lookup(), "id"))


def test_uses_shuffle_join_when_rules_exceed_broadcast_limit(spark, settings, plan_of):
    settings({BROADCAST_SETTING: "0"})
    conditions = "array(struct(0 AS attr, string(id) AS attr_value)) AS conditions"
    matcher = RuleMatcher(
        spark.range(5).selectExpr(conditions), {0: expr("string(id)")}
    )
    matched_df = matcher.matches(spark.range(50))
    assert "Broadcast" not in plan_of(matched_df) and matched_df.count() == 5


def test_large_lookup_is_not_broadcast_even_if_highly_compressible(
    spark, settings, plan_of
):
    settings({BROADCAST_SETTING: "5000"})
    long_text = lit("x" * 1000)
    result_df = apply_per_distinct_key(
        spark.range(50), "id", lambda df: df.withColumn("y", long_text)
    )
    assert "SortMergeJoin" in plan_of(result_df) and result_df.count() == 50


def test_subtree_tasks_respect_node_size_limit(spark, settings, monkeypatch):
    settings({TASK_CELLS_SETTING: "400"})
    original_finish = growth.finish_subtrees

    def finish_with_size_check(batch, **kwargs):
        node_sizes = batch.group_by(["tree", "node"]).aggregate([([], "count_all")])[
            "count_all"
        ]
        if max(node_sizes.to_pylist()) > 100:
            raise ValueError("too many patterns in one node")
        return original_finish(batch, **kwargs)

    monkeypatch.setattr(growth, "finish_subtrees", finish_with_size_check)
    df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 0, id % 40) AS tree",
        *(f"pmod(hash(id, {seed}), 12) AS a{seed}" for seed in range(3)),
        "pmod(hash(id), 2) AS y",
    )
    nodes_df = growth.grow_tree(
        to_patterns(df, ["a0", "a1", "a2"], "y", ["tree"]), ["tree"]
    )
    assert nodes_df.where("stop IS NOT NULL").agg(F.sum("n_rows")).first()[0] == 6000


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert [ensure_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3)).df
    with scratch_scope():
        scratch_files = materialize(outer_df).df.inputFiles()
    assert scratch_files and not any(exists(spark, path) for path in scratch_files)
    assert outer_df.count() == 3


def test_hot_keys_bypass_shuffle_join_with_large_lookup(spark, settings):
    settings(
        {
            BROADCAST_SETTING: "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(9000, numPartitions=6).selectExpr("if(id % 2 = 0, 0, id) AS key")
    result_df = apply_per_distinct_key(
        df, "key", lambda keys_df: keys_df.selectExpr("*", "-key AS x")
    )
    partition_sizes = (
        result_df.where("key + x = 0").groupBy(spark_partition_id()).count().collect()
    )
    assert (
        sum(n for _, n in partition_sizes) == 9000
        and max(n for _, n in partition_sizes) < 1500
    )


def test_task_retries_do_not_drop_or_duplicate_rows(spark, monkeypatch):
    def fail_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    def flaky_scan(batches):
        yield from batches
        fail_first_attempt()

    def flaky_finish(batch, original_finish=growth.finish_subtrees, **kwargs):
        fail_first_attempt()
        return original_finish(batch, **kwargs)

    def train(df):
        train_df = gaintree.numbered_holdout(df, ["a", "id"]).where("subset = 'train'")
        return gaintree.fit_tree(train_df, ["a", "b"], "y").collect()

    columns = ["id", "id % 9 AS a", "id % 7 AS b", "pmod(hash(id), 3) AS y"]
    df = spark.range(900, numPartitions=2).selectExpr(*columns)
    expected = train(df)
    monkeypatch.setattr(growth, "finish_subtrees", flaky_finish)
    assert_same_rows(train(df.mapInArrow(flaky_scan, df.schema)), expected)
