"""Test connected components, skew-resistant lookup joins and balanced training samples."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from gaintree.llm.components import connected_components
from gaintree.llm.tables import Lookup
from gaintree.llm.training import balanced_sample
from gaintree.operators.staging import literal_table
from tests.compare import assert_same_rows
from tests.llm.rows import find_connected_components


@pytest.mark.parametrize("task_links", [0, 100_000])
def test_connected_components_on_long_path_and_star_graphs(spark, task_links):
    shuffled = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *pairwise(shuffled),
        *pairwise(range(100, 300)),
        *((999, i) for i in range(300, 1000)),
    ]
    edges_df = literal_table(spark, edges + edges[:9], "a long, b long")
    components_df = connected_components(edges_df, task_links)
    assert_same_rows(
        components_df, find_connected_components(range(-100, 1000), edges).items()
    )


def test_lookup_distributes_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    settings({"spark.sql.shuffle.partitions": "16"})
    skewed_df = spark.range(8000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup = Lookup(
        skewed_df.where("key != 1").groupBy("key").agg(count("*").alias("n_uses"))
    )
    joined_df = lookup.attach(skewed_df, col("key"), col("id"), "left", copies="n_uses")
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row.copies for row in rows) == {4000: 4000, 1: 3999, None: 1}
    assert max(Counter(row.task for row in rows).values()) < 1500


def test_sample_is_bounded_balanced_and_deterministic(spark):
    df = spark.range(20_000).selectExpr("id", "nullif(least(id % 50, 2), 0) AS label")
    sample = balanced_sample(df, 400, "id").collect()
    class_counts = Counter(row.label for row in sample)
    assert (
        len(sample) <= 400
        and set(class_counts) == {1, 2}
        and min(class_counts.values()) > 150
    )
    assert balanced_sample(df.repartition(7), 400, "id").collect() == sample
