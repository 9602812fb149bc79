"""Tests for row indexing and the train/test split."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

import gaintree
from gaintree.operators.holdout import (
    holdout_with_keys,
    lexicographic_index,
    training_size,
)
from tests.compare import assert_same_rows


def test_training_size():
    sizes = {0: 0, 1: 0, 2: 1, 3: 2, 4: 2, 14: 9, 15_000: 10_000}
    assert {n: training_size(n) for n in sizes} == sizes


@pytest.mark.parametrize("n", [1, 10, 11, 100, 1234])
def test_lexicographic_index_matches_string_sort(spark, n):
    indexed_df = spark.range(n).select(lexicographic_index(col("id"), n), "id")
    assert_same_rows(indexed_df, enumerate(sorted(range(n), key=str)))


@pytest.mark.parametrize(
    ("n", "key"),
    [
        (1, "id"),
        (4, "id"),
        (14, "string(id)"),
        (5000, "-id"),
        (5000, "if(id % 5 = 0, id, NULL)"),
        (5000, "if(id % 2 = 0, id, double('NaN'))"),
        (5000, "9000000000000000000 + id"),
    ],
)
def test_holdout_split_with_partial_sort_matches_full_sort(spark, n, key):
    df = spark.range(n, numPartitions=3).selectExpr(f"{key} AS key", "id")
    sorted_ids = [row.id for row in df.orderBy("key", "id").collect()]
    subsets = ["train" if index < training_size(n) else "test" for index in range(n)]
    expected = zip(sorted_ids, subsets, strict=True)
    assert_same_rows(
        gaintree.holdout_split(df, ["key", "id"]).select("id", "subset"), expected
    )


@pytest.mark.parametrize(
    ("n", "key"),
    [(1, "id"), (14, "-id"), (14, "id div 4"), (14, "if(id < 12, NULL, id)")],
)
def test_full_rows_are_assigned_to_same_subset_as_their_keys(spark, n, key):
    df = spark.range(n, numPartitions=3).selectExpr(f"{key} AS `sort.key`", "id")
    split_df, keys_df = holdout_with_keys(df, ["sort.key"], from_scan=True)
    sorted_keys = [row[0] for row in df.orderBy("`sort.key`").collect()]
    subsets = ["train" if index < training_size(n) else "test" for index in range(n)]
    assert_same_rows(keys_df, zip(sorted_keys, range(n), subsets, strict=True))
    rows = split_df.collect()
    assert_same_rows(
        [(row[0], row.subset) for row in rows], zip(sorted_keys, subsets, strict=True)
    )
    assert sorted(row.id for row in rows) == list(range(n))


@pytest.mark.parametrize(("n_partitions", "from_scan"), [(8, False), (1, True)])
def test_duplicate_rows_are_indexed_across_multiple_tasks(
    spark, n_partitions, from_scan
):
    duplicates_df = spark.range(40_000, numPartitions=n_partitions).selectExpr(
        "if(id < 0, id, 7) AS key"
    )
    indexed_df = gaintree.index_rows(duplicates_df, ["key"], from_scan)
    assert sorted(row.row_index for row in indexed_df.collect()) == list(range(40_000))
    assert len(indexed_df.inputFiles()) >= 3
