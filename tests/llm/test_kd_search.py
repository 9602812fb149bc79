"""Tests for top-k vector search against a brute-force reference."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from gaintree.llm import kd_search, queries, queries_sql
from gaintree.llm.kd_search import KdTree, quantize, top_k
from gaintree.operators.staging import literal_table
from tests.compare import assert_same_rows
from tests.llm.rows import add_conflicting_columns

SCHEMA = "vec_id long, embedding array<long>"


def brute_force_knn(rows, query_rows, k):
    def distinct_valid_vectors(records):
        return {
            (i, tuple(v)) for i, v in records if None not in (i, v) and None not in v
        }

    def clamped_dot_product(a, b):
        return max(
            -(2**63), min(2**63 - 1, sum(x * y for x, y in zip(a, b, strict=False)))
        )

    for query_id, query in distinct_valid_vectors(query_rows):
        ranked = sorted(
            (-clamped_dot_product(query, v), i)
            for i, v in distinct_valid_vectors(rows)
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("width", [2, 16])
def test_top_k_matches_brute_force_across_shards_and_blocks(spark, width):
    points = np.random.default_rng(width).integers(-4, 5, (400, width)).tolist()
    rows = [
        (i - 50, points[0] if i % 3 == 0 else point) for i, point in enumerate(points)
    ]
    rows += [
        (1000, None),
        (1005, [1, None]),
        (None, [9]),
        (1010, []),
        (1015, [3]),
        *rows[:20],
    ]
    vectors = add_conflicting_columns(literal_table(spark, rows, SCHEMA))
    query_vectors = vectors.where("vec_id % 5 = 0")
    result_df = top_k(
        vectors, query_vectors, 7, shard_rows=90, block_rows=30, leaf_rows=8
    )
    assert_same_rows(
        result_df,
        brute_force_knn(rows, [row for row in rows if (row[0] or 0) % 5 == 0], 7),
    )


def test_shuffle_size_per_wave_is_bounded_regardless_of_tile_count(spark, monkeypatch):
    rows = list(
        enumerate(np.random.default_rng(0).integers(-50, 50, (600, 8)).tolist())
    )
    vectors = literal_table(spark, rows, SCHEMA)
    original_tiles = kd_search._tiles
    shuffle_row_counts = []

    def tiles_spy(*args):
        sides = original_tiles(*args)
        shuffle_row_counts.append(sum(side.count() for side in sides))
        return sides

    monkeypatch.setattr(kd_search, "_tiles", tiles_spy)
    result_df = top_k(
        vectors, vectors.where("vec_id % 10 = 0"), 3, shard_rows=61, block_rows=5
    )
    assert_same_rows(result_df, brute_force_knn(rows, rows[::10], 3))
    assert max(shuffle_row_counts) <= 3 * 660 < sum(shuffle_row_counts) / 4


def test_top_k_handles_few_candidates_and_scores_beyond_double_precision(spark):
    rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1, 2]),
        (3, [2**30 + 1, 3]),
        (4, [-(2**62), 0]),
    ]
    vectors = literal_table(spark, rows, SCHEMA)
    assert_same_rows(top_k(vectors, vectors, 20), brute_force_knn(rows, rows, 20))
    assert top_k(vectors.limit(0), vectors, 20).collect() == []
    assert top_k(vectors, vectors.limit(0), 20).collect() == []


def test_search_prunes_by_score_lower_bound_from_another_shard():
    tree = KdTree(np.arange(100), np.arange(100.0)[:, None], leaf_rows=4)
    query_indices, ids, _ = tree.search(np.ones((2, 1)), np.array([98.0, 100.0]), k=5)
    assert sorted(zip(query_indices, ids, strict=True)) == [(0, 98), (0, 99)]


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.01], [float("nan")], [float("-inf")], [1.0, None], None]
    df = literal_table(spark, [[vector] for vector in vectors], "v array<float>")
    quantized = df.select(quantize(col("v"), 64)).collect()
    assert [row[0] for row in quantized] == [[32, -1], None, None, None, None]


def test_nearest_embeddings_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'")
    expected = conn.sql(queries_sql.NEAREST_EMBEDDINGS).fetchall()
    assert_same_rows(queries.nearest_embeddings(spark, str(data_dir)), expected)
