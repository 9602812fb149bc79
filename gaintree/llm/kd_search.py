"""Exact top-k inner-product search with one KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
searches one shard for one block. A block searches the shards in waves, starting with a single
shard. The k-th best score so far becomes the next wave's lower bound, which prunes the trees early
and limits the number of hits. Each wave shuffles only a small multiple of the input, and its shuffle
files are removed once its result is materialized.

Bounding boxes prune well on clustered or low-dimensional vectors. On uniformly distributed
high-dimensional vectors no exact method can prune much, and the search costs one inner product per
(query, vector) pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from gaintree.cluster import get_parallelism
from gaintree.functions.values import column
from gaintree.llm.batches import to_padded_matrix
from gaintree.llm.columns import is_finite_vector
from gaintree.llm.tables import stage
from gaintree.operators.staging import StagedFrame

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_HITS_SCHEMA = "query_key long, query_id long, vec_id long, score long"
_WAVE_GROWTH = 8
_COPIES_PER_WAVE = 3


class KdTree:
    """A balanced KD-tree with tight bounding boxes; node ``i`` has children ``2i+1`` and ``2i+2``.

    Points are ranked by ``score * n + priority``, where the smallest id has the highest priority.
    This single sort key orders by score and breaks ties, so duplicate points are pruned normally.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> None:
        descending = np.argsort(ids)[::-1]
        self._ids = ids[descending]
        points = points[descending]
        order, offsets, boxes = np.arange(len(ids)), [0, len(ids)], []
        while True:
            is_leaf_level = max(np.diff(offsets)) <= max(leaf_rows, 2)
            for start, end in pairwise(offsets):
                members = order[start:end]
                node_points = points[members]
                low = node_points.min(axis=0)
                high = node_points.max(axis=0)
                boxes.append((low, high, members.max(), slice(start, end)))
                if not is_leaf_level:
                    split_values = node_points[:, np.argmax(high - low)]
                    order[start:end] = members[
                        np.argpartition(split_values, len(members) // 2)
                    ]
            if is_leaf_level:
                break
            offsets = sorted(
                offsets + [(start + end) // 2 for start, end in pairwise(offsets)]
            )
        self._boxes = boxes
        self._priority = order
        self._points = points[order]

    def search(
        self, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, id, score) for each query's top ``k`` points meeting its min score.

        All queries run best-first search in lockstep. Each expands the node in its frontier with
        the highest upper bound, and stops once that bound cannot beat its k-th best point.
        """
        n = len(self._ids)
        first_leaf = len(self._boxes) // 2
        cutoffs = (min_scores * n - 1)[:, None]
        best = np.repeat(cutoffs, k, axis=1)
        frontier = np.full((len(queries), len(self._boxes)), -np.inf, queries.dtype)
        frontier[:, 0] = np.inf
        positive_part = np.maximum(queries, 0)
        negative_part = np.minimum(queries, 0)
        active = np.arange(len(queries))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            can_improve = frontier[active, nodes] > best[active, 0]
            active = active[can_improve]
            nodes = nodes[can_improve]
            frontier[active, nodes] = -np.inf
            for node in np.unique(nodes):
                query_idx = active[nodes == node]
                if node >= first_leaf:
                    rows = self._boxes[node][-1]
                    ranks = (
                        queries[query_idx] @ self._points[rows].T * n
                        + self._priority[rows]
                    )
                    best[query_idx] = np.partition(
                        np.hstack([best[query_idx], ranks]), -k, axis=1
                    )[:, -k:]
                    continue
                for child in (2 * node + 1, 2 * node + 2):
                    low, high, priority, _ = self._boxes[child]
                    upper_bound = (
                        positive_part[query_idx] @ high + negative_part[query_idx] @ low
                    )
                    frontier[query_idx, child] = upper_bound * n + int(priority)
        query_idx, hit_idx = np.nonzero(best > cutoffs)
        ranks = best[query_idx, hit_idx]
        return query_idx, self._ids[(ranks % n).astype(np.int64)], ranks // n


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null unless all components are finite."""
    scaled = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite_vector(vector), scaled)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own: bool = True,
    shard_rows: int = 32768,
    block_rows: int = 8192,
    leaf_rows: int = 512,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` highest inner products.

    Both DataFrames must have integer ids and integer vectors; see :func:`quantize`. Ties go to the
    smaller id, and a query with fewer than ``k`` candidates returns all of them. With
    ``exclude_own``, the row with the same id as the query is excluded.

    Rows with a null id, vector or component are dropped, and the rest are deduplicated. Shorter
    vectors are zero-padded. Scores are clamped to the 64-bit integer range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    corpus = _stage_valid_vectors(vectors, id_col, vector_col)
    query_set = _stage_valid_vectors(queries, id_col, vector_col)
    width = max(corpus.facts["width"] or 1, query_set.facts["width"] or 1)
    n_blocks = query_set.n_rows // block_rows + 1
    n_shards = max(
        corpus.n_rows // shard_rows + 1,
        spark.sparkContext.defaultParallelism // n_blocks,
    )
    shards = corpus.df.withColumn("shard", pmod("key", lit(n_shards)).cast("int"))
    blocks = query_set.df.withColumn("block", pmod("key", lit(n_blocks)).cast("int"))
    tile_budget = (
        _COPIES_PER_WAVE
        * (corpus.n_rows + query_set.n_rows)
        // (shard_rows + block_rows)
    )
    max_wave_steps = max(max(tile_budget, get_parallelism(spark)) // n_blocks, 1)

    def search_tile(points: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(points, block, width, k + exclude_own, leaf_rows)

    def search_wave(steps: range, query_blocks: DataFrame) -> DataFrame:
        left, right = (
            side.repartition(get_parallelism(spark), "shard", "block").groupBy(
                "shard", "block"
            )
            for side in _tiles(shards, query_blocks, steps, n_shards, n_blocks)
        )
        hits = left.cogroup(right).applyInArrow(search_tile, _HITS_SCHEMA)
        return hits.where("query_id != vec_id") if exclude_own else hits

    hits = search_wave(range(1), blocks.withColumn("floor", lit(None).cast("long")))
    for steps in _plan_remaining_waves(n_shards, max_wave_steps):
        best = stage(_rank_top_k(hits, "query_key", k)).df
        min_scores = best.where(col("rank") == k).selectExpr(
            "query_key AS key", "score AS floor"
        )
        hits = best.drop("rank").unionByName(
            search_wave(steps, blocks.join(min_scores, "key", "left"))
        )
    return _rank_top_k(hits, "query_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _plan_remaining_waves(n_shards: int, max_wave_steps: int) -> Iterator[range]:
    """Yield the steps after the first, in waves that grow to at most ``max_wave_steps`` steps.

    A wave ``g`` times as long as all previous waves combined finds about ``g * k`` hits above the
    k-th best score.
    """
    start = 1
    while start < n_shards:
        stop = min(start + min(_WAVE_GROWTH * start, max_wave_steps), n_shards)
        yield range(start, stop)
        start = stop


def _tiles(
    shards: DataFrame, blocks: DataFrame, steps: range, n_shards: int, n_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Return the vectors and queries for a wave's tiles. In step s, block b searches shard b + s."""
    step = col("step")
    exploded_steps = explode(sequence(lit(steps[0]), lit(steps[-1])))
    first_block = pmod(col("shard") - step, lit(n_shards))
    block_ids = explode(sequence(first_block, lit(n_blocks - 1), lit(n_shards)))
    shards_by_step = shards.withColumn("step", exploded_steps).where(
        first_block < n_blocks
    )
    blocks_by_step = blocks.withColumn("step", exploded_steps)
    return (
        shards_by_step.withColumn("block", block_ids).drop("step"),
        blocks_by_step.withColumn("shard", (col("block") + step) % n_shards).drop(
            "step"
        ),
    )


def _rank_top_k(hits: DataFrame, partition_col: str, k: int) -> DataFrame:
    window = Window.partitionBy(partition_col).orderBy(desc("score"), "vec_id")
    return hits.withColumn("rank", row_number().over(window)).where(col("rank") <= k)


def _stage_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> StagedFrame:
    rows = df.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast("array<long>").alias("vector"),
    )
    rows = rows.where(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    ).distinct()
    return stage(
        rows.withColumn("key", xxhash64("id", "vector")), width=F.max(size("vector"))
    )


def _search_tile(
    points: pa.Table, block: pa.Table, width: int, k: int, leaf_rows: int
) -> pa.Table:
    query_idx = ids = scores = np.empty(0, np.int64)
    if len(points) and len(block):
        vectors, queries = (
            to_padded_matrix(side["vector"], width) for side in (points, block)
        )
        score_bound = (
            np.abs(vectors.astype(float)).max()
            * np.abs(queries.astype(float)).sum(axis=1).max()
        )
        # Doubles are fast and exact below 2**53. Fall back to Python integers for larger values.
        dtype = np.float64 if (score_bound + 2) * len(points) < 2**52 else object
        min_scores = np.asarray(block["floor"].fill_null(_LOWEST))
        min_scores = np.where(min_scores == _LOWEST, -np.inf, min_scores.astype(dtype))
        tree = KdTree(np.asarray(points["id"]), vectors.astype(dtype), leaf_rows)
        query_idx, ids, scores = tree.search(queries.astype(dtype), min_scores, k)
    return pa.table(
        {
            "query_key": block["key"].take(query_idx),
            "query_id": block["id"].take(query_idx),
            "vec_id": ids,
            "score": np.clip(scores, _LOWEST, _HIGHEST).astype(np.int64),
        }
    )
