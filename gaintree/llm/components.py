"""Distributed and single-task connected components for graphs with integer node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, least

from gaintree.llm.tables import Lookup, stage


def connected_components(edges: DataFrame, max_local_edges: int = 100_000) -> DataFrame:
    """Return ``(id, component_id)`` for every node in the edge list ``(a, b)``.

    ``component_id`` is the smallest reachable id. In each iteration, every node picks its smallest
    neighbour as parent, edge endpoints are replaced by their parents, and nodes are shortcut to
    their grandparents (Liu and Tarjan, 2019). Chains shrink geometrically, and stars take one
    iteration. Once at most ``max_local_edges`` edges remain between parents, they are resolved in
    a single task.
    """
    a, b = col("a"), col("b")
    while True:
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (key, other)")
        parents = Lookup(
            symmetric_edges.groupBy("key").agg(
                F.min(least("key", "other")).alias("parent"), count("*").alias("n_uses")
            )
        )
        joined = parents.attach(
            parents.attach(edges, a, b, up_a="parent"), b, a, up_b="parent"
        )
        parent_edges = stage(
            joined.where("up_a != up_b")
            .selectExpr("least(up_a, up_b) AS a", "greatest(up_a, up_b) AS b")
            .distinct()
        )
        if not parent_edges.n_rows:
            return parents.df.selectExpr("key AS id", "parent AS component_id")
        if parent_edges.n_rows <= max_local_edges:
            roots = stage(
                parent_edges.df.repartition(1).mapInArrow(
                    _resolve_roots, "parent long, root long"
                )
            )
            resolved = parents.df.join(broadcast(roots.df), "parent", "left")
            return resolved.selectExpr(
                "key AS id", "coalesce(root, parent) AS component_id"
            )
        child_edges = parents.df.selectExpr("parent AS a", "key AS b")
        shortcuts = parents.attach(child_edges, a, b, up_a="parent").selectExpr(
            "up_a AS a", "b"
        )
        edges = stage(shortcuts.unionByName(parent_edges.df)).df


def _resolve_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = np.concatenate(pa.Table.from_batches(batches).columns)
    ids, indices = np.unique(endpoints, return_inverse=True)
    roots = ids[local_components(len(ids), *indices.reshape(2, -1))]
    yield pa.record_batch([ids, roots], names=["parent", "root"])


def local_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable via edges ``(a, b)`` from each of ``0 .. n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        a, b = roots[a], roots[b]
    return roots
