"""Double-precision cosine similarity within a tile, reduced to link counts and spanning edges."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gaintree.llm.batches import to_padded_matrix
from gaintree.llm.components import local_components
from gaintree.llm.lattice import LatticeTable, cells_collide

RESULT_COLUMNS = ["id", "n_links", "a", "b"]
"""Result row layout: vector ``id`` has ``n_links`` new links, connecting nodes ``a`` and ``b``.

``n_links = 0`` marks an ambiguous pair: some members of bounding ball ``a`` may match node ``b``.
"""

_METADATA_COLUMNS = ["id", "node", "weight", "radius"]
_STRIPE_ROWS = 64
_ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CosineMatcher:
    """Matches vectors of up to ``width`` dimensions with cosine similarity >= ``threshold``."""

    width: int
    threshold: float

    def units(self, vectors: pa.Array) -> np.ndarray:
        """Normalize the vectors to unit length."""
        points, norms = self._scaled(vectors)
        return points / norms[:, None]

    def angles(self, pairs: pa.StructArray) -> np.ndarray:
        """Return an upper bound on the angle between each pair of vectors."""
        left, right = map(self.units, pairs.flatten())
        return np.arccos(np.clip((left * right).sum(axis=1), -1, 1)) + _ANGLE_TOLERANCE

    def link_tile(
        self, tile: pa.Table, tables: Sequence[LatticeTable] = ()
    ) -> np.ndarray:
        """Match rows of ``(id, node, vector, weight, radius)``, returning :data:`RESULT_COLUMNS`.

        Each row represents ``weight`` vectors within angle ``radius`` of its own vector. If the
        tile is a cell of the last of ``tables``, pairs that collided in an earlier one are skipped.
        """
        results = [np.empty((0, len(RESULT_COLUMNS)), np.int64)]
        if len(tile) < 2 or not len(target_idx := np.flatnonzero(tile["sought"])):
            return results[0]
        query_idx, (points, norms) = np.flatnonzero(tile["seeks"]), self._scaled(
            tile["vector"]
        )
        ids, nodes, weight, radius = map(
            np.asarray, tile.select(_METADATA_COLUMNS).columns
        )
        max_angle = math.acos(self.threshold)
        targets = points[target_idx].T
        cells = []
        min_cosine = (
            math.cos(max_angle + 2 * radius.max()) if radius.any() else self.threshold
        )
        roots = np.arange(len(tile))
        n_links = np.zeros(len(tile), np.int64)
        for start in range(0, len(query_idx), _STRIPE_ROWS):
            stripe = query_idx[start : start + _STRIPE_ROWS]
            cosines = (
                points[stripe] @ targets / np.outer(norms[stripe], norms[target_idx])
            )
            candidates = np.nonzero(
                (cosines >= min_cosine) & (nodes[stripe, None] != nodes[target_idx])
            )
            a, b, cosine = (
                stripe[candidates[0]],
                target_idx[candidates[1]],
                cosines[candidates],
            )
            if not len(a):
                continue
            if tables:
                cells = cells or [
                    table.cells(points / norms[:, None]) for table in tables
                ]
                unique_idx = _deduplicate_candidate_pairs(a, b, cells, ids)
                a, b, cosine = a[unique_idx], b[unique_idx], cosine[unique_idx]
            ambiguous = (
                np.abs(np.arccos(np.minimum(cosine, 1)) - max_angle)
                < radius[a] + radius[b]
            )
            pairs = np.where(radius[a] >= radius[b], [a, b], [b, a])[:, ambiguous]
            results.append(
                np.column_stack([ids[pairs[0]], np.zeros_like(pairs[0]), *nodes[pairs]])
            )
            a, b = (
                endpoints[~ambiguous & (cosine >= self.threshold)]
                for endpoints in (a, b)
            )
            np.add.at(n_links, np.concatenate([a, b]), weight[np.concatenate([b, a])])
            roots = local_components(len(tile), roots[a], roots[b])[roots]
        if n_links.any():
            min_nodes = nodes.copy()
            np.minimum.at(min_nodes, roots, nodes)
            results.append(
                np.column_stack([ids, n_links, min_nodes[roots], nodes])[n_links > 0]
            )
        return np.concatenate(results)

    def _scaled(
        self, vectors: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return float64 vectors, scaled by powers of two to avoid overflow, and their norms."""
        points = to_padded_matrix(vectors, self.width).astype(np.float64)
        points = np.ldexp(
            points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1]
        )
        return points, np.sqrt((points * points).sum(axis=1))


def _deduplicate_candidate_pairs(
    a: np.ndarray, b: np.ndarray, cells: list, ids: np.ndarray
) -> np.ndarray:
    """Return indices of pairs not seen in an earlier table, counting mutual probes only once."""
    is_mutual = (cells[-1][b] == cells[-1][a, :1]).any(axis=1)
    unique_idx = np.flatnonzero((ids[a] < ids[b]) | ~is_mutual)
    for earlier in cells[:-1]:
        unique_idx = unique_idx[
            ~cells_collide(earlier[a[unique_idx]], earlier[b[unique_idx]])
        ]
    return unique_idx
