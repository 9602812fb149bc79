"""Locality-sensitive hashing (LSH) of unit vectors using the E8 lattice.

Each hash table randomly projects a vector into 8-dimensional blocks and quantizes each block to
the nearest E8 point (Conway and Sloane, 1982). These points identify the vector's home cell.
Multi-probe lookup also checks the neighbouring cells with the closest boundaries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

_NEAR_SPREAD = 0.14
"""Maximum per-coordinate spread between the projections of two vectors at the threshold."""

_N_CALIBRATION_PAIRS = 4000
_MIN_CELLS = 64

_CANDIDATES = np.array(
    [*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)]
)
E8_ROOTS = _CANDIDATES[
    ((_CANDIDATES**2).sum(axis=1) == 2) & (_CANDIDATES.sum(axis=1) % 2 == 0)
]
"""The 240 offsets from a lattice point to its nearest neighbours."""


def nearest_point(blocks: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each 8-D row (all integers or all half-integers, even sum)."""
    integer = _nearest_even_sum_point(blocks)
    half_integer = _nearest_even_sum_point(blocks - 0.5) + 0.5
    use_integer = ((blocks - integer) ** 2).sum(axis=1) <= (
        (blocks - half_integer) ** 2
    ).sum(axis=1)
    return np.where(use_integer[:, None], integer, half_integer)


def _nearest_even_sum_point(blocks: np.ndarray) -> np.ndarray:
    rounded = np.rint(blocks)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst_dims = np.abs(blocks[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, worst_dims] += np.where(
        blocks[odd_rows, worst_dims] >= rounded[odd_rows, worst_dims], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeTable:
    """A single LSH table. Exact fixed-point arithmetic keeps cell keys equal across machines."""

    planes: np.ndarray
    shift: np.ndarray
    multipliers: np.ndarray
    n_probes: int

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's home cell key, followed by the keys of its probed cells."""
        blocks = (_round_to_grid(vectors, 14) @ self.planes + self.shift).reshape(-1, 8)
        points = nearest_point(blocks)
        home_keys = (2 * points).astype(np.int64).reshape(
            len(vectors), -1
        ) @ self.multipliers
        key_offsets = (
            self.multipliers.reshape(-1, 8) @ (2 * E8_ROOTS.T).astype(np.int64)
        ).ravel()
        probe_scores = ((blocks - points) @ E8_ROOTS.T).reshape(len(vectors), -1)
        keys = [home_keys]
        for _ in range(self.n_probes):
            nearest = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(vectors)), nearest] = -np.inf
            keys.append(home_keys + key_offsets[nearest])
        return np.column_stack(keys)


def cells_collide(cells_a: np.ndarray, cells_b: np.ndarray) -> np.ndarray:
    """Return whether either vector in each pair hashes to or probes the other's home cell."""
    return (cells_a == cells_b[:, :1]).any(axis=1) | (cells_b == cells_a[:, :1]).any(
        axis=1
    )


def plan_tables(
    n_dims: int,
    n_cells: float,
    threshold: float,
    recall: float,
    n_probes: int,
    seed: int,
) -> list[LatticeTable]:
    """Build tables that spread unrelated vectors over at least ``n_cells`` and achieve ``recall``.

    Both targets are estimated on random pairs. Tables are added until a ``recall`` fraction of the
    pairs with cosine similarity exactly ``threshold`` collide in at least one table. More similar
    pairs have a higher collision probability.
    """
    rng = np.random.default_rng(seed)
    n_cells = max(n_cells, _MIN_CELLS)
    points = rng.uniform(0, 2, (_N_CALIBRATION_PAIRS, 8))
    noise = rng.normal(size=(_N_CALIBRATION_PAIRS, 8))

    def estimate_cells_per_block(scale: float) -> float:
        matches = nearest_point(points) == nearest_point(
            points + math.sqrt(2) * scale * noise
        )
        return _N_CALIBRATION_PAIRS / (matches.all(axis=1).sum() + 1)

    scale = _NEAR_SPREAD / max(math.sqrt(2 - 2 * threshold), 0.05)
    n_blocks = math.ceil(math.log(n_cells, estimate_cells_per_block(scale)))
    while estimate_cells_per_block(0.97 * scale) ** n_blocks >= n_cells:
        scale *= 0.97

    a, orthogonal = _l2_normalize(rng.normal(size=(2, _N_CALIBRATION_PAIRS, n_dims)))
    orthogonal = _l2_normalize(
        orthogonal - a * (a * orthogonal).sum(axis=1, keepdims=True)
    )
    b = threshold * a + math.sqrt(1 - threshold**2) * orthogonal
    tables: list[LatticeTable] = []
    while len(a) > (1 - recall) * _N_CALIBRATION_PAIRS:
        table = LatticeTable(
            _round_to_grid(scale * rng.normal(size=(n_dims, 8 * n_blocks)), 8),
            _round_to_grid(rng.uniform(0, 2, 8 * n_blocks), 8),
            rng.integers(-(2**63), 2**63, 8 * n_blocks),
            n_probes,
        )
        missed = ~cells_collide(table.cells(a), table.cells(b))
        a, b = a[missed], b[missed]
        tables.append(table)
    return tables


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _round_to_grid(values: np.ndarray, bits: int) -> np.ndarray:
    return np.rint(values * 2**bits) / 2**bits
