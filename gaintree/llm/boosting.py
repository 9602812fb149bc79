"""Gradient-boosted trees for binary classification, fit on a bounded sample and scored in SQL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from gaintree.llm.training import sigmoid

_N_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Split:
    """Tree node that routes rows with ``feature <= threshold`` to ``low``. Leaves are log-odds."""

    feature: int
    threshold: float
    low: Split | float
    high: Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    n_trees: int,
    max_depth: int,
    learning_rate: float = 0.3,
) -> list[Split | float]:
    """Fit trees by Newton boosting of logistic loss on quantile histograms; tree 0 is the prior."""
    if not len(labels):
        return [0.0]
    weights = weights / weights.mean()
    edges = [_candidate_thresholds(values) for values in features.T]
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(edges, features.T, strict=True)]
    )
    bin_ids = bins + np.arange(len(edges)) * _N_BINS
    trees = [float(np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)))]
    margins = np.full(len(labels), trees[0])

    def grow(rows: np.ndarray, depth: int) -> Split | float:
        prob = sigmoid(margins[rows])
        neg_grad = weights[rows] * (labels[rows] - prob)
        hess = weights[rows] * prob * (1 - prob)
        if depth:
            gains = _split_gains(bin_ids[rows], neg_grad, hess)
            feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
            if gains[feature, split_bin] > _L2_PENALTY:
                is_low = bins[rows, feature] <= split_bin
                low = grow(rows[is_low], depth - 1)
                high = grow(rows[~is_low], depth - 1)
                return Split(int(feature), float(edges[feature][split_bin]), low, high)
        leaf_value = float(learning_rate * neg_grad.sum() / (hess.sum() + _L2_PENALTY))
        margins[rows] += leaf_value
        return leaf_value

    return trees + [grow(np.arange(len(labels)), max_depth) for _ in range(n_trees)]


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, sampled at quantiles if cardinality is high."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < _N_BINS:
        return midpoints
    quantiles = np.quantile(values, np.arange(1, _N_BINS) / _N_BINS)
    return np.unique(midpoints[np.searchsorted(midpoints[:-1], quantiles)])


def _split_gains(
    bin_ids: np.ndarray, neg_grad: np.ndarray, hess: np.ndarray
) -> np.ndarray:
    """Return the loss reduction from splitting after each bin of each feature."""
    dim = bin_ids.shape[1]
    sums = (
        np.bincount(bin_ids.ravel(), np.repeat(x, dim), dim * _N_BINS)
        for x in (neg_grad, hess)
    )
    low_neg_grad, low_hess = (
        per_bin.reshape(dim, -1).cumsum(axis=1) for per_bin in sums
    )
    high_neg_grad = neg_grad.sum() - low_neg_grad
    high_hess = hess.sum() - low_hess
    score = low_neg_grad**2 / (low_hess + _L2_PENALTY) + high_neg_grad**2 / (
        high_hess + _L2_PENALTY
    )
    return score - neg_grad.sum() ** 2 / (hess.sum() + _L2_PENALTY)


def log_odds_sql(trees: Sequence[Split | float], feature_cols: Sequence[str]) -> str:
    """Build a SQL expression over ``feature_cols`` that sums the log-odds of all trees."""

    def render(node: Split | float) -> str:
        if not isinstance(node, Split):
            return f"{node!r}D"
        condition = f"{feature_cols[node.feature]} <= {node.threshold!r}D"
        return f"if({condition}, {render(node.low)}, {render(node.high)})"

    return " + ".join(map(render, trees))
