"""Merge categorical values with similar class distributions (Quinlan, 1993, chapter 7).

Spark aggregates the rows into a contingency table and recodes them afterwards. Merges within an
attribute are sequential, so they run in a single task using only that attribute's counts. No
pairwise matrix is stored: memory is linear in the number of values, and time roughly quadratic.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from gaintree.functions.information import NOISE_TOLERANCE, SCORE_DECIMALS
from gaintree.functions.values import category, column
from gaintree.operators.scores import value_class_counts
from gaintree.operators.staging import measure

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEMA = (
    "attr int, attr_value string, n_rows bigint, group_name string, gain_ratio double"
)


def group_values(
    df: DataFrame, features: Sequence[str], label: str, min_gain_share: float = 0.5
) -> DataFrame:
    """Return ``(attr, attr_value, n_rows, group_name, gain_ratio)`` for every value.

    Groups are merged greedily as long as at least two remain, the gain ratio does not decrease and
    ``min_gain_share`` of the initial gain is retained. Each step picks the merge with the highest
    ratio, breaking ties by the smallest group names. A group is named after its smallest value.
    """
    counts = value_class_counts(df, features, label).groupBy("attr")
    return counts.applyInArrow(
        lambda table: _merge_values(table, min_gain_share), _SCHEMA
    )


def recode(df: DataFrame, features: Sequence[str], groups: DataFrame) -> DataFrame:
    """Map values to group names using the materialized ``groups``; keep unmatched values."""
    attr_groups = measure(groups).parts("attr", range(len(features)))
    for name, part in zip(features, attr_groups, strict=True):
        lookup_df = part.lookup(
            part.df.selectExpr("attr_value AS _value", "group_name AS _group")
        )
        df = (
            df.join(lookup_df, category(column(name)) == col("_value"), "left")
            .withColumn(name, coalesce("_group", column(name).cast("string")))
            .drop("_value", "_group")
        )
    return df


def _merge_values(table: pa.Table, min_gain_share: float) -> pa.Table:
    values, value_idx = np.unique(table["attr_value"].to_numpy(), return_inverse=True)
    classes, class_idx = np.unique(table["class_label"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(values), len(classes)), np.int64)
    counts[value_idx, class_idx] = table["n_rows"].to_numpy()
    value_counts = counts.sum(axis=1)
    group_idx = np.arange(len(values))

    merger = _ValueGroupMerger(counts, min_gain_share)
    while (pair := merger.best_merger()) is not None:
        target, source = merger.names[list(pair)]
        group_idx[group_idx == source] = target
        merger.merge(*pair)

    string_type = table["attr_value"].type
    ratio = merger.ratio if len(values) > 1 else None
    columns = {
        "attr": pa.repeat(table["attr"][0], len(values)),
        "attr_value": pa.array(values, string_type),
        "n_rows": value_counts,
        "group_name": pa.array(values[group_idx], string_type),
        "gain_ratio": pa.repeat(pa.scalar(ratio, pa.float64()), len(values)),
    }
    return pa.table(columns)


class _ValueGroupMerger:
    """Greedy merge search over one attribute's value groups, sorted by name.

    A merge lowers both gain and split information. It raises the gain ratio if its *profit*,
    ``ratio * split loss - gain loss``, is positive. Each group tracks upper bounds on the profit and
    split loss of merging with a later group, which are used to prune the search.
    """

    def __init__(self, counts: np.ndarray, min_gain_share: float) -> None:
        self.names = np.arange(len(counts))
        self._counts = counts
        self._gain, self._split_info = _scores(counts)
        self._n_rows, self._least_gain = counts.sum(), _quantize_score(
            self._gain * min_gain_share
        )
        self._profit = np.full(len(counts), np.inf)
        self._split_loss = np.zeros(len(counts))

    @property
    def ratio(self) -> float:
        return self._gain / self._split_info

    def best_merger(self) -> tuple[int, int] | None:
        """Return the indices of the next two groups to merge, or None if no merge is allowed."""
        if len(self.names) <= 2:
            return None
        bounds, best_sources = self._ratio_bounds(), {}
        while bounds[target := bounds[:-1].argmax()] >= _quantize_score(self.ratio):
            if target in best_sources:
                return target, best_sources[target]
            best_sources[target] = self._search(target, bounds)
        return None

    def merge(self, target: int, source: int) -> None:
        """Merge group ``source`` into ``target`` and relax the bounds so they remain valid."""
        previous_ratio = self.ratio
        self._counts[target] += self._counts[source]
        self.names, self._counts, self._profit, self._split_loss = (
            np.delete(array, source, axis=0)
            for array in (self.names, self._counts, self._profit, self._split_loss)
        )
        self._gain, self._split_info = _scores(self._counts)
        self._profit += max(self.ratio - previous_ratio, 0) * self._split_loss
        gain_loss, split_loss = self._losses(target, slice(target))
        self._profit[:target] = np.maximum(
            self._profit[:target], self.ratio * split_loss - gain_loss
        )
        self._split_loss[:target] = np.maximum(self._split_loss[:target], split_loss)
        self._profit[target] = np.inf

    def _ratio_bounds(self) -> np.ndarray:
        """Return each group's quantized upper bound on the ratio of merging with a later group."""
        margin = NOISE_TOLERANCE * self._split_info
        profit = self._profit + margin
        remaining = self._split_info - np.where(profit > 0, self._split_loss, 0)
        increase = np.where(
            remaining > margin, profit / np.maximum(remaining, margin), np.inf
        )
        return np.where(
            profit > -np.inf, _quantize_score(np.maximum(self.ratio + increase, 0)), -1
        )

    def _search(self, target: int, bounds: np.ndarray) -> int:
        """Return the index of the best later group to merge into ``target``.

        Also sets exact bounds for ``target`` and any later groups with identical class counts.
        """
        gain_loss, split_loss = self._losses(target, slice(target + 1, None))
        gains = np.where(
            self._gain - gain_loss < NOISE_TOLERANCE, 0, self._gain - gain_loss
        )
        allowed = _quantize_score(gains) >= self._least_gain
        ratios = np.where(
            allowed, _quantize_score(gains / (self._split_info - split_loss)), -1
        )
        identical = target + np.flatnonzero(
            (self._counts[target:] == self._counts[target]).all(axis=1)
        )
        bounds[identical] = ratios.max()
        self._profit[identical] = (self.ratio * split_loss - gain_loss)[allowed].max(
            initial=-np.inf
        )
        self._split_loss[identical] = split_loss[allowed].max(initial=0)
        return target + 1 + ratios.argmax()

    def _losses(self, group: int, others: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the gain and split information lost by merging ``group`` with each of ``others``."""
        group_counts = self._counts[group]
        other_counts = self._counts[others]
        split_bits = _binary_entropy_bits(group_counts.sum(), other_counts.sum(axis=1))
        gain_bits = split_bits - _binary_entropy_bits(group_counts, other_counts).sum(
            axis=1
        )
        return gain_bits / self._n_rows, split_bits / self._n_rows


def _scores(counts: np.ndarray) -> tuple[float, float]:
    """Return the gain and split information of a (groups, classes) contingency table."""
    split_info = _bits(counts.sum(axis=1), counts.sum()).sum() / counts.sum()
    gain = split_info - _bits(counts, counts.sum(axis=0)).sum() / counts.sum()
    return gain if gain >= NOISE_TOLERANCE else 0.0, split_info


def _binary_entropy_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _bits(a, a + b) + _bits(b, a + b)


def _bits(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    return n * np.log1p((total - n) / np.maximum(n, 1)) / np.log(2)


def _quantize_score(score: np.ndarray | float) -> np.ndarray:
    return np.rint(score * 10.0**SCORE_DECIMALS)
