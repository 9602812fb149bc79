"""Discretize numeric columns into categorical bins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from gaintree.functions.values import (
    bin_name,
    column,
    double_text,
    finite,
    format_double,
)
from gaintree.operators.thresholds import best_threshold

Thresholds = Mapping[str, float | None]


def fit_thresholds(
    df: DataFrame, numeric: Sequence[str], label: str
) -> dict[str, float | None]:
    """Return each column's best threshold, or None if it has fewer than two distinct finite values."""
    if not numeric:
        return {}
    thresholds = dict(
        best_threshold(df, numeric, label).select("attr", "threshold").collect()
    )
    return {name: thresholds.get(attr) for attr, name in enumerate(numeric)}


def binarize(df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Replace each value with ``>t`` if it exceeds its column's threshold ``t``, otherwise ``<t``.

    If the threshold is None, values are only formatted as strings. Null and non-finite values
    map to null.
    """
    return df.withColumns(
        {name: assign_bin(column(name), t) for name, t in thresholds.items()}
    )


def assign_bin(value: Column, threshold: float | None) -> Column:
    """Return the bin label for a numeric value; see :func:`binarize`."""
    if threshold is None:
        return double_text(finite(value))
    return bin_name(finite(value), lit(float(threshold)), lit(format_double(threshold)))


def discretize(df: DataFrame, numeric: Sequence[str], label: str) -> DataFrame:
    """Binarize each ``numeric`` column at its best threshold, preserving all rows."""
    return binarize(df, fit_thresholds(df, numeric, label))
