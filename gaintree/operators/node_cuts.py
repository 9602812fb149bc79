"""Find the best split threshold for numeric attributes at each tree node.

A threshold split has three branches: ``low`` (at or below the threshold), ``high``, and ``?`` for
null and non-finite values. The gain ratio is computed over all three.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, lit, when

from gaintree.functions.nodes import THRESHOLD_BRANCHES
from gaintree.functions.values import category, column, finite
from gaintree.operators.levels import split_value
from gaintree.operators.ranges import ValueSample
from gaintree.operators.reshape import labelled, stack_by_position
from gaintree.operators.sweep import best_cuts

_NUMERIC_COLUMN_PREFIX = "number_"


def to_mixed_patterns(
    df: DataFrame, features: Sequence[str], label: str, numeric: Collection[str]
) -> DataFrame:
    """Build patterns with each ``numeric`` feature in a double column ``number_<position>``.

    Numeric features get a constant placeholder in ``attr_values``. Duplicate rows are rare, so
    they are not aggregated.
    """
    categories = [
        lit("") if name in numeric else category(column(name)) for name in features
    ]
    numeric_cols = [
        finite(column(name)).alias(f"{_NUMERIC_COLUMN_PREFIX}{attr}")
        for attr, name in enumerate(features)
        if name in numeric
    ]
    values = array(*categories).alias("attr_values")
    return labelled(df, label, values, *numeric_cols).selectExpr("*", "1L AS n_rows")


def number_columns(patterns: DataFrame, by: Sequence[str] = ()) -> dict[int, str]:
    """Map numeric attribute positions to column names; empty for purely categorical patterns."""
    names = (
        name
        for name in patterns.columns
        if name.startswith(_NUMERIC_COLUMN_PREFIX) and name not in by
    )
    return {int(name.removeprefix(_NUMERIC_COLUMN_PREFIX)): name for name in names}


class NodeThresholdSearch:
    """Distributed threshold search for nodes with more than ``task_size`` mixed patterns."""

    def __init__(
        self, patterns: DataFrame, columns: Mapping[int, str], task_size: int
    ) -> None:
        self._numbers = {attr: F.col(name) for attr, name in columns.items()}
        self._task_size = task_size
        self._sample = ValueSample.draw(self._cells(patterns, []))

    def best(self, rows: DataFrame, node_cols: Sequence[str]) -> DataFrame:
        """Find the best ``(threshold, gain, gain_ratio, large_branches)`` per node and ``attr``."""
        max_groups = self._sample.n_cells // self._task_size
        bucketed_df = self._sample.assign_ranges(
            self._cells(rows, node_cols), max_groups
        )
        large_branches = (
            when(F.col(count_col) > self._task_size, branch)
            for count_col, branch in zip(
                ["n_left", "n_right", "n_missing"], THRESHOLD_BRANCHES, strict=True
            )
        )
        return best_cuts(bucketed_df, [*node_cols, "attr"]).select(
            *node_cols,
            "attr",
            F.col("separator").alias("threshold"),
            "gain",
            "gain_ratio",
            array_compact(array(*large_branches)).alias("large_branches"),
        )

    def branch(self) -> Column:
        """Return each row's branch based on its node's ``split_attr`` and ``threshold``."""
        split_attr = F.col("split_attr")
        threshold = F.col("threshold")
        x = coalesce(
            *(when(split_attr == attr, col) for attr, col in self._numbers.items())
        )
        low, high, missing = THRESHOLD_BRANCHES
        return (
            when(threshold.isNull(), split_value())
            .when(x <= threshold, low)
            .when(x > threshold, high)
            .otherwise(missing)
        )

    def _cells(self, df: DataFrame, node_cols: Sequence[str]) -> DataFrame:
        return df.select(
            *node_cols, stack_by_position(self._numbers, "x"), "class_label", "n_rows"
        )
