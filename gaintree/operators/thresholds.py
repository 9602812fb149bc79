"""Binary split thresholds for numeric columns. Null and non-finite values are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lead, max_by

from gaintree.cluster import get_parallelism
from gaintree.functions.values import column, finite
from gaintree.operators.grouping import any_group_names
from gaintree.operators.ranges import (
    ValueSample,
    assign_ranges,
    assign_balanced_ranges,
    value_slots,
)
from gaintree.operators.reshape import (
    Features,
    features_by_position,
    labelled,
    labelled_cells,
    stack_by_position,
)
from gaintree.operators.scores import ranking_key
from gaintree.operators.staging import literal_table
from gaintree.operators.sweep import all_cuts, best_cuts, range_end_cuts

_CUT_COLUMNS = ("threshold", "n_left", "n_right", "gain", "gain_ratio")


def numeric_cells(
    df: DataFrame, numeric: Features, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the ``numeric`` columns of labelled rows into cells, keeping only finite values."""
    finite_cols = {
        attr: finite(column(name))
        for attr, name in features_by_position(numeric).items()
    }
    cells = labelled_cells(df, label, finite_cols, "x", *by, expr("1L AS n_rows"))
    return cells.where("x IS NOT NULL")


def count_distinct_values(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact distinct value count of each group of numeric cells as ``n_distinct``."""
    return cells.groupBy(*keys).agg(count_distinct("x").alias("n_distinct"))


@any_group_names
def candidate_thresholds(
    df: DataFrame, numeric: Features, by: Sequence[str] = ()
) -> DataFrame:
    """Return the midpoints of adjacent distinct finite values as ``(*by, attr, threshold)``."""
    keys = [*by, "attr"]
    finite_cols = {
        attr: finite(column(name))
        for attr, name in features_by_position(numeric).items()
    }
    cells = df.select(*by, stack_by_position(finite_cols, "x")).where("x IS NOT NULL")
    values = assign_balanced_ranges(cells, keys).distinct()
    ranges = values.groupBy(*keys, "range_no").agg(
        F.min("x").alias("first"), F.max("x").alias("x")
    )
    next_value = lead("x").over(Window.partitionBy(*keys, "range_no").orderBy("x"))
    next_range_min = lead("first").over(Window.partitionBy(*keys).orderBy("x"))
    within_ranges, between_ranges = (
        rows.select(*keys, ((col("x") + next_x) / 2).alias("threshold"))
        for rows, next_x in ((values, next_value), (ranges, next_range_min))
    )
    return within_ranges.union(between_ranges).where("threshold IS NOT NULL")


@any_group_names
def threshold_scores(
    df: DataFrame, numeric: Features, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Score every candidate cut: ``(*by, attr, threshold, n_left, n_right, gain, gain_ratio)``."""
    keys = [*by, "attr"]
    cuts = all_cuts(
        assign_balanced_ranges(numeric_cells(df, numeric, label, by), keys), keys
    )
    return cuts.select(*keys, *_CUT_COLUMNS)


@any_group_names
def best_threshold(
    df: DataFrame, numeric: Features, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row of :func:`threshold_scores` with the highest gain ratio for each attribute.

    Ties go to the highest threshold. Attributes with fewer than two distinct values are omitted.
    """
    keys = [*by, "attr"]
    cuts = best_cuts(
        assign_balanced_ranges(numeric_cells(df, numeric, label, by), keys), keys
    )
    return cuts.select(*keys, *_CUT_COLUMNS)


def best_threshold_report(df: DataFrame, numeric: Features, label: str) -> DataFrame:
    """Report each attribute's exact ``n_candidates`` and its :func:`best_threshold` (null if none).

    The pass that counts the distinct values also samples the range boundaries.
    """
    cells = numeric_cells(df, numeric, label)
    slots = value_slots(cells.select("attr", "x").distinct(), ["attr"]).collect()
    n_values = dict.fromkeys(features_by_position(numeric), 0)
    for slot in slots:
        n_values[slot.attr] += slot.n
    sampled_values = sorted(slot.x for slot in slots)[:: len(n_values)]
    sample = ValueSample(
        sampled_values, sum(n_values.values()), get_parallelism(df.sparkSession)
    )
    cuts = best_cuts(sample.assign_ranges(cells, len(n_values)), ["attr"])
    candidate_counts = ((attr, max(n - 1, 0)) for attr, n in n_values.items())
    report = literal_table(
        df.sparkSession, candidate_counts, "attr int, n_candidates bigint"
    )
    return report.join(cuts.select("attr", *_CUT_COLUMNS), "attr", "left")


def percentile_scores(
    df: DataFrame, numeric: Features, label: str, relative_error: float = 0.0002
) -> DataFrame:
    """Score cuts at the approximate percentiles 1 to 99 only, without sorting any values.

    Returns ``(attr, pct, n_rows, threshold, n_left, gain_ratio, is_best)``. Each threshold is a
    value from the column, and the other metrics are exact for that threshold.
    """
    columns = features_by_position(numeric)
    numeric_df = labelled(
        df, label, *(finite(column(c)).alias(f"x{a}") for a, c in columns.items())
    )
    probabilities = [pct / 100 for pct in range(1, 100)]
    quantiles = numeric_df.approxQuantile(
        numeric_df.columns[:-1], probabilities, relative_error
    )
    percentiles = [
        (attr, pct, value)
        for attr, values in zip(columns, quantiles, strict=True)
        for pct, value in enumerate(values, start=1)
    ]

    upper_bounds = [value for _, _, value in percentiles]
    cuts = range_end_cuts(
        assign_ranges(numeric_cells(df, numeric, label), upper_bounds), ["attr"]
    )
    percentiles_df = literal_table(
        df.sparkSession, percentiles, "attr int, pct int, threshold double"
    )
    best_pct = max_by("pct", ranking_key(tie_break="pct")).over(
        Window.partitionBy("attr")
    )
    return percentiles_df.join(cuts, ["attr", "threshold"]).select(
        "attr",
        "pct",
        "n_rows",
        "threshold",
        "n_left",
        "gain_ratio",
        ((col("pct") == best_pct) & col("gain_ratio").isNotNull()).alias("is_best"),
    )
