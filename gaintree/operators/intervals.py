"""Supervised discretization of numeric columns by minimum description length (MDL).

This is the method of Fayyad and Irani (IJCAI 1993): split at the highest information gain, and
recurse on both sides while the split passes the MDL criterion. As in tree growth, all large
intervals are searched together across the cluster, and small ones are discretized within a task.

The distinct points are materialized once, partitioned by value range, and fully scanned only twice:
to count the classes per range, and to send the small intervals to their tasks. In between, the
recursion works on those counts and reads only the ranges that could contain a best split.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from gaintree.cluster import MAX_TASK_SHARE, task_cells
from gaintree.functions.information import SCORE_DECIMALS
from gaintree.operators.ranges import assign_balanced_ranges
from gaintree.operators.reshape import Features
from gaintree.operators.scores import summarize_classes
from gaintree.operators.staging import (
    checkpoint,
    materialize,
    measure,
    store,
    union_all,
)
from gaintree.operators.sweep import (
    best_cuts_within,
    count_ranges,
    select_candidate_ranges,
)
from gaintree.operators.thresholds import numeric_cells

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An interval is keyed by its attribute and its path of left/right splits (``turns``).
_INTERVAL_KEY = ["attr", "turns"]
_FINAL_SCHEMA = "attr int, lowest double, highest double, n_rows bigint, label string"


def multiway_intervals(
    df: DataFrame, numeric_features: Features, label: str
) -> DataFrame:
    """Return the intervals of each column as ``(attr, bin_no, low, high, n_rows, label)``.

    Each interval covers ``(low, high]``. A null bound means that side is unbounded.
    """
    return discretize_cells(numeric_cells(df, numeric_features, label))


def discretize_cells(cells: DataFrame) -> DataFrame:
    """Compute :func:`multiway_intervals` from weighted cells ``(attr, x, class_label, n_rows)``."""
    cells = assign_balanced_ranges(cells, ["attr"])
    aggregated = cells.groupBy("attr", "range_no", "x", "class_label").agg(
        *_merge_aggregates("n_rows")
    )
    points = materialize(
        aggregated.repartition("range_no").sortWithinPartitions("range_no")
    )
    is_large = f"""n_cells * n_classes > {task_cells(cells.sparkSession)}
                   OR n_cells > {points.n_rows * MAX_TASK_SHARE}"""
    state = expr(
        f"CASE WHEN is_final THEN 'final' WHEN {is_large} THEN 'large' ELSE 'small' END"
    )

    counts = count_ranges(points.df.withColumn("turns", lit("")), _INTERVAL_KEY)
    passes = []
    counts = materialize(counts).df
    while not passes or passes[-1].facts["any_large"]:
        side_counts = materialize(_count_split_sides(counts, points.df)).df
        result = _evaluate_splits(side_counts).withColumn("state", state)
        passes.append(store(result, any_large=expr("bool_or(state = 'large')")))
        large_intervals = passes[-1].lookup(passes[-1].df.where("state = 'large'"))
        child_counts = side_counts.withColumn("turns", concat("turns", "turn")).drop(
            "turn"
        )
        counts = child_counts.join(large_intervals, _INTERVAL_KEY, "semi")

    intervals = measure(union_all(result.df for result in passes))
    spans = intervals.df.where("state = 'small'").selectExpr(
        *_INTERVAL_KEY,
        "lowest",
        "highest",
        "explode(sequence(first_range, last_range)) AS range_no",
    )
    small_groups = _filter_points_in_spans(points.df, intervals.lookup(spans)).groupBy(
        *_INTERVAL_KEY
    )
    local_bins = small_groups.applyInArrow(_discretize_interval_locally, _FINAL_SCHEMA)
    # The MDL criterion leaves few intervals per column, so these window partitions stay small.
    bin_window = Window.partitionBy("attr").orderBy("lowest")
    return local_bins.union(
        intervals.df.where("state = 'final'").select(local_bins.columns)
    ).select(
        "attr",
        (row_number().over(bin_window) - 1).alias("bin_no"),
        ((lag("highest").over(bin_window) + col("lowest")) / 2).alias("low"),
        ((col("highest") + lead("lowest").over(bin_window)) / 2).alias("high"),
        "n_rows",
        "label",
    )


def _count_split_sides(counts: DataFrame, points: DataFrame) -> DataFrame:
    """Return the range counts for each side (``turn``) of each interval's best split.

    Points are read only for the ranges that could contain that split.
    """
    ranges = checkpoint(
        select_candidate_ranges(counts, _INTERVAL_KEY, "gain"),
        numbers=collect_set("range_no"),
    )
    spans = ranges.lookup(
        ranges.df.select(*_INTERVAL_KEY, "range_no", "lowest", "highest")
    )
    range_filter = f"range_no IN ({', '.join(map(str, sorted(ranges.facts['numbers']))) or 'NULL'})"
    candidates = _filter_points_in_spans(points.where(range_filter), spans)
    splits = best_cuts_within(candidates, _INTERVAL_KEY, ranges, "gain").select(
        *_INTERVAL_KEY, "separator"
    )
    point_counts = candidates.selectExpr(
        "*", "1L AS n_cells", "x AS lowest", "x AS highest"
    ).drop("x")
    return (
        counts.join(spans, [*_INTERVAL_KEY, "range_no"], "anti")
        .unionByName(point_counts)
        .join(ranges.lookup(splits), _INTERVAL_KEY, "left")
        .withColumn("turn", expr("if(lowest > separator, 'R', 'L')"))
        .groupBy(*_INTERVAL_KEY, "turn", "range_no", "class_label")
        .agg(*_merge_aggregates("n_rows", "n_cells", "lowest", "highest"))
    )


def _evaluate_splits(side_counts: DataFrame) -> DataFrame:
    """Return both sides of each split that passes the MDL test, else the interval as ``is_final``."""
    merge_aggs = _merge_aggregates(
        "n_cells", "lowest", "highest", "first_range", "last_range"
    )
    counts = (
        side_counts.selectExpr("*", "range_no AS first_range", "range_no AS last_range")
        .withColumn("turn", explode(expr("array(turn, '')")))
        .repartition(*_INTERVAL_KEY)
        .groupBy(*_INTERVAL_KEY, "turn", "class_label")
        .agg(*_merge_aggregates("n_rows"), *merge_aggs)
    )
    # Accept a split if (n + k) H of the whole interval, minus that of both sides, exceeds the split's
    # encoding cost: log2(n - 1) + log2(3^k - 2). The row with an empty turn is the whole interval.
    bits = expr("(n_rows + n_classes) * entropy")
    split_cost = expr(
        "log2(greatest(n_rows - 1, 1)) + n_classes * log2(3) + log2(1 - 2 * pow(3, -n_classes))"
    )
    bits_saved = when(col("turn") == "", bits - split_cost).otherwise(-bits)
    window = Window.partitionBy(*_INTERVAL_KEY)
    is_accepted = (F.sum(bits_saved).over(window) > 0) & (
        F.max("n_classes").over(window) > 1
    )
    return (
        summarize_classes(counts, [*_INTERVAL_KEY, "turn"], merge_aggs)
        .withColumn("is_final", ~is_accepted | (F.max("turn").over(window) != "R"))
        .where("is_final = (turn = '')")
        .withColumn("turns", concat("turns", "turn"))
        .drop("turn", "entropy", "n_label")
    )


def _merge_aggregates(*columns: str) -> list[Column]:
    """Build expressions that merge partial aggregates: min or max for bounds, otherwise sum."""
    agg_funcs = {
        "lowest": F.min,
        "first_range": F.min,
        "highest": F.max,
        "last_range": F.max,
    }
    return [agg_funcs.get(name, F.sum)(name).alias(name) for name in columns]


def _filter_points_in_spans(points: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the points inside ``spans`` with their ``turns``, using an equi-join on the range."""
    joined = points.join(spans, ["attr", "range_no"])
    return joined.where("x BETWEEN lowest AND highest").select(*points.columns, "turns")


def _discretize_interval_locally(points: pa.Table) -> pa.Table:
    """Split one small interval into its final bins in memory."""
    values, value_indices = np.unique(points["x"].to_numpy(), return_inverse=True)
    classes, class_indices = np.unique(
        points["class_label"].to_numpy(), return_inverse=True
    )
    prefix_sums = np.zeros((len(values) + 1, len(classes)), np.int64)
    prefix_sums[value_indices + 1, class_indices] = points["n_rows"].to_numpy()
    prefix_sums = prefix_sums.cumsum(axis=0)

    bins, stack = [], [(0, len(values))]
    while stack:
        start, end = stack.pop()
        if offset := _find_accepted_split(
            prefix_sums[start + 1 : end + 1] - prefix_sums[start]
        ):
            stack += [(start, start + offset), (start + offset, end)]
        else:
            bins.append((start, end))

    start, end = np.transpose(bins)
    counts = prefix_sums[end] - prefix_sums[start]
    columns = {
        "attr": pa.repeat(points["attr"][0], len(bins)),
        "lowest": values[start],
        "highest": values[end - 1],
        "n_rows": counts.sum(axis=1),
        "label": pa.array(classes[counts.argmax(axis=1)], points["class_label"].type),
    }
    return pa.table(columns)


def _find_accepted_split(cumulative_counts: np.ndarray) -> int:
    """Return the number of values left of the best split, or 0 if no split is accepted under MDL."""
    total = cumulative_counts[-1]
    left = cumulative_counts[:-1]
    n, k = total.sum(), int(np.count_nonzero(total))
    if k == 1 or not len(left):
        return 0
    bits_saved = _bits(total) - _bits(left) - _bits(total - left)
    best_index = (
        len(left) - 1 - np.rint(bits_saved / n * 10.0**SCORE_DECIMALS)[::-1].argmax()
    )
    counts = np.array([total, left[best_index], total - left[best_index]])
    codebook_bits = (
        np.count_nonzero(counts, axis=1) * _bits(counts) / counts.sum(axis=1)
    )
    cost = (
        math.log2(n - 1)
        + math.log2(3**k - 2)
        - codebook_bits[0]
        + codebook_bits[1]
        + codebook_bits[2]
    )
    return best_index + 1 if bits_saved[best_index] > cost else 0


def _bits(counts: np.ndarray) -> np.ndarray:
    """Return the row count times the class entropy, for class counts along the last axis."""
    other_counts = counts.sum(axis=-1, keepdims=True) - counts
    return (counts * np.log1p(other_counts / np.maximum(counts, 1))).sum(
        axis=-1
    ) / math.log(2)
