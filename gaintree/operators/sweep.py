"""Exact, parallel scoring of cut points for binary splits.

Scoring a cut needs the class counts to its left, which is a running sum over sorted values. One
window per attribute would sort a whole column in one task, so the sum is computed in two steps over
the ranges of :mod:`gaintree.operators.ranges`:

1. A small table of class counts per range gives the running sums at the start of each range. It
   also bounds the best score inside each range, as in Alsabti et al., *CLOUDS* (1998).
2. The values of each range are sorted and scanned in parallel. When only the best cut is needed,
   ranges whose upper bound is below the best known score are pruned before the shuffle.

Gain is computed from the entropy of the branch rather than the class: ``n * gain`` equals the total
split information in bits minus the *residual*, the total conditional entropy of the branch given
the class. Moving the cut past a value changes only its own class's term of the residual, so a
single running sum handles any number of classes.

The functions here take *ranged cells* ``(*keys, range_no, x, class_label, n_rows)`` and process
each group of ``keys`` independently. Any cells with a null ``x`` form a third branch of each cut.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    lead,
    least,
    max_by,
    struct,
    try_divide,
)

from gaintree.functions.information import (
    weighted_information_gain,
    weighted_binary_entropy,
)
from gaintree.operators.joins import join_null_safe
from gaintree.operators.scores import ranking_key
from gaintree.operators.staging import StagedFrame, checkpoint

Criterion = Literal["gain", "gain_ratio"]

# Ranges within this tolerance of the best known score are still scanned, so ties are not pruned.
_BOUND_TOLERANCE = 1e-7
# Residual deltas cancel exactly in decimal arithmetic, even after a trillion rows.
_EXACT_DECIMAL_TYPE = "decimal(36, 20)"

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def all_cuts(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score the cut between each pair of adjacent distinct values.

    Returns ``(*keys, threshold, separator, n_left, n_right, n_missing, gain, gain_ratio)``.
    ``threshold`` is the midpoint. ``separator`` is the same, but falls back to the left value when
    rounding or overflow prevents the midpoint from separating the two doubles.
    """
    return _sweep(
        cells, keys, checkpoint(_summarize_ranges(count_ranges(cells, keys), keys))
    )


def range_end_cuts(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score only the cut after the last value of each range, which avoids sorting the values.

    Returns ``(*keys, n_rows, threshold, n_left, gain_ratio)``, with that value as the threshold.
    """
    return _score_range_ends(_summarize_ranges(count_ranges(cells, keys), keys)).select(
        *keys,
        expr("n_known AS n_rows"),
        expr("highest AS threshold"),
        expr("n_before + n AS n_left"),
        "gain_ratio",
    )


def best_cuts(
    cells: DataFrame, keys: Sequence[str], criterion: Criterion = "gain_ratio"
) -> DataFrame:
    """Return each group's best row of :func:`all_cuts`, breaking ties by highest threshold."""
    ranges = checkpoint(
        select_candidate_ranges(count_ranges(cells, keys), keys, criterion)
    )
    if ranges.is_small:
        range_keys = [*keys, "range_no"]
        cells = join_null_safe(
            cells, ranges.lookup(ranges.df.select(range_keys)), range_keys, "semi"
        )
    return best_cuts_within(cells, keys, ranges, criterion)


def best_cuts_within(
    cells: DataFrame, keys: Sequence[str], ranges: StagedFrame, criterion: Criterion
) -> DataFrame:
    """Return each group's best cut within the ranges from :func:`select_candidate_ranges`.

    Cells in other ranges may be omitted from the input.
    """
    cuts = _sweep(cells, keys, ranges)
    cut_struct = struct(*(name for name in cuts.columns if name not in keys))
    best_cut = max_by(cut_struct, ranking_key(criterion, "n_left"))
    return cuts.groupBy(*keys).agg(best_cut.alias("best")).select(*keys, "best.*")


def count_ranges(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate cells into ``(*keys, range_no, class_label, n_rows, n_cells, lowest, highest)``."""
    return cells.groupBy(*keys, "range_no", "class_label").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("count(*) AS n_cells"),
        expr("min(x) AS lowest"),
        expr("max(x) AS highest"),
    )


def _class_sums(range_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute cumulative counts and residuals for each group, range and class.

    ``n`` is the class's row count in this range, ``class_before`` in lower ranges, and
    ``class_total`` in all ranges. ``start`` and ``end`` are the class's residual at the range
    boundaries. Missing values form a null range, which sorts first.
    """
    counts = range_counts.selectExpr(
        "*",
        "if(range_no IS NULL, 0, n_rows) AS n",
        "if(range_no IS NULL, n_rows, 0) AS n_missing",
    )
    n = col("n")
    class_before = col("class_before")
    class_total = col("class_total")
    class_window = Window.partitionBy(*keys, "class_label").orderBy("range_no")
    window_sums = {
        "class_before": F.sum(n).over(class_window.rowsBetween(*_CUMULATIVE_FRAME)) - n,
        "class_total": F.sum(n).over(class_window.rowsBetween(*_UNBOUNDED_FRAME)),
    }
    residuals = {
        "start": _class_residual(class_before),
        "end": _class_residual(class_before + n)
        + weighted_binary_entropy(class_total, col("n_missing")),
    }
    return counts.repartition(*keys).withColumns(window_sums).withColumns(residuals)


def _summarize_ranges(range_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the starting running sums and their increments for each group and range.

    ``n_before`` and ``residual`` are the starting sums, and ``n`` and ``change`` the increments.
    ``n_known`` and ``n_missing`` are group totals. ``classes`` holds the same statistics per class.
    """
    class_fields = "class_label, class_before, class_total, n AS class_n, end - start AS class_change"
    ranges = (
        _class_sums(range_counts, keys)
        .groupBy(*keys, "range_no")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n_missing) AS n_missing"),
            expr("min(lowest) AS lowest"),
            expr("max(highest) AS highest"),
            expr(
                f"sum(cast(end AS {_EXACT_DECIMAL_TYPE}) - cast(start AS {_EXACT_DECIMAL_TYPE})) AS change"
            ),
            expr(f"collect_list(struct({class_fields})) AS classes"),
        )
    )
    range_window = Window.partitionBy(*keys).orderBy("range_no")
    running_window = range_window.rowsBetween(*_CUMULATIVE_FRAME)
    n = col("n")
    residual_delta = col("change")
    ranges = ranges.withColumns(
        {
            "n_before": F.sum(n).over(running_window) - n,
            "n_known": F.sum(n).over(range_window.rowsBetween(*_UNBOUNDED_FRAME)),
            "n_missing": F.sum("n_missing").over(running_window),
            "residual": (
                F.sum(residual_delta).over(running_window) - residual_delta
            ).cast("double"),
            "change": residual_delta.cast("double"),
            "next_lowest": lead("lowest").over(range_window),
        }
    )
    missing_bits = weighted_binary_entropy(col("n_known"), col("n_missing"))
    return ranges.where("range_no IS NOT NULL").withColumn("missing_bits", missing_bits)


def select_candidate_ranges(
    counts: DataFrame, keys: Sequence[str], criterion: Criterion
) -> DataFrame:
    """Select the ranges that may contain their group's best cut, using only :func:`count_ranges`.

    Split information is concave in the left count, so it is bounded above by its tangent at the
    midpoint of a range. The tangent minus the residual is a sum of one convex term per class, and
    each term is maximized where the class lies entirely left or entirely right of the cut.
    """
    ranges = _summarize_ranges(counts, keys)
    max_increase = "greatest(slope * c.class_n - c.class_change, 0)"
    bound_offset = (
        f"aggregate(classes, 0D, (total, c) -> total + {max_increase}) - slope * n / 2"
    )
    max_gain_bits = (
        _split_info_bits(col("middle")) + expr(bound_offset) - col("residual")
    )
    if criterion == "gain":
        min_denominator = expr("n_known + n_missing")
    else:
        min_left = expr("n_before + 1")
        max_left = expr("least(n_before + n, n_known - 1)")
        min_denominator = least(_split_info_bits(min_left), _split_info_bits(max_left))
    best_score = F.max(expr(f"if(next_lowest IS NULL, 0, {criterion})"))
    return (
        _score_range_ends(ranges)
        .withColumn(
            "to_beat", best_score.over(Window.partitionBy(*keys)) - _BOUND_TOLERANCE
        )
        .selectExpr(
            "*", "n_before + n / 2 AS middle", "log2(n_known / middle - 1) AS slope"
        )
        .where(max_gain_bits >= col("to_beat") * min_denominator)
        .select(ranges.columns)
    )


def _sweep(cells: DataFrame, keys: Sequence[str], ranges: StagedFrame) -> DataFrame:
    """Score every cut whose left value lies in one of ``ranges``."""
    range_keys = [*keys, "range_no"]
    stat_cols = [
        "n_before",
        "n_known",
        "n_missing",
        "missing_bits",
        "residual",
        "next_lowest",
    ]
    offsets = ranges.df.select(*range_keys, *stat_cols, inline("classes"))
    # Aggregate before repartitioning so that a very frequent value does not skew one partition.
    value_counts = (
        cells.groupBy(*range_keys, "x", "class_label")
        .agg(expr("sum(n_rows) AS n"))
        .repartition(*range_keys)
    )
    value_counts = join_null_safe(
        value_counts, ranges.lookup(offsets), [*range_keys, "class_label"]
    )

    n, class_left = col("n"), col("class_left")
    class_window = (
        Window.partitionBy(*range_keys, "class_label")
        .orderBy("x")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    value_window = Window.partitionBy(*range_keys).orderBy("x")
    running_window = value_window.rowsBetween(*_CUMULATIVE_FRAME)
    residual_delta = _class_residual(class_left) - _class_residual(class_left - n)
    cuts = (
        value_counts.withColumn(
            "class_left", col("class_before") + F.sum(n).over(class_window)
        )
        .withColumns(
            {
                "n_left": col("n_before") + F.sum(n).over(running_window),
                "residual": col("residual")
                + F.sum(residual_delta).over(running_window),
                "next_x": coalesce(lead("x").over(value_window), "next_lowest"),
            }
        )
        .where("next_x > x")
    )
    return _score_cuts(cuts, col("n_left"), col("residual")).select(
        *keys,
        expr("(x + next_x) / 2 AS threshold"),
        expr("if(threshold >= x AND threshold < next_x, threshold, x) AS separator"),
        "n_left",
        expr("n_known - n_left AS n_right"),
        "n_missing",
        "gain",
        "gain_ratio",
    )


def _class_residual(class_left: Column) -> Column:
    return weighted_binary_entropy(class_left, col("class_total") - class_left)


def _split_info_bits(n_left: Column) -> Column:
    return weighted_binary_entropy(n_left, col("n_known") - n_left) + col(
        "missing_bits"
    )


def _score_range_ends(ranges: DataFrame) -> DataFrame:
    return _score_cuts(ranges, expr("n_before + n"), expr("residual + change"))


def _score_cuts(cuts: DataFrame, n_left: Column, residual: Column) -> DataFrame:
    """Add the ``gain`` and ``gain_ratio`` of the cut after ``n_left`` rows."""
    n_rows = expr("n_known + n_missing")
    split_info = col("split_info")
    gain = weighted_information_gain(split_info, residual / n_rows)
    return cuts.withColumn("split_info", _split_info_bits(n_left) / n_rows).withColumns(
        {"gain": gain, "gain_ratio": try_divide(gain, split_info)}
    )
