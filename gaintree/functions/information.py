"""Entropy and derived metrics. All information quantities are in bits."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    lit,
    log1p,
    min_by,
    rint,
    sqrt,
    struct,
    when,
)

SCORE_DECIMALS = 9
"""Scores equal to this many decimal places are tied, so summation order cannot affect ranking."""

NOISE_TOLERANCE = 1e-12
"""Relative tolerance below which a difference is floating-point noise and is treated as 0."""

DEFAULT_Z = 0.69
"""Z-score for the standard 25% confidence level used in pessimistic error estimates."""


def weighted_entropy(n: str) -> Column:
    """Aggregate the counts in the SQL expression ``n`` into their entropy times their sum.

    The standard one-pass formula ``N log N - sum(n log n)`` suffers catastrophic cancellation when
    one count is close to ``N``. The largest count's term therefore uses ``log1p`` of the rest, and
    only the other counts, each at most half of ``N``, use the standard formula. The result is
    accurate to about 14 digits, and exactly 0 for a single count.
    """
    largest = f"double(max({n}))"
    rest = _sum_except(f"double({n})", largest)
    rest_terms = _sum_except(f"{n} * log2({n})", f"{largest} * log2({largest})")
    largest_bits = f"{largest} * log1p({rest} / {largest}) / ln(2)"
    bits = f"{largest_bits} + {rest} * log2({largest} + {rest}) - {rest_terms}"
    return expr(f"if(count({n}) > 1, {bits}, 0D)")


def _sum_except(term: str, excluded: str) -> str:
    """Build SQL for a sum minus one term. Integer parts are summed separately to stay exact."""
    integer_sum = f"sum(rint({term})) - rint({excluded})"
    return f"({integer_sum} + (sum({term} - rint({term})) - ({excluded} - rint({excluded}))))"


def entropy(count_col: str) -> Column:
    """Aggregate the counts in ``count_col`` into their entropy."""
    return coalesce(weighted_entropy(count_col) / F.sum(count_col), lit(0.0))


def weighted_information_gain(split_bits: Column, residual_bits: Column) -> Column:
    """Return information gain times row count, as ``N * H(branch) - N * H(branch | class)``.

    In this form both terms are on the scale of the gain ratio's denominator, so the ratio stays
    numerically stable even for highly imbalanced splits.
    """
    gain = split_bits - residual_bits
    return when(gain > NOISE_TOLERANCE * split_bits, gain).otherwise(0.0)


def majority_label(label: Column, count: Column) -> Column:
    """Aggregate to the label with the highest count, breaking ties by the smallest label."""
    return min_by(label, when(count.isNotNull(), struct(-count, label)))


def weighted_binary_entropy(a: Column, b: Column) -> Column:
    """Return the entropy of a binary split into ``a`` and ``b`` rows, times the total row count.

    Uses ``log1p`` to stay accurate even when one side has only 1e-12 of the rows. Returns 0 if
    either side is empty.
    """
    epsilon = lit(1e-100)
    nats = a * log1p(b / greatest(a, epsilon)) + b * log1p(a / greatest(b, epsilon))
    return nats * (1 / math.log(2))


def snap_to_zero(bits: Column) -> Column:
    """Replace magnitudes below :data:`NOISE_TOLERANCE` with 0."""
    return when(F.abs(bits) < NOISE_TOLERANCE, 0.0).otherwise(bits)


def score_sort_key(score: Column) -> Column:
    """Return a rounded sort key for ``score`` so that near-equal scores tie."""
    return rint(score * 10.0**SCORE_DECIMALS)


def wilson_upper_bound(
    n_rows: Column, n_errors: Column, z: float = DEFAULT_Z
) -> Column:
    """Return the Wilson interval's upper bound for the error rate ``n_errors / n_rows``."""
    n = n_rows.cast("double")
    errors = n_errors.cast("double")
    margin = z * sqrt(errors * (n - errors) / n + z * z / 4)
    return (errors + z * z / 2 + margin) / (n + z * z)
