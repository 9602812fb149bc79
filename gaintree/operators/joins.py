"""Null-safe and skew-aware joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gaintree.cluster import get_parallelism
from gaintree.operators.staging import checkpoint, store


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. The result keeps the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    return joined.drop(*right_aliases.values())


def apply_per_distinct_key(
    rows: DataFrame, key: str, answer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``answer`` to the distinct values of ``key`` and join the results back to ``rows``.

    If the results are too large to broadcast, a shuffle join is used for all but the hot keys. A key
    is hot if it has more than half of an average task's rows, so there are at most two per task.
    """
    key_counts = rows.groupBy(key).agg(expr("count(*) AS _copies"))
    results = store(answer(key_counts), n_copies=F.sum("_copies"))
    if results.is_small:
        return rows.join(results.lookup(), key).drop("_copies")
    hot_key_threshold = results.facts["n_copies"] / (
        2 * get_parallelism(rows.sparkSession)
    )
    hot_keys = checkpoint(results.df.where(col("_copies") > hot_key_threshold))
    non_skewed_rows = rows.join(hot_keys.lookup(), key, "anti").join(
        results.strict_lookup(), key
    )
    return (
        rows.join(hot_keys.lookup(), key).unionByName(non_skewed_rows).drop("_copies")
    )
