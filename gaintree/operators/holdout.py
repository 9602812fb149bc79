"""Deterministic train/test splits.

For ``from_scan`` see :func:`gaintree.operators.windows.index_rows`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    rpad,
    struct,
    when,
)
from pyspark.sql.types import NumericType, TimestampType

from gaintree.functions.values import column
from gaintree.operators.staging import checkpoint
from gaintree.operators.windows import index_rows, index_sorted_rows

TRAIN, TEST = "train", "test"

_TRAINING_FRACTION = 2 / 3
_QUANTILE_ERROR = 0.002


def training_size(n_rows: int) -> int:
    """Return the training set size: about the first two thirds of ``n_rows`` ordered rows."""
    last_index = max(n_rows - 1, 0)
    return last_index - last_index // 3


def assign_subset(row_index: Column, n_rows: int) -> Column:
    """Return ``train`` or ``test`` for the row at ``row_index`` out of ``n_rows``."""
    return when(row_index < training_size(n_rows), TRAIN).otherwise(TEST)


def training_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the training subset."""
    return split_df.where(col("subset") == TRAIN)


def held_out_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the test subset."""
    return split_df.where(col("subset") == TEST)


def numbered_holdout(
    df: DataFrame, order_by: Sequence[str], from_scan: bool = False
) -> DataFrame:
    """Add ``row_index`` and ``subset`` using a full sort, which :func:`holdout_split` can avoid."""
    indexed = index_sorted_rows(df, order_by, from_scan)
    return indexed.df.withColumn(
        "subset", assign_subset(col("row_index"), indexed.n_rows)
    )


def holdout_with_keys(
    df: DataFrame, order_by: Sequence[str], from_scan: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with ``subset``, and the :func:`numbered_holdout` of its ``order_by`` columns.

    Only the keys are sorted. Full rows are assigned by comparing their key with the first test key,
    and are shuffled only if they share a key that spans the train/test boundary.
    """
    indexed = index_sorted_rows(df.select(*map(column, order_by)), order_by, from_scan)
    index = col("row_index")
    key = struct(*map(column, order_by))
    keys_df = indexed.df.withColumn("subset", assign_subset(index, indexed.n_rows))
    n_train = training_size(indexed.n_rows)
    boundary = checkpoint(
        keys_df.where(index.between(n_train - 1, n_train)).select(
            index, key.alias("key")
        ),
        is_divided=expr("count(*) = 2 AND min(key) = max(key)"),
    )
    first_test_key = boundary.df.where(index == n_train).select("key").scalar()
    split_df = df.withColumn(
        "subset", when(key < first_test_key, TRAIN).otherwise(TEST)
    )
    if not boundary.facts["is_divided"]:
        return split_df, keys_df
    n_below = keys_df.where(key < first_test_key).count()
    tied_df = index_rows(df.where(key == first_test_key), order_by, from_scan)
    tied_df = tied_df.withColumn(
        "subset", assign_subset(index + n_below, indexed.n_rows)
    )
    return (
        split_df.where(key != first_test_key).unionByName(tied_df.drop("row_index")),
        keys_df,
    )


def holdout_split(
    df: DataFrame, order_by: Sequence[str], from_scan: bool = False
) -> DataFrame:
    """Add ``subset``: ``train`` for the first :func:`training_size` rows, else ``test``.

    If the leading sort key is numeric or a timestamp, approximate quantiles locate a narrow band
    around the boundary. Only that band is sorted; all other rows are assigned by comparison. Exact
    counts ensure that the band contains the boundary, so the result matches a full sort.
    """
    if not isinstance(df.schema[order_by[0]].dataType, (NumericType, TimestampType)):
        return numbered_holdout(df, order_by, from_scan).drop("row_index")

    leading_key = coalesce(column(order_by[0]).cast("double"), lit(float("-inf")))
    quantiles = [
        _TRAINING_FRACTION - 2 * _QUANTILE_ERROR,
        _TRAINING_FRACTION + 2 * _QUANTILE_ERROR,
    ]
    bounds = df.select(leading_key.alias("lead")).approxQuantile(
        "lead", quantiles, _QUANTILE_ERROR
    )
    low, high = bounds or (0.0, 0.0)
    is_below = leading_key < low
    is_above = leading_key > high
    n_rows, n_below, n_above = df.agg(
        count("*"), count_if(is_below), count_if(is_above)
    ).first()

    n_train = training_size(n_rows)
    if n_below > n_train:
        is_below, n_below = lit(False), 0
    if n_above > n_rows - n_train:
        is_above = lit(False)
    band_df = index_rows(df.where(~is_below & ~is_above), order_by, from_scan)
    band_df = band_df.withColumn(
        "subset", assign_subset(col("row_index") + n_below, n_rows)
    )
    outside_df = df.where(is_below | is_above).withColumn(
        "subset", when(is_below, TRAIN).otherwise(TEST)
    )
    return outside_df.unionByName(band_df.drop("row_index"))


def lexicographic_index(number: Column, n_rows: int) -> Column:
    """Return the index of ``number`` in 0 to ``n_rows - 1`` sorted as strings: 0, 1, 10, 100, ..., 2.

    The index is computed arithmetically, with one term per digit length, to avoid a sort. A shorter
    number precedes ``number`` if it is at most the prefix of the same length; any other number
    precedes it if it is less than ``number`` right-padded with zeros.
    """
    digits = number.cast("string")
    index = lit(1).cast("bigint")
    for length in range(1, len(str(max(n_rows - 1, 0))) + 1):
        aligned = rpad(digits, length, "0").cast("bigint")
        upper_bound = when(F.length(digits) > length, aligned + 1).otherwise(aligned)
        index = index + least(upper_bound, lit(n_rows)) - 10 ** (length - 1)
    return when(number == 0, 0).otherwise(index)
