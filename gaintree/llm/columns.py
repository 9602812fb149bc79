"""Column expressions that safely handle arbitrary column names and text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftrightunsigned,
    xxhash64,
)

from gaintree.functions.values import column
from gaintree.operators.staging import compute_once

WORD = r"[^\x20\x09-\x0D]+"
"""Regex for a word: a run of characters other than ASCII whitespace."""


def clean_text_column(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def word_count(text: Column) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def is_finite_vector(vector: Column) -> Column:
    """Return whether an array is non-null and contains only finite numbers."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def unit_hash(*keys: Column) -> Column:
    """Hash ``keys`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def unused_prefix(df: DataFrame) -> str:
    """Return a prefix for temporary columns that no column name in ``df`` starts with."""
    prefix = "_w_"
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix = "_" + prefix
    return prefix


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row."""
    temp_col = unused_prefix(df)
    struct_df = compute_once(df, temp_col, struct)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )
