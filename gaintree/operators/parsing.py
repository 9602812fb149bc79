"""Parse lines of delimited text into labelled rows.

The line format is ``[ID SEP] attribute SEP ... SEP class``. Quoting is not supported.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    get,
    lit,
    raise_error,
    size,
    struct,
    when,
)

from gaintree.functions.fields import split_fields, drop_first_field
from gaintree.functions.values import column, parse_number
from gaintree.operators.reshape import Features, features_by_position, stack_by_position
from gaintree.operators.staging import compute_once

_log = logging.getLogger(__name__)

OnMalformed = Literal["error", "drop"]

OK = "ok"
BLANK = "blank"
HEADER = "header"
BAD_WIDTH = "bad_width"
BAD_NUMBER = "bad_number"


@dataclass(frozen=True)
class TextFormat:
    """Parsing options for a delimited text dataset.

    Attributes:
        sep: regular expression that matches the delimiter.
        header: whether the input starts with a header. Later files keep their first line.
        has_id: whether the first field is a row ID rather than an attribute.
        numeric: zero-based positions of the numeric attributes, excluding the ID.
        n_attributes: number of attributes; defaults to the most common count among data lines.
        on_malformed: whether to fail on or drop lines with a wrong field count or invalid number.
        split_whitespace: whether ASCII whitespace also acts as a delimiter.
    """

    sep: str = ","
    header: bool = False
    has_id: bool = False
    numeric: tuple[int, ...] = ()
    n_attributes: int | None = None
    on_malformed: OnMalformed = "error"
    split_whitespace: bool = True


def attribute_names(n_attributes: int) -> list[str]:
    """Generate default column names from attribute positions."""
    return [f"attr_{position}" for position in range(n_attributes)]


def with_fields(
    lines: DataFrame, sep: str | Column, split_whitespace: bool = True
) -> DataFrame:
    """Split ``line_text`` into ``fields`` and flag lines with no fields as ``is_blank``."""
    fields = split_fields(col("line_text"), sep, split_whitespace)
    return compute_once(lines, "fields", fields).withColumn(
        "is_blank", size("fields") == 0
    )


def drop_header(lines: DataFrame) -> DataFrame:
    """Remove the line that the reader marked as the first of the input."""
    return lines.where("NOT is_first")


def drop_id(lines: DataFrame) -> DataFrame:
    """Remove the leading ID from each line's ``fields``."""
    return lines.withColumn("fields", drop_first_field(col("fields")))


def line_status(n_attributes: Column, has_bad_number: Column) -> Column:
    """Return the first matching status: ``blank``, ``bad_width``, ``bad_number`` or ``ok``."""
    return (
        when(col("is_blank"), BLANK)
        .when(size("fields") != n_attributes + 1, BAD_WIDTH)
        .when(has_bad_number, BAD_NUMBER)
        .otherwise(OK)
    )


def check_lines(
    lines: DataFrame, names: Sequence[str], numeric: Sequence[int] = ()
) -> DataFrame:
    """Validate each line, adding ``status``, one column per attribute, and ``class_label``.

    Attributes at the ``numeric`` positions are parsed as doubles. The parsed columns are valid
    only where the status is ``ok``.
    """
    if any(not 0 <= position < len(names) for position in numeric):
        raise ValueError(
            f"numeric positions {list(numeric)} must be below {len(names)}"
        )
    fields = [get("fields", position) for position in range(len(names) + 1)]
    typed_cols = [
        (parse_number(field) if position in numeric else field).alias(name)
        for position, (field, name) in enumerate(
            zip(fields, [*names, "class_label"], strict=True)
        )
    ]
    parse_failures = (col("_row")[names[position]].isNull() for position in numeric)
    status = line_status(lit(len(names)), reduce(or_, parse_failures, lit(False)))
    return compute_once(lines, "_row", struct(*typed_cols)).select(
        *lines.columns, status.alias("status"), "_row.*"
    )


def to_labeled_table(
    lines: DataFrame,
    names: Sequence[str] | None = None,
    on_malformed: OnMalformed = "error",
    numeric: Sequence[int] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse ``fields`` into the columns ``(*keep, *names, class_label)``, skipping blank lines.

    If ``names`` is omitted, the schema is inferred from the most common field count, preferring
    the larger on a tie. If lines with other field counts are then dropped, a warning logs how many.
    """
    if on_malformed not in ("error", "drop"):
        raise ValueError(
            f"on_malformed must be 'error' or 'drop', not {on_malformed!r}"
        )
    if names is None:
        n_fields, n_mismatched = _most_common_width(lines)
        if n_mismatched and on_malformed == "drop":
            _log.warning(
                "Dropping %d lines that do not have %d fields", n_mismatched, n_fields
            )
        names = attribute_names(
            max(numeric, default=0) + 1 if n_fields is None else n_fields - 1
        )

    status = col("status")
    is_valid = status == OK
    if on_malformed == "error":
        error_message = format_string("malformed line (%s): %s", status, "line_text")
        is_valid = when(status.isin(OK, BLANK), is_valid).otherwise(
            raise_error(error_message)
        )
    return (
        check_lines(lines, names, numeric)
        .where(is_valid)
        .select(*keep, *names, "class_label")
    )


def _most_common_width(lines: DataFrame) -> tuple[int | None, int | None]:
    """Return the most common field count and the number of non-blank lines that differ from it."""
    widths = lines.where("NOT is_blank").groupBy(size("fields").alias("width")).count()
    return widths.selectExpr(
        "max(struct(count, width)).width", "sum(count) - max(count)"
    ).first()


def profile_numbers(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the ``attr_value`` strings that parse as numbers in each group.

    Returns ``(*keys, n_rows, n_numbers, all_numeric)``; nulls are not counted.
    """
    counts = cells.groupBy(*keys).agg(
        count("attr_value").alias("n_rows"),
        count(parse_number(col("attr_value"))).alias("n_numbers"),
    )
    return counts.withColumn("all_numeric", expr("n_rows > 0 AND n_numbers = n_rows"))


def numeric_columns(df: DataFrame, columns: Features) -> DataFrame:
    """Detect all-numeric columns and return ``(attr, n_rows, n_numbers, all_numeric)``."""
    string_cols = {
        attr: column(name).cast("string")
        for attr, name in features_by_position(columns).items()
    }
    return profile_numbers(
        df.select(stack_by_position(string_cols, "attr_value")), ["attr"]
    )
