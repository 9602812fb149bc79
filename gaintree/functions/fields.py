"""Column expressions for splitting delimited text into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    greatest,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    split,
    transform,
    when,
)

ASCII_WHITESPACE = " \t\n\x0b\f\r"

# Maps common single-character separator patterns to the literal character they match.
_SINGLE_CHARACTER_SEPARATORS = {
    ",": ",",
    ";": ";",
    ":": ":",
    " ": " ",
    "\t": "\t",
    r"\t": "\t",
    r"\|": "|",
    r"\.": ".",
}


def split_fields(
    line: Column, sep: str | Column, split_whitespace: bool = True
) -> Column:
    """Split ``line`` on the regular expression ``sep``.

    With ``split_whitespace``, any remaining ASCII whitespace character is also a separator.
    Consecutive separators are not collapsed and produce empty fields; only trailing empty fields
    are dropped. A blank line returns an empty array.
    """
    if not split_whitespace:
        return _split_at_separator_only(line, sep)
    if isinstance(sep, str) and sep in _SINGLE_CHARACTER_SEPARATORS:
        separators = ASCII_WHITESPACE + _SINGLE_CHARACTER_SEPARATORS[sep]
    else:
        separators = ASCII_WHITESPACE
        line = regexp_replace(line, sep, " ")
    trimmed = nullif(rtrim(line, lit(separators)), lit(""))
    return coalesce(split(trimmed, f"[{separators}]"), _empty_fields())


def _split_at_separator_only(line: Column, sep: str | Column) -> Column:
    fields = split(line, sep)
    last_non_empty_pos = array_max(
        transform(
            fields, lambda field, index: when(field != "", index + 1).otherwise(0)
        )
    )
    is_blank = rtrim(line, lit(ASCII_WHITESPACE)) == ""
    return when(is_blank, _empty_fields()).otherwise(
        F.slice(fields, 1, last_non_empty_pos)
    )


def _empty_fields() -> Column:
    return array().cast("array<string>")


def drop_first_field(fields: Column) -> Column:
    """Return all fields except the first."""
    return F.slice(fields, 2, size(fields))


def drop_last_field(fields: Column) -> Column:
    """Return all fields except the last."""
    return F.slice(fields, 1, greatest(size(fields) - 1, lit(0)))


def parse_position_list(text: Column) -> Column:
    """Parse comma-separated positions such as ``1,3``; an empty string returns an empty array."""
    return regexp_extract_all(text, lit("[0-9]+"), 0).cast("array<int>")
