"""Helpers for casting attribute values to categories, parsing numbers and formatting output."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, java_method, length, lit, when
from pyspark.sql.types import DataType, DoubleType

MISSING = "?"
"""Placeholder category for nulls in counts and formatted output."""

NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
"""Plain decimal or scientific notation; no whitespace, type suffixes, hexadecimal or ``NaN``."""

# Up to 15 digits plus a decimal point, no two decimals of the same length map to the same double.
_UNAMBIGUOUS_LENGTH = 16
_SHORTEST_PRINTER = "com.fasterxml.jackson.core.io.NumberOutput"


def column(name: str) -> Column:
    """Return the top-level column ``name``, quoted so that it may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def finite(number: Column) -> Column:
    """Cast ``number`` to double, mapping NaN and infinities to null and -0.0 to 0.0."""
    double = number.cast("double")
    return when(F.abs(double) < float("inf"), double + 0.0)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite double; return null unless the entire string is valid."""
    return when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), finite(text.try_cast("double")))


def double_text(number: Column) -> Column:
    """Format a double as the shortest decimal that round-trips, e.g. ``84.0`` or ``1.0E7``.

    Before Java 19 a cast can emit too many digits (``2e23`` as ``1.9999999999999998E23``), so
    long results are reformatted with the exact Jackson formatter bundled with Spark.
    """
    text = number.cast("string")
    shortest = java_method(lit(_SHORTEST_PRINTER), lit("toString"), number, lit(True))
    return when(length(text) > _UNAMBIGUOUS_LENGTH, shortest).otherwise(text)


def format_double(number: float) -> str:
    """Format a finite Python float to match the output of :func:`double_text`."""
    number = float(number)
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    mantissa, exponent = f"{Decimal(repr(number)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value of any atomic type as a string, preserving nulls."""
    return (
        double_text(value)
        if isinstance(data_type, DoubleType)
        else value.cast("string")
    )


def category(value: Column) -> Column:
    """Cast a value to a category string, replacing null with :data:`MISSING`."""
    return coalesce(value.cast("string"), lit(MISSING))


def bin_name(number: Column, threshold: Column, threshold_text: Column) -> Column:
    """Return the bin label: ``>t`` above the threshold, ``<t`` at or below it, null for null."""
    high_label, low_label = (concat(lit(sign), threshold_text) for sign in "><")
    return when(number > threshold, high_label).when(number <= threshold, low_label)
