"""Column expressions for building tree node keys and formatting them as paths and rules.

A node key concatenates its conditions from the root down, each as ``:position=value``; the root key
is empty. ``%`` and ``:`` in values are percent-encoded, so keys are unambiguous for any value and
ancestor keys are prefixes of the node's key. Formatted paths are not encoded: they are for display
only and are never used to identify a node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    call_function,
    concat,
    get,
    getbit,
    instr,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

ROOT = ""
ESCAPES = (("%", "%25"), (":", "%3A"))

THRESHOLD_BRANCHES = ("low", "high", "?")
"""Branches of a numeric split: at or below the threshold, above it, and missing."""


def child(node: Column, attr: Column, value: Column) -> Column:
    """Return the key of the child of ``node`` where attribute ``attr`` equals ``value``."""
    for char, escaped in ESCAPES:
        value = replace(value, lit(char), lit(escaped))
    return concat(node, lit(":"), attr.cast("string"), lit("="), value)


def depth(node: Column) -> Column:
    """Return the number of conditions in ``node``."""
    return octet_length(node) - octet_length(replace(node, lit(":")))


def ancestor(node: Column, at_depth: Column) -> Column:
    """Return the key of the ancestor of ``node`` at depth ``at_depth``."""
    return call_function("substring_index", node, lit(":"), at_depth + 1)


def parent(node: Column) -> Column:
    """Return the key of the parent of ``node``, or null for the root."""
    return when(node != ROOT, ancestor(node, depth(node) - 1))


def path_keys(node: Column) -> Column:
    """Return the keys of all nodes from the root to ``node``, inclusive."""
    return transform(sequence(lit(0), depth(node)), lambda level: ancestor(node, level))


def last_branch_value(node: Column) -> Column:
    """Return the value of the branch that leads to ``node`` from its parent."""
    return _value(substring_index(node, ":", -1))


def conditions(node: Column) -> Column:
    """Parse ``node`` into its conditions, root first, as ``array<struct<attr, attr_value>>``."""

    def parse_condition(segment: Column) -> Column:
        attr = substring_index(segment, "=", 1).cast("int")
        return struct(attr.alias("attr"), _value(segment).alias("attr_value"))

    return transform(array_remove(split(node, ":"), ""), parse_condition)


def subsets(items: Column) -> Column:
    """Return every subset of an array with its complement, as ``array<struct<kept, dropped>>``."""

    def split_by_mask(mask: Column) -> Column:
        subset = F.filter(items, lambda _, index: getbit(mask, index) == 1)
        complement = F.filter(items, lambda _, index: getbit(mask, index) == 0)
        return struct(subset.alias("kept"), complement.alias("dropped"))

    return transform(
        sequence(lit(0), F.pow(2, size(items)).cast("int") - 1), split_by_mask
    )


def format_conditions(conds: Column, names: Sequence[str] | None = None) -> Column:
    """Format :func:`conditions` as ``position=value:position=value``, using ``names`` if given."""

    def format_condition(cond: Column) -> Column:
        attr = (
            get(lit(list(names)), cond["attr"])
            if names
            else cond["attr"].cast("string")
        )
        return concat(attr, lit("="), cond["attr_value"])

    return array_join(transform(conds, format_condition), ":")


def format_path(node: Column, names: Sequence[str] | None = None) -> Column:
    """Format the path to ``node``, e.g. ``0=sunny:2=high``. The root path is empty."""
    if names:
        return format_conditions(conditions(node), names)
    return _unescape(substr(node, lit(2)))


def rule_text(path: Column, label: Column) -> Column:
    """Format a rule as ``path:class``, or ``:class`` if it has no conditions."""
    return concat(path, lit(":"), label)


def _value(segment: Column) -> Column:
    return _unescape(substr(segment, instr(segment, "=") + 1))


def _unescape(text: Column) -> Column:
    for char, escaped in reversed(ESCAPES):
        text = replace(text, lit(escaped), lit(char))
    return text
