"""Helpers for collecting results and comparing them as multisets of rows."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import DataFrame


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a tolerance for floats and strict type checks."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for act, exp in zip(actual, expected, strict=False):
        assert len(act) == len(exp) and all(
            map(_values_equal, act, exp)
        ), f"{act} != {exp}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def read_sorted_lines(output_dir):
    """Return the sorted lines of all part files in a Spark text output directory."""
    part_files = Path(output_dir).glob("part-*")
    return sorted(
        line for path in part_files for line in path.read_text().split("\n")[:-1]
    )


def collect_all(spark, plan, input_dirs):
    """Run ``plan`` on each input directory concurrently and collect the rows of each run."""
    with ThreadPoolExecutor(len(input_dirs)) as pool:
        return list(
            pool.map(lambda input_dir: plan(spark, input_dir).collect(), input_dirs)
        )
