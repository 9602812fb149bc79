"""Tests that compare each plan's output with its reference SQL query, run in DuckDB."""

from __future__ import annotations

from importlib import import_module

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.odd_tables import SCHEMAS


def _statements(module_name):
    plans = import_module(f"gaintree.plans.{module_name}")
    for name, sql in vars(import_module(f"gaintree.plans.{module_name}_sql")).items():
        if name.isupper() and callable(plan := getattr(plans, name.lower(), None)):
            yield pytest.param(plan, sql, id=name.lower())


MODULES = ("attributes", "cuts", "maintenance", "reshaping", "trees")


@pytest.mark.parametrize(
    ("plan", "sql"), [case for name in MODULES for case in _statements(name)]
)
def test_plan_matches_sql(spark, data_root, plan, sql):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
        expected = conn.sql(sql)
        actual = plan(spark, str(data_dir))
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())
