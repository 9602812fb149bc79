"""Tests that every plan with an exact result matches its brute-force reference implementation."""

from __future__ import annotations

import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

import gaintree.plans
from gaintree.cluster import BROADCAST_SETTING, TASK_CELLS_SETTING
from tests.brute import (
    rule_analysis,
    scores_and_cuts,
    tables,
    text_jobs,
    trees_and_rules,
)
from tests.compare import assert_same_rows

PLANS = {
    name: function
    for info in pkgutil.iter_modules(gaintree.plans.__path__, "gaintree.plans.")
    for name, function in inspect.getmembers(
        import_module(info.name), inspect.isfunction
    )
    if function.__module__ == info.name != "gaintree.plans.catalog"
    and not name.startswith("_")
}

REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (rule_analysis, scores_and_cuts, text_jobs, trees_and_rules)
    for name in PLANS
    if hasattr(module, name)
}

# Checked by their error bounds or held-out accuracy in test_estimates.py and test_classifiers.py.
INEXACT_PLANS = {
    "approx_field_cardinality",
    "approx_threshold_scores",
    "sampled_attribute_gains",
    "bagged_tree_vote",
    "binary_tree_baseline",
    "boosted_tree_vote",
    "select_ordered_rule_set",
    "stream_grow_tree",
}

# Simulate a very large input: no broadcast joins, and tree nodes too large for a single task.
# Also disable ANSI mode and use a non-default session time zone.
STRESS_SETTINGS = {
    BROADCAST_SETTING: "0",
    TASK_CELLS_SETTING: "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}

CASES = [
    (case, name) for case in ("odd", "empty") for name in REFERENCE_IMPLEMENTATIONS
]


@pytest.fixture(scope="module")
def folders(odd_dir, empty_dir):
    return {"odd": odd_dir, "empty": empty_dir, "strained": odd_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since each mostly waits on small Spark jobs."""
    stress_session = spark.newSession()
    for key, value in STRESS_SETTINGS.items():
        stress_session.conf.set(key, value)

    def run_plan(case, name):
        result = PLANS[name](
            stress_session if case == "strained" else spark, folders[case]
        )
        return ", ".join(map(" ".join, result.dtypes)), result.collect()

    items = (item for item in request.session.items if "results" in item.fixturenames)
    selected = dict.fromkeys(
        (x.callspec.params["case"], x.callspec.params["name"]) for x in items
    )
    pool = ThreadPoolExecutor(5)
    yield {key: pool.submit(run_plan, *key) for key in selected}
    pool.shutdown(cancel_futures=True)


def test_every_plan_is_covered():
    assert set(PLANS) == set(REFERENCE_IMPLEMENTATIONS) | INEXACT_PLANS


@pytest.mark.parametrize(("case", "name"), CASES)
def test_plan_matches_brute_force(results, folders, case, name):
    _, rows = results[case, name].result()
    assert_same_rows(rows, REFERENCE_IMPLEMENTATIONS[name](tables.load(folders[case])))
