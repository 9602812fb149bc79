"""Tests for tree growth, rules and models."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

import gaintree
from gaintree.cluster import TASK_CELLS_SETTING
from gaintree.operators.growth import grow_tree
from gaintree.operators.reshape import aggregate_patterns
from gaintree.operators.rulesets import rule_text, shorten_rules
from gaintree.operators.staging import literal_table
from gaintree.operators.subtrees import finish_subtrees
from tests.brute import learning as ml
from tests.brute.trees_and_rules import simplify_tree_rules
from tests.compare import assert_same_rows

LETTERS = st.sampled_from("abc")

# Each case holds the input rows (class label last) and the expected rules with their stop reasons.
EDGE_CASES = {
    "xor splits at zero gain": (
        "0 0 n/0 1 y/1 0 y/1 1 n",
        dict.fromkeys(["1=0:0=0:n", "1=0:0=1:y", "1=1:0=0:y", "1=1:0=1:n"], "pure"),
    ),
    "attributes run out": (
        "a yes/a no/b yes",
        {"0=a:no": "exhausted", "0=b:yes": "pure"},
    ),
    "labels conflict": (
        "a x y/a x n/a x y/b z n",
        {"1=x:y": "no_split", "1=z:n": "pure"},
    ),
    "constant attribute": ("a k yes/b k no", {"0=a:yes": "pure", "0=b:no": "pure"}),
    "tied attributes": ("a p yes/b q no", {"1=p:yes": "pure", "1=q:no": "pure"}),
    "reserved characters": (
        "a_b:% yes/c#d, no",
        {"0=a_b:%:yes": "pure", "0=c#d,:no": "pure"},
    ),
    "pure root": ("a x yes/b y yes", {":yes": "pure"}),
    "no attributes": ("yes/no/yes", {":yes": "exhausted"}),
}


def collect_rules(rules_df):
    return {row.rule for row in rules_df.collect()}


def test_textbook_tree(weather):
    nodes_df = gaintree.fit_tree(
        weather, ["outlook", "temperature", "humidity", "wind"], "play"
    )
    assert collect_rules(gaintree.tree_rules(nodes_df)) == {
        "0=overcast:yes",
        "0=rain:3=strong:no",
        "0=rain:3=weak:yes",
        "0=sunny:2=high:no",
        "0=sunny:2=normal:yes",
    }


def test_numeric_model_classifies_after_save_and_load(spark, weather, tmp_path):
    numeric = ["temp_f", "humidity_pct"]
    assert not gaintree.TreeModel.is_stored(spark, str(tmp_path))
    fitted = gaintree.TreeModel.fit(
        weather, ["outlook", *numeric, "wind"], "play", numeric
    )
    fitted.save(str(tmp_path))
    model = gaintree.TreeModel.load(spark, str(tmp_path))
    assert collect_rules(model.rules(strict=True)) == {
        "1=<84.0:0=overcast:yes",
        "1=<84.0:0=rain:3=strong:no",
        "1=<84.0:0=rain:3=weak:yes",
        "1=<84.0:0=sunny:2=<82.5:yes",
        "1=<84.0:0=sunny:2=>82.5:no",
        "1=>84.0:no",
    }
    assert "temp_f=>84.0:no" in collect_rules(model.rules(named=True))

    unseen_category_df = weather.replace("overcast", "fog", "outlook")
    predictions = model.classify(unseen_category_df).collect()
    assert_same_rows(
        [row[: len(weather.columns)] for row in predictions], unseen_category_df
    )
    assert all(row.predicted == row.play for row in predictions)
    assert {(row.outlook, row.path) for row in predictions if not row.at_leaf} == {
        ("fog", "1=<84.0")
    }


def test_supports_atomic_types_and_names_that_collide_with_internal_columns(spark):
    df = spark.range(120).selectExpr(
        "id % 3 AS node",
        "id % 2 = 0 AS attr",
        "date_add('2020-01-01', int(id % 5)) AS n_rows",
        "decimal(id) AS x",
        "int(id >= 60) + id % 3 AS label",
    )
    model = gaintree.TreeModel.fit(df, df.columns[:-1], "label", numeric=["x"])
    scored_df = model.classify(df)
    assert scored_df.columns == [
        *df.columns,
        "predicted",
        "confidence",
        "path",
        "at_leaf",
    ]

    predictions = scored_df.collect()
    examples = [((*row[:3], float(row.x)), str(row.label)) for row in predictions]
    examples = ml.bin_examples(examples, ml.fit_thresholds(examples, [3]))
    root = ml.grow(examples)
    assert [row.predicted for row in predictions] == [
        root.end(values).label for values, _ in examples
    ]


@pytest.mark.parametrize("task_cells", ["0", "1000000"], ids=["aggregated", "in tasks"])
def test_grows_one_tree_per_edge_case(spark, settings, task_cells):
    settings({TASK_CELLS_SETTING: task_cells})
    rows = [
        (case, row.split()[:-1], row.split()[-1])
        for case, (text, _) in EDGE_CASES.items()
        for row in text.split("/")
    ]
    df = literal_table(
        spark, rows, "name string, attr_values array<string>, class_label string"
    )
    rules_df = gaintree.tree_rules(
        grow_tree(aggregate_patterns(df, ["name"]), ["name"])
    )
    expected = [
        (case, *rule)
        for case, (_, rules) in EDGE_CASES.items()
        for rule in rules.items()
    ]
    assert_same_rows(rules_df.select("name", "rule", "stop"), expected)


def test_nodes_with_same_formatted_path_remain_distinct(spark):
    rows = [("a", "b", "p"), ("a", "c", "q"), ("a:1=b", "b", "r"), ("a:1=b", "c", "r")]
    df = literal_table(spark, rows, "u string, v string, y string")
    predictions = gaintree.TreeModel.fit(df, ["u", "v"], "y").classify(df).collect()
    assert all(row.predicted == row.y for row in predictions)
    assert {row.y for row in predictions if row.path == "0=a:1=b"} == {"p", "r"}


@hypothesis_settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.tuples(*[LETTERS] * 3), LETTERS), min_size=1))
def test_subtrees_match_recursive_reference_implementation(examples):
    patterns = pa.Table.from_pylist(
        [
            {"node": "", "attr_values": v, "class_label": y, "n_rows": 1}
            for v, y in examples
        ]
    )
    schema = pa.schema(
        {"node": "string", "label": "string", "n_rows": "int64", "stop": "string"}
    )
    nodes = finish_subtrees(patterns, [], {}, max_depth=9, min_rows=0, schema=schema)
    reference_nodes = ml.nodes(ml.grow(examples))
    expected = [
        (n.path and f":{n.path}", n.label, n.n_rows, n.stop) for n in reference_nodes
    ]
    assert_same_rows([row.values() for row in nodes.to_pylist()], expected)


def test_long_rules_on_wide_rows_are_pruned_in_multiple_passes(spark):
    rng = random.Random(5)
    rows = [tuple(rng.choices("01", weights=[9, 1], k=11)) for _ in range(300)]
    examples = [(row, rng.choice("ab") if rng.random() < 0.3 else "a") for row in rows]
    df = literal_table(spark, examples, "attr_values array<string>, class_label string")
    root = ml.grow(examples)
    leaves = [
        (f":{n.path}", n.depth, None, n.label, n.n_rows, n.n_label)
        for n in ml.leaves(root)
    ]
    schema = "node string, depth int, split_attr int, label string, n_rows bigint, n_label bigint"
    rules_df = shorten_rules(
        literal_table(spark, leaves, schema), aggregate_patterns(df), 11
    )
    assert max(leaf.depth for leaf in ml.leaves(root)) > 7
    actual = rules_df.select(rule_text(), "n_rows", "n_errors", "n_leaves")
    assert_same_rows(actual, simplify_tree_rules(root, examples))
