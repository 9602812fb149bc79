"""Accuracy tests on held-out claims for classifiers that have no exact reference result."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from gaintree.operators.baselines import binary_tree, naive_bayes
from gaintree.operators.ensembles import boost_trees
from gaintree.plans.rules import select_ordered_rule_set
from gaintree.plans.streams import stream_grow_tree
from gaintree.plans.validation import (
    bagged_tree_vote,
    binary_tree_baseline,
    boosted_tree_vote,
)
from tests import odd_tables
from tests.brute import learning as ml
from tests.brute.tables import examples_of, load
from tests.compare import assert_same_rows, collect_all


def lookup_accuracy(tables, attrs):
    """Return the holdout accuracy of predicting the majority training class per ``attrs`` group."""

    def group_key(example):
        return tuple(example[0][attr] for attr in attrs)

    groups = ml.group_by(examples_of(tables.train), group_key)
    predictions = {
        values: ml.majority_class(ml.classes(members))
        for values, members in groups.items()
    }
    return sum(
        predictions.get(group_key(e)) == e[1] for e in examples_of(tables.test)
    ) / len(tables.test)


def write_claims(folder, claims):
    folder.mkdir()
    return odd_tables.write(
        folder, {"claims": [tuple(claim.values()) for claim in claims]}
    )


def matches_path(values, path):
    """Return whether a row satisfies all conditions in ``path``. Values must not contain ``=``."""
    conditions = (f":{attr}={value}:" for attr, value in enumerate(values))
    return sum(condition in f":{path}:" for condition in conditions) == path.count("=")


@pytest.mark.parametrize(
    ("plan", "highest"),
    [
        (bagged_tree_vote, {"n_votes": 9}),
        (boosted_tree_vote, {}),
        (binary_tree_baseline, {"confidence": 1}),
    ],
)
def test_holdout_classifier(
    spark, data_root, odd_dir, empty_dir, tmp_path, plan, highest
):
    real_dir = str(data_root / "sf0.01")
    edge_data = load(odd_dir)
    train_ids = {claim.claim_id for claim in edge_data.train}
    masked_claims = [
        vars(claim) | ({} if claim.claim_id in train_ids else {"outcome": "hidden"})
        for claim in edge_data.labelled
    ]
    folders = [
        real_dir,
        odd_dir,
        write_claims(tmp_path / "blind", masked_claims),
        empty_dir,
    ]
    real_rows, edge_rows, masked_rows, empty_rows = collect_all(spark, plan, folders)

    accuracy = sum(row.actual == row.predicted for row in real_rows) / len(real_rows)
    assert accuracy > lookup_accuracy(load(real_dir), (2, 3, 4)) + 0.02

    expected = [
        (i, c.claim_id, c.outcome)
        for i, c in enumerate(edge_data.test, len(edge_data.train))
    ]
    assert_same_rows([row[:3] for row in edge_rows], expected)
    assert {row.predicted for row in edge_rows} <= {
        claim.outcome for claim in edge_data.train
    }
    assert all(
        0 < row[name] <= limit for row in edge_rows for name, limit in highest.items()
    )
    assert_same_rows(
        *(
            [(row.row_index, *row[3:]) for row in rows]
            for rows in (edge_rows, masked_rows)
        )
    )
    assert empty_rows == []


def test_binary_tree_splits_on_rare_values(spark):
    common_df = spark.range(2000).selectExpr(
        "'common' || id % 100 AS v", "'c' || id div 1000 AS y"
    )
    rare_df = spark.range(800).selectExpr(
        "'rare' || id % 200 AS v", "'c' || id % 2 AS y"
    )
    scored = binary_tree(common_df.union(rare_df), rare_df, ["v"], [], "y").collect()
    assert len(scored) == 800 and all(row.predicted == row.y for row in scored)


def test_baselines_support_high_cardinality_labels(spark):
    train_df = spark.range(12_500).selectExpr(
        "least(id, 12000) % 7 AS v", "least(id, 12000) AS y"
    )
    test_df = spark.range(2, 3).toDF("v")
    assert naive_bayes(train_df, test_df, ["v"], "y").first().predicted == "12000"
    assert (
        binary_tree(train_df, test_df, ["v"], [], "y", max_depth=2).first().predicted
        == "12000"
    )


def test_boosting_stops_at_zero_training_error(weather):
    ensemble = boost_trees(weather.where("play = 'yes'"), ["outlook"], "play")
    assert len(ensemble.votes) == 1
    assert [row.predicted for row in ensemble.classify(weather).collect()] == [
        "yes"
    ] * 14


def test_short_rule_list_matches_tree_accuracy(
    spark, data_root, odd_dir, empty_dir, tmp_path
):
    tables = load(str(data_root / "sf0.01"))
    train_dir = write_claims(tmp_path / "train", map(vars, tables.train))
    folders = [train_dir, odd_dir, empty_dir]
    results = collect_all(spark, select_ordered_rule_set, folders)

    def first_match(rules, values):
        return next(
            r
            for r in sorted(rules)
            if matches_path(values, r.rule.removesuffix(f":{r.label}"))
        )

    for folder, rules in zip(folders, map(sorted, results), strict=True):
        assert [rule.rule_no for rule in rules] == list(range(1, len(rules) + 1))
        assert [rule for rule in rules if rule.is_default] == rules[-1:]
        assert sum(rule.n_rows for rule in rules) == len(load(folder).examples)

    rules, tree, test = (
        results[0],
        load(train_dir).limited_tree,
        examples_of(tables.test),
    )
    examples_by_rule = ml.group_by(
        examples_of(tables.train), lambda example: first_match(rules, example[0])
    )
    for rule, examples in examples_by_rule.items():
        assert (rule.n_rows, rule.n_correct) == (
            len(examples),
            ml.classes(examples)[rule.label],
        )
    assert len(rules) < len(ml.leaves(tree)) / 20
    n_correct = sum(first_match(rules, values).label == label for values, label in test)
    assert n_correct >= ml.n_correct(tree, test) - 0.01 * len(test)


def test_streaming_tree_grows_monotonically_and_beats_baseline(
    spark, data_root, tmp_path
):
    tables = load(str(data_root / "sf0.01"))
    landing_dir = tmp_path / "data/claims.parquet"
    output_dir = tmp_path / "out"
    landing_dir.mkdir(parents=True)
    splits = []
    for batch_id, claims in enumerate(
        [tables.train[:40], tables.train[40:1500], tables.train[1500:]]
    ):
        rows = [vars(claim).values() for claim in claims]
        odd_tables.write_rows(landing_dir / f"{batch_id}.parquet", "claims", rows)
        nodes = stream_grow_tree(
            spark, str(landing_dir.parent), str(output_dir)
        ).collect()
        splits.append(
            {(node.path, node.split_attr) for node in nodes if node.stop is None}
        )
    assert set() == splits[0] <= splits[1] < splits[2]

    counts = pq.read_table(
        output_dir / "state/batch=2/counts", partitioning=None
    ).to_pylist()
    total_rows = sum(cell["n_rows"] for cell in counts if cell["attr"] == 0)
    assert (
        total_rows
        == sum(node.n_rows for node in nodes if node.stop)
        <= len(tables.train)
    )

    deepest_first = sorted(nodes, key=lambda node: -node.depth)
    n_correct = sum(
        next(node.label for node in deepest_first if matches_path(values, node.path))
        == label
        for values, label in examples_of(tables.test)
    )
    assert n_correct / len(tables.test) > lookup_accuracy(tables, (2, 3))


def test_streaming_tree_handles_edge_case_and_empty_input(spark, odd_dir, empty_dir):
    edge_rows, empty_rows = collect_all(spark, stream_grow_tree, [odd_dir, empty_dir])
    assert [node.n_rows for node in edge_rows if node.depth == 0] == [
        len(load(odd_dir).examples)
    ]
    assert empty_rows == []
