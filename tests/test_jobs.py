"""Tests for batch job outputs, crash recovery and idempotency."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from gaintree.jobs import datasets as dataset_jobs
from gaintree.jobs import resumable
from gaintree.jobs.deliveries import add_deliveries
from gaintree.jobs.resumable import train_by_level
from gaintree.jobs.reviews import merge_reviews
from gaintree.model import read_attributes
from gaintree.operators.reshape import to_patterns
from gaintree.operators.staging import literal_table
from gaintree.plans import (
    cuts,
    datasets,
    maintenance,
    questionnaire,
    reshaping,
    rules,
    trees,
)
from gaintree.plans.catalog import CATEGORICAL, LABEL
from gaintree.sources.tables import read_table, write_branches
from tests.brute import scores_and_cuts, text_jobs, trees_and_rules
from tests.brute.tables import load
from tests.compare import assert_same_rows, read_sorted_lines


def get_part_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def simulate_partial_write(folder):
    """Simulate an interrupted write by creating a corrupt part file with no commit marker."""
    folder.mkdir(parents=True)
    (folder / "part-00000.parquet").write_bytes(b"PAR1")


def test_training_resumes_from_committed_levels_only(weather, tmp_path):
    patterns = to_patterns(
        weather, ["outlook", "temperature", "humidity", "wind"], "play"
    )
    assert train_by_level(patterns, str(tmp_path), until_depth=0).count() == 1
    initial_mtimes = get_part_file_mtimes(tmp_path)
    simulate_partial_write(tmp_path / "level-0001")

    nodes = train_by_level(patterns, str(tmp_path)).collect()
    assert sorted((n.depth, n.run_no) for n in nodes) == [
        (0, 1),
        *[(1, 2)] * 3,
        *[(2, 2)] * 4,
    ]
    final_mtimes = get_part_file_mtimes(tmp_path)
    assert initial_mtimes.items() <= final_mtimes.items()

    assert_same_rows(train_by_level(patterns, str(tmp_path)), nodes)
    assert get_part_file_mtimes(tmp_path) == final_mtimes


def test_training_crash_preserves_earlier_levels(weather, tmp_path, monkeypatch):
    patterns = to_patterns(
        weather, ["outlook", "temperature", "humidity", "wind"], "play"
    )
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        allowed_calls = iter([resumable.score_counts] * 2)
        patch.setattr(
            resumable, "score_counts", lambda *args: next(allowed_calls)(*args)
        )
        train_by_level(patterns, str(tmp_path))
    nodes = train_by_level(patterns, str(tmp_path)).collect()
    assert {(node.depth, node.run_no) for node in nodes} == {(0, 1), (1, 1), (2, 2)}


def test_partial_month_delivery_is_completed_by_later_runs(spark, odd_dir, tmp_path):
    claims = read_table(spark, odd_dir, "claims")
    for day in ("02-10", "02-20"):
        received_df = claims.where(f"received_at < timestamp'2024-{day} 00:00:00Z'")
        counts = add_deliveries(received_df, CATEGORICAL, LABEL, str(tmp_path)).where(
            "attr = 0"
        )
        assert (
            sum(row.n_rows for row in counts.collect())
            == received_df.dropna(subset=LABEL).count()
        )
    expected = scores_and_cuts.merge_monthly_counts(load(odd_dir))
    assert_same_rows(
        add_deliveries(claims, CATEGORICAL, LABEL, str(tmp_path)), expected
    )


def test_deliveries_are_counted_exactly_once_across_crashes_and_reruns(
    spark, odd_dir, tmp_path
):
    claims = read_table(spark, odd_dir, "claims")
    pre_april_df = claims.where("received_at < timestamp'2024-04-01 00:00:00Z'")
    add_deliveries(pre_april_df, CATEGORICAL, LABEL, str(tmp_path))
    simulate_partial_write(tmp_path / "00000003-2024-04-01")

    expected = list(scores_and_cuts.merge_monthly_counts(load(odd_dir)))
    assert_same_rows(
        add_deliveries(claims, CATEGORICAL, LABEL, str(tmp_path)), expected
    )
    final_mtimes = get_part_file_mtimes(tmp_path)
    assert_same_rows(
        add_deliveries(pre_april_df, CATEGORICAL, LABEL, str(tmp_path)), expected
    )
    assert get_part_file_mtimes(tmp_path) == final_mtimes


def test_merge_reviews_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    names = ("claims", "new_claims", "claim_reviews")
    claims, new_claims, reviews = (read_table(spark, odd_dir, name) for name in names)
    expected = trees_and_rules.merge_claim_reviews(load(odd_dir))

    def merge(delivery, name):
        merged_df = merge_reviews(claims, new_claims, delivery, str(tmp_path), name)
        assert merged_df.columns[:-2] == claims.columns
        return merged_df.select(
            "claim_id", "office_id", "cause", "outcome", "review_id", "change"
        )

    def get_claim_file_mtimes():
        return {
            path: mtime
            for path, mtime in get_part_file_mtimes(tmp_path).items()
            if "quarantine" not in path.parts
        }

    merge(reviews.where("review_id % 2 = 0"), "even")
    initial_mtimes = get_claim_file_mtimes()
    simulate_partial_write(tmp_path / "changes/000000000002")
    assert_same_rows(merge(reviews.where("review_id % 2 = 1"), "odd"), expected)
    final_mtimes = get_claim_file_mtimes()
    assert initial_mtimes.items() < final_mtimes.items()
    assert {path.parts[-3] for path in final_mtimes.keys() - initial_mtimes.keys()} == {
        "changes",
        "inserted",
    }
    assert_same_rows(merge(reviews, "again"), expected)
    assert get_claim_file_mtimes() == final_mtimes

    def get_rejection_reason(review):
        is_valid_decision = (
            review.review_kind == "decide" and review.outcome is not None
        )
        if not is_valid_decision and review.review_kind != "withdraw":
            return "invalid"
        return "unknown_claim" if review.claim_id == 5000 else None

    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine/delivery=again")
    expected_rejections = {
        (r.review_id, get_rejection_reason(r))
        for r in load(odd_dir).claim_reviews
        if get_rejection_reason(r)
    }
    assert_same_rows(rejected_df.select("review_id", "reason"), expected_rejections)


def test_train_datasets_resumes_after_crash_and_removes_stale_rules(
    spark, odd_dir, tmp_path, monkeypatch
):
    lines, registry = (
        read_table(spark, odd_dir, name) for name in ("dataset_lines", "datasets")
    )
    for name in ("unused", "pure"):
        (tmp_path / f"rules/dataset={name}").mkdir(parents=True)
        (tmp_path / f"rules/dataset={name}/part-00000").write_text(":stale\n")

    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        allowed_calls = iter([dataset_jobs.binned_patterns])
        patch.setattr(
            dataset_jobs, "binned_patterns", lambda *args: next(allowed_calls)(*args)
        )
        dataset_jobs.train_datasets(lines, registry, str(tmp_path), wave_size=3)
    initial_mtimes = get_part_file_mtimes(tmp_path / "rules/dataset=plain")

    result = dataset_jobs.train_datasets(lines, registry, str(tmp_path), wave_size=3)
    expected = list(text_jobs.train_all_datasets(load(odd_dir)))
    assert_same_rows(result, expected)
    assert (
        initial_mtimes
        and get_part_file_mtimes(tmp_path / "rules/dataset=plain") == initial_mtimes
    )
    for name in ("unused", "pure", "spaced"):
        expected_rules = sorted(row[1] for row in expected if row[0] == name)
        assert read_sorted_lines(tmp_path / f"rules/dataset={name}") == expected_rules

    dataset_jobs.train_datasets(
        lines.where("dataset = 'pure'"), registry, str(tmp_path)
    )
    assert read_sorted_lines(tmp_path / "rules/dataset=pure") == [":ok"]
    assert read_sorted_lines(tmp_path / "rules/dataset=plain") == []


def test_ingest_separates_rows_from_quarantined_lines(spark, odd_dir, tmp_path):
    datasets.ingest_labelled_lines(spark, odd_dir, str(tmp_path))
    lines = [line for entry in load(odd_dir).parsed_datasets for line in entry.lines]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rows").select("dataset", "attr_values"),
        [(line.dataset, line.fields[:-1]) for line in lines if line.status == "ok"],
    )
    invalid_lines = [line for line in lines if line.status.startswith("bad")]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [
            (x.dataset, x.file_name, x.line_no, x.line_text, x.status)
            for x in invalid_lines
        ],
    )


def test_retraining_overwrites_old_rules(spark, odd_dir, tmp_path):
    changes = maintenance.retrain_and_diff_rules(
        spark, odd_dir, str(tmp_path)
    ).collect()
    new_rules = sorted(
        f"{row.path}:{row.new_label}" for row in changes if row.change != "removed"
    )
    assert len(new_rules) < len(changes)
    assert read_sorted_lines(tmp_path / "rules") == new_rules


def test_holdout_tables_preserve_all_columns(spark, odd_dir, tmp_path):
    reshaping.holdout_split(spark, odd_dir, str(tmp_path))
    train_df, test_df = (
        spark.read.parquet(f"{tmp_path}/{subset}") for subset in ("train", "test")
    )
    labelled_df = read_table(spark, odd_dir, "claims").where(col(LABEL).isNotNull())
    assert (train_df.count(), test_df.count()) == (
        len(load(odd_dir).train),
        len(load(odd_dir).test),
    )
    assert labelled_df.exceptAll(train_df.union(test_df).drop("row_index")).isEmpty()


def test_each_branch_value_gets_unique_partition_directory(spark, tmp_path):
    values = [
        [v]
        for v in ["", "?", "web", "Web", "web ", "../x", "x" * 400, "\u00e9", "e\u0301"]
    ]
    df = literal_table(spark, values, "branch string")
    assert_same_rows(write_branches(df, str(tmp_path)), values)
    assert len({path.name.lower() for path in tmp_path.glob("branch_folder=*")}) == len(
        values
    )


def test_malformed_rules_are_reported(spark, odd_dir, tmp_path, caplog):
    rules.apply_rule_books(spark, odd_dir, str(tmp_path))
    malformed = [
        vars(x).values() for x in load(odd_dir).rule_lines if x.rule_book == "broken"
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path)), malformed)
    assert f"Ignoring {len(malformed)} lines" in caplog.text


@pytest.mark.parametrize(
    "plan",
    [
        rules.mine_class_rules,
        trees.export_pure_rules,
        trees.prune_pessimistic,
        trees.fit_tree_joined_offices,
        questionnaire.fit_tree_from_cells,
    ],
)
def test_written_rules_match_returned_rules(spark, odd_dir, tmp_path, plan):
    (tmp_path / "part-00000").write_text(":stale\n")
    rows = plan(spark, odd_dir, str(tmp_path)).collect()
    assert rows and read_sorted_lines(tmp_path) == sorted(row.rule for row in rows)


def test_binned_tree_writes_one_rule_per_leaf(spark, odd_dir, tmp_path):
    leaves = (
        trees.fit_tree_binned(spark, odd_dir, str(tmp_path))
        .dropna(subset="stop")
        .collect()
    )
    assert read_sorted_lines(tmp_path / "rules") == sorted(
        f"{leaf.path}:{leaf.label}" for leaf in leaves
    )


def test_discretize_claims_writes_thresholds(spark, odd_dir, tmp_path):
    cuts.discretize_claims(spark, odd_dir, str(tmp_path))
    _, thresholds = read_attributes(spark, f"{tmp_path}/attributes")
    expected = [row[2] for row in scores_and_cuts.best_thresholds(load(odd_dir))]
    assert list(thresholds.values()) == expected


def test_only_conflict_free_rule_books_are_rebuilt_as_trees(spark, odd_dir, tmp_path):
    nodes = rules.rebuild_trees_from_rules(spark, odd_dir, str(tmp_path)).collect()
    conflicts = [node for node in nodes if node.kind == "clash"]
    valid_nodes = [
        node for node in nodes if node.rule_book not in {c.rule_book for c in conflicts}
    ]
    assert conflicts and spark.read.parquet(f"{tmp_path}/malformed").count()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/clashes"), conflicts)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/trees"), valid_nodes)


def test_recoding_replaces_only_grouped_values(spark, odd_dir, tmp_path):
    groups = reshaping.group_attribute_values(spark, odd_dir, str(tmp_path)).collect()
    group_names = {
        (CATEGORICAL[row.attr], row.attr_value): row.group_name for row in groups
    }
    columns = ["claim_id", *CATEGORICAL, "remarks", LABEL]
    rows = (
        [(name, getattr(claim, name)) for name in columns]
        for claim in load(odd_dir).claims
    )
    expected = [
        [group_names.get((c, "?" if v is None else v), v) for c, v in row]
        for row in rows
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/claims").select(columns), expected)
