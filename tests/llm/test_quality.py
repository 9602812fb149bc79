"""Tests for the line-level quality model: brute-force inference checks and held-out accuracy."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from gaintree.llm import queries
from gaintree.llm.quality import (
    LinearChainBatch,
    fit_quality_model,
    fit_quality_on_lines,
    score_quality,
)
from gaintree.operators.staging import literal_table
from gaintree.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.rows import documents, generate_text, add_conflicting_columns

LABELS_SCHEMA = "doc_id long, quality int"


def good(seed, n_lines):
    return "\n".join(
        generate_text(f"{seed}-{i}", 30).capitalize() + "." for i in range(n_lines)
    )


def junk(seed, n_lines):
    """Generate deliberately corrupted, low-quality text."""
    return good(seed, n_lines).upper().replace(" ", "!!! ")


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [*((junk, good)[i % 2](i, 1 + i % 5) for i in range(200)), None, "x"]
    )
    labels = [
        *((i, i % 2) for i in range(200)),
        (0, 0),
        (200, 1),
        (201, None),
        (999, 1),
        (None, 0),
    ]
    return fit_quality_model(
        add_conflicting_columns(docs),
        add_conflicting_columns(literal_table(spark, labels, LABELS_SCHEMA)),
    )


def test_forward_backward_matches_brute_force_enumeration():
    lengths = np.array([3, 0, 1, 5])
    transition_weight = 0.8
    unary_scores = np.random.default_rng(0).normal(size=lengths.sum())
    label_sequences = np.array(list(product((0, 1), repeat=len(unary_scores))))
    same_chain = np.diff(np.repeat(np.arange(len(lengths)), lengths)) == 0
    n_self_transitions = ((np.diff(label_sequences) == 0) & same_chain).sum(axis=1)
    weights = np.exp(
        label_sequences @ unary_scores + transition_weight * n_self_transitions
    )
    marginals, expected_self_transitions, log_z = LinearChainBatch(lengths).infer(
        unary_scores, transition_weight
    )
    assert marginals == pytest.approx(weights @ label_sequences / weights.sum())
    assert expected_self_transitions == pytest.approx(
        weights @ n_self_transitions / weights.sum()
    )
    assert log_z == pytest.approx(np.log(weights.sum()))


def test_held_out_accuracy_without_label_leakage(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    true_labels = dict(labels.collect())
    rows = queries.document_quality(spark, data_dir).collect()
    assert len(rows) == 1000 and all(0 <= row.score <= 1 for row in rows)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9

    flipped_labels = labels.where(queries.held_out()).selectExpr(
        "doc_id", "1 - quality"
    )
    labels.where(~queries.held_out()).union(flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(queries.document_quality(spark, str(tmp_path)), rows)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    text = f"{good(-1, 6)}\n\n  \n{junk(-2, 3)}"
    row = score_quality(documents(spark, [text]), model).first()
    assert np.round(row.line_scores).tolist() == [1] * 6 + [0] * 3
    lengths = [len(line) for line in text.split("\n") if line.strip()]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_training_on_line_labels_learns_positional_patterns(spark):
    def make_page(seed):
        """Build a page of similar lines with the first and last labelled as low quality."""
        n_lines = 4 + seed % 5
        return (
            seed,
            good(seed, n_lines).replace("\n", "\n\n"),
            [0, *[1] * (n_lines - 2), 0],
        )

    invalid_rows = [
        (-1, None, []),
        (-2, "a", None),
        (-3, "a", [None]),
        (-4, "a", [2]),
        (None, "a", [0, 1]),
    ]
    schema = "doc_id long, text string, line_labels array<int>"
    train_df = literal_table(
        spark, [*map(make_page, range(100)), make_page(0), *invalid_rows], schema
    )
    test_df = literal_table(spark, map(make_page, range(100, 130)), schema)
    model = fit_quality_on_lines(add_conflicting_columns(train_df))
    for row in score_quality(test_df, model).collect():
        assert np.round(row.line_scores).tolist() == row.line_labels
    for unlabelled_df in (
        train_df.limit(0),
        literal_table(spark, invalid_rows, schema),
    ):
        assert (
            score_quality(test_df, fit_quality_on_lines(unlabelled_df)).first().score
            == 0.5
        )


def test_handles_empty_long_and_duplicate_texts(spark, model):
    texts = [None, "", " \n\t", good(-3, 3) + "\n" + junk(-4, 5000), good(-5, 5000)]
    rows = score_quality(
        add_conflicting_columns(documents(spark, texts * 2)), model
    ).collect()
    assert [row.predicted for row in rows] == [0, 0, 0, 0, 1] * 2
    assert [row.score for row in rows[:3]] == [0, 0, 0]


def test_training_without_labels_gives_neutral_score(spark):
    docs = documents(spark, ["One line.\nAnother."])
    model = fit_quality_model(docs, literal_table(spark, [], LABELS_SCHEMA))
    assert score_quality(docs, model).first().score == 0.5
    assert score_quality(docs.limit(0), model).collect() == []
