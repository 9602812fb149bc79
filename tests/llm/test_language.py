"""Tests for language identification: held-out accuracy and edge cases."""

from __future__ import annotations

import numpy as np
import pytest

from gaintree.llm import queries
from gaintree.llm.language import codewords, fit_language_model, identify_language
from gaintree.operators.staging import literal_table
from gaintree.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.rows import documents, generate_text, add_conflicting_columns


def to_synthetic_language(lang_index, text):
    """Convert ``text`` to a synthetic language by applying a Caesar shift."""
    return text.translate({97 + i: 97 + (i + 2 * lang_index) % 26 for i in range(26)})


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, to_synthetic_language(i % 10, generate_text(i, 60)), f"l{i % 10}")
        for i in range(300)
    ]
    rows += [
        (900, None, "none"),
        (901, "123", "digits"),
        (902, "no label", None),
        *rows[:5] * 40,
    ]
    return fit_language_model(
        literal_table(spark, rows, "doc_id long, text string, lang string")
    )


@pytest.mark.parametrize("n_languages", [2, 4, 7, 8, 100])
def test_codewords_differ_in_at_least_half_their_bits(n_languages):
    codebook = codewords(n_languages)
    assert (codebook @ codebook.T)[~np.eye(n_languages, dtype=bool)].max() <= 0


def test_held_out_accuracy_without_label_leakage(spark, data_root, tmp_path):
    docs = read_table(spark, str(data_root / "sf0.01"), "documents")
    true_labels = dict(docs.select("doc_id", "lang").collect())
    rows = queries.document_languages(spark, str(data_root / "sf0.01")).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )

    masked_df = docs.where(queries.held_out()).replace(
        sorted(set(true_labels.values())), "xx", "lang"
    )
    docs.where(~queries.held_out()).union(masked_df).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), rows)


def test_handles_many_languages_long_texts_and_texts_without_letters(spark, model):
    texts = [
        to_synthetic_language(lang_index, generate_text(-lang_index, 30)).upper()
        for lang_index in range(10)
    ]
    texts += [
        generate_text(1, 500) + to_synthetic_language(3, generate_text(2, 150_000)),
        None,
        "",
        "12 + 3 = \u2167?",
    ]
    rows = identify_language(
        add_conflicting_columns(documents(spark, texts * 2)), model
    ).collect()
    expected = [
        *(f"l{lang_index}" for lang_index in range(10)),
        "l3",
        "und",
        "und",
        "und",
    ]
    assert [row.lang_pred for row in rows] == expected * 2
    assert all(
        row.ambiguous == (row.score == 0) == (row.lang_pred == "und") for row in rows
    )


def test_unknown_script_is_flagged_as_ambiguous(spark, model):
    text = "".join(map(chr, range(0x4E00, 0x4F00)))
    row = identify_language(documents(spark, [text]), model).first()
    assert row.ambiguous and row.lang_pred in model.languages


@pytest.mark.parametrize(("n_known", "expected"), [(0, "und"), (1, "en")])
def test_training_on_zero_or_one_language(spark, n_known, expected):
    docs = documents(spark, ["some words"])
    model = fit_language_model(docs.limit(n_known))
    assert identify_language(docs, model).first().lang_pred == expected
    assert identify_language(docs.limit(0), model).collect() == []
