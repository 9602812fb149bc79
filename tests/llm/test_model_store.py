"""Tests for model persistence. All texts, keys and URLs are synthetic."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from gaintree.llm import language, quality, secret_scan, url_filter
from gaintree.llm.model_store import load_model, save_model
from gaintree.llm.tables import Lookup
from gaintree.operators.staging import literal_table
from gaintree.sources.folders import scratch_scope
from tests.llm.rows import documents, generate_text

FAKE_SECRET_KEY = "q8Zr2LxW9vTn4KpB7sYd3HmC"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [
        generate_text(i, 30) if i % 2 else f"## {i} | xyz | {FAKE_SECRET_KEY}"
        for i in range(40)
    ]
    return documents(spark, [*texts, None, ""]).selectExpr(
        "doc_id",
        "text",
        "doc_id % 2 AS quality",
        "if(doc_id % 2 = 1, 'aa', 'bb') AS lang",
        "concat('http://site', doc_id, if(doc_id % 2 = 1, '.aaa.test/', '.bbb.test/')) AS url",
        "doc_id % 2 = 0 AS blocked",
        f"if(doc_id % 2 = 1, text, '{FAKE_SECRET_KEY}') AS sample",
        "doc_id % 2 = 0 AS is_secret",
    )


@pytest.mark.parametrize("n_training_rows", [0, 42])
@pytest.mark.parametrize(
    ("fit", "apply"),
    [
        (lambda docs: quality.fit_quality_model(docs, docs), quality.score_quality),
        (language.fit_language_model, language.identify_language),
        (secret_scan.fit_secret_model, secret_scan.scan_secrets),
        (url_filter.fit_url_model, url_filter.judge_urls),
    ],
)
def test_saved_model_round_trips_after_scratch_cleanup(
    spark, docs, tmp_path, fit, apply, n_training_rows
):
    with scratch_scope():
        model = fit(docs.limit(n_training_rows))
        expected = sorted(apply(docs, model).collect())
        save_model(spark, model, str(tmp_path))
    assert sorted(apply(docs, load_model(spark, str(tmp_path))).collect()) == expected


def test_save_model_overwrites_atomically(spark, tmp_path):
    path = str(tmp_path)
    initial_model = quality.QualityModel(np.arange(3.0), 0.25)
    with pytest.raises(FileNotFoundError):
        load_model(spark, path)
    save_model(spark, initial_model, path)

    counts = Lookup(literal_table(spark, [("test", 1)], "key string, n_uses long"))
    with pytest.raises(TypeError):
        save_model(spark, url_filter.UrlModel([counts], 0.5, [object()]), path)
    assert load_model(spark, path).stay == 0.25

    save_model(spark, replace(load_model(spark, path), stay=2.0), path)
    latest_model = load_model(spark, path)
    assert (latest_model.evidence.tolist(), latest_model.stay) == ([0, 1, 2], 2.0)
