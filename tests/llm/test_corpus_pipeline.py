"""Test each corpus pipeline stage by validating its output against its input."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

import corpus_pipeline
from gaintree.operators.staging import literal_table
from gaintree.sources.tables import read_table
from tests.llm.rows import DOCUMENTS_SCHEMA, add_conflicting_columns, split_words
from tests.llm.test_bpe import reference_tokenizer
from tests.llm.test_minhash import brute_force_deduplicate
from tests.llm.test_mixing import compute_target_sizes
from tests.llm.test_secret_scan import by_pattern


@pytest.fixture(scope="module")
def stages(spark, data_root, tmp_path_factory):
    """Run the pipeline and map each stage name to its (input rows, output rows)."""
    input_dir = str(data_root / "sf0.01")
    output_dir = tmp_path_factory.mktemp("pipeline")
    corpus_pipeline.run(spark, input_dir, str(output_dir))
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    paths = [
        f"{input_dir}/documents.parquet",
        *(output_dir / name for name in stage_names),
    ]
    tables = [pq.read_table(path).sort_by("doc_id").to_pylist() for path in paths]
    return dict(zip(stage_names, pairwise(tables), strict=True))


def test_quality_stage_filters_low_quality_documents(spark, stages, data_root):
    before, after = stages["quality"]
    retained_ids = {row["doc_id"] for row in after}
    assert after == [row for row in before if row["doc_id"] in retained_ids]
    labels = read_table(spark, str(data_root / "sf0.01"), "labels").collect()
    assert sum(
        (row.doc_id in retained_ids) == row.quality for row in labels
    ) >= 0.95 * len(labels)


def test_near_dedup_stage_keeps_one_document_per_cluster(stages):
    before, after = stages["near_dedup"]
    reference_rows = brute_force_deduplicate([row["text"] for row in before])
    assert (
        before
        != after
        == [before[index] for index, _, _, is_kept in reference_rows if is_kept]
    )


def test_secrets_are_masked_and_clean_documents_unchanged(stages):
    assert any(by_pattern(row["text"]) for row in stages["secrets"][0])
    for old, new in zip(*stages["secrets"], strict=True):
        assert (old != new) == bool(by_pattern(old["text"]))
        assert not by_pattern(new["text"]) and new["n_chars"] == len(new["text"])


def test_mix_stage_meets_target_word_count_per_source(stages):
    input_counts, output_counts = (
        Counter(x["source"] for x in rows for _ in split_words(x["text"]))
        for rows in stages["mix"]
    )
    for source, target in compute_target_sizes(input_counts, (5, 2, 1)).items():
        assert abs(output_counts[source] - target) <= 0.5
    assert all(row["n_chars"] == len(row["text"]) for row in stages["mix"][1])
    assert stages["mix"][1][0].keys() == stages["quality"][0][0].keys()


def test_bpe_stage_encodes_every_row(stages):
    (before, after), tokenizer = stages["bpe"], reference_tokenizer()
    expected = sorted(
        (row["doc_id"], tokenizer.encode(row["text"]).ids, True) for row in before
    )
    assert (
        sorted((x["doc_id"], x["token_ids"], x["round_trip"]) for x in after)
        == expected
    )


def test_resume_skips_completed_stages(spark, data_root, tmp_path, monkeypatch):
    input_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path)
    calls = []

    def passthrough(spark, docs, sf_dir):
        calls.append("first")
        return docs

    def fail_once(spark, docs, sf_dir):
        calls.append("second")
        failing_df = docs.withColumn("text", raise_error("lost").cast("string"))
        return failing_df if calls.count("second") == 1 else docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", passthrough), ("second", fail_once)]
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, input_dir, output_dir)
    with pytest.raises(ValueError, match="in use"):
        corpus_pipeline.run(spark, input_dir, output_dir)
    result = corpus_pipeline.run(spark, input_dir, output_dir, resume=True)
    assert calls == ["first", "second", "second"]
    assert sorted(result.collect()) == sorted(
        read_table(spark, input_dir, "documents").collect()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_and_empty_input(spark, data_root, name, stage):
    rows = [(None,) * 5, (-1, None, "en", "a", None), *[(-2, "", None, None, 0)] * 2]
    docs = add_conflicting_columns(literal_table(spark, rows, DOCUMENTS_SCHEMA))
    input_dir = str(data_root / "sf0.001")
    expected_count = {"quality": 0, "near_dedup": 3, "secrets": 4, "mix": 0, "bpe": 4}[
        name
    ]
    assert len(stage(spark, docs, input_dir).collect()) == expected_count
    assert stage(spark, docs.limit(0), input_dir).collect() == []
