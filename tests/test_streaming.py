"""Tests that streaming matches batch results regardless of arrival order, restarts and replays."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from gaintree.plans import streams
from gaintree.plans.catalog import PUMP_FORMAT
from gaintree.streaming import ingest, scoring
from gaintree.streaming.io import read_line_stream, read_table_stream
from tests import odd_tables
from tests.brute import scores_and_cuts, text_jobs, trees_and_rules
from tests.brute.learning import group_by
from tests.brute.tables import sort_lines, load
from tests.compare import assert_same_rows


@pytest.fixture
def crash(monkeypatch):
    """Run a job, and fail it after its batch is written but before the batch is committed."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("made-up crash")

        return original_foreach_batch(writer, write_and_fail)

    def run_with_crash(job):
        expected_failure = pytest.raises(StreamingQueryException, match="made-up crash")
        with monkeypatch.context() as patch, expected_failure:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            job()

    return run_with_crash


def write_micro_batches(data_dir, streamed):
    """Write the edge-case tables, splitting the ``streamed`` ones in two and yielding per batch."""
    tables = odd_tables.build_tables()
    for name in streamed:
        (data_dir / f"{name}.parquet").mkdir(parents=True)
    for name in set(tables) - set(streamed):
        odd_tables.write_rows(data_dir / f"{name}.parquet", name, tables[name])
    for batch_id in (0, 1):
        for name in streamed:
            path = data_dir / f"{name}.parquet/{batch_id}.parquet"
            odd_tables.write_rows(path, name, tables[name][batch_id::2])
        yield str(data_dir)


@pytest.mark.parametrize(
    ("expected", "streamed"),
    [
        (scores_and_cuts.stream_gain_ratios, ["claims"]),
        (scores_and_cuts.stream_window_class_entropy, ["claims"]),
        (trees_and_rules.stream_score_claims, ["new_claims"]),
        (trees_and_rules.stream_revised_counts, ["claim_reviews"]),
        (trees_and_rules.stream_prediction_feedback, ["new_claims", "claim_reviews"]),
    ],
)
def test_batch_replay_is_idempotent(
    spark, odd_dir, tmp_path, crash, expected, streamed
):
    plan = getattr(streams, expected.__name__)
    out_dir = str(tmp_path / "out")
    batches = write_micro_batches(tmp_path / "data", streamed)
    assert plan(spark, next(batches), out_dir).count() > 0
    data_dir = next(batches)
    crash(lambda: plan(spark, data_dir, out_dir))
    assert_same_rows(plan(spark, data_dir, out_dir), expected(load(odd_dir)))


def test_scoring_reuses_saved_model_after_restart(spark, odd_dir, tmp_path):
    for data_dir in write_micro_batches(tmp_path / "data", ["new_claims"]):
        scored_df = streams.stream_score_claims(spark, data_dir, str(tmp_path / "out"))
        odd_tables.write_rows(f"{data_dir}/claims.parquet", "claims", [])
    assert_same_rows(scored_df, trees_and_rules.stream_score_claims(load(odd_dir)))


def test_matches_reviews_to_late_arriving_claims(spark, odd_dir, tmp_path):
    tables = odd_tables.build_tables()
    out_dir = str(tmp_path / "out")
    sources = {
        "claim_reviews": [tables["claim_reviews"]] * 3,
        "new_claims": [[], tables["new_claims"]],
    }
    for name, batches in sources.items():
        (tmp_path / name).mkdir()
        for batch_id, rows in enumerate(batches):
            odd_tables.write_rows(tmp_path / name / f"{batch_id}.parquet", name, rows)
    reviews_df, claims_df = (
        read_table_stream(spark, f"{tmp_path}/{name}", 1) for name in sources
    )
    scoring.start_feedback(
        claims_df,
        lambda df: df.selectExpr("*", "'paid' AS predicted"),
        reviews_df,
        out_dir,
    ).awaitTermination()
    n_matched = sum(
        row.n_reviews for row in scoring.feedback_report(spark, out_dir).collect()
    )
    expected = trees_and_rules.stream_prediction_feedback(load(odd_dir))
    assert n_matched == sum(n_reviews for _, _, n_reviews, _ in expected)
    assert not (tmp_path / "out/checkpoint/state").exists()


def test_text_files_are_ingested_exactly_once(spark, odd_dir, tmp_path, crash):
    tables = load(odd_dir)
    landing_dir = tmp_path / "landing"
    out_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    for name, lines in group_by(
        sort_lines(tables.pump_lines), lambda line: line.file_name
    ).items():
        (landing_dir / name).write_text(
            "".join(f"{line.line_text}\n" for line in lines)
        )

    def run_ingest(text_format=PUMP_FORMAT):
        lines_df = read_line_stream(spark, str(landing_dir), max_files=2)
        ingest.start_text_ingest(lines_df, text_format, out_dir).awaitTermination()

    crash(run_ingest)
    run_ingest()
    report = list(text_jobs.stream_ingest_text(tables))
    assert_same_rows(ingest.ingest_report(spark, out_dir), report)
    ingested_df = spark.read.parquet(f"{out_dir}/rows").drop("file_name", "batch")
    assert_same_rows(ingested_df, text_jobs.to_labeled_table(tables))
    assert spark.read.parquet(f"{out_dir}/quarantine").count() == sum(
        r[2] + r[3] for r in report
    )
    with pytest.raises(ValueError, match="no first line"):
        run_ingest(replace(PUMP_FORMAT, header=True))
