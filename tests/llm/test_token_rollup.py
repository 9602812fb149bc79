"""Tests that the incremental token rollup matches a full recompute despite replays and failures."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length, lit, raise_error

from gaintree.llm.columns import word_count
from gaintree.llm.token_rollup import (
    TokenRollup,
    count_tokens,
    deletion_deltas,
    inserted,
    revision_deltas,
)
from tests.brute.learning import group_by
from tests.compare import assert_same_rows
from tests.llm.rows import (
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)

TEXTS = [None, "", " a\tb\u00a0c\n", generate_text(0, 100_000), "x y", "x y"]


def compute_token_counts(docs):
    return count_tokens(
        add_conflicting_columns(docs), {"words": word_count, "characters": length}
    )


def compute_expected_rollup(docs):
    for key, rows in group_by(
        docs.collect(), lambda row: (row.source, row.lang)
    ).items():
        yield *key, "words", len(rows), sum(len(split_words(row.text)) for row in rows)
        yield *key, "characters", len(rows), sum(len(row.text or "") for row in rows)


@pytest.fixture
def docs(spark):
    return documents(spark, TEXTS, ["a", "a", None, "b", "c", "c"])


def test_inserts_deletes_and_updates_are_idempotent_and_order_independent(
    spark, docs, tmp_path
):
    deleted_df = docs.where("source = 'c'")
    original_df = docs.where("doc_id = 0")
    updated_df = original_df.withColumns(
        {"text": lit("now three words"), "lang": lit(None).cast("string")}
    )
    duplicate_df = docs.where("doc_id = 2")
    batches = {
        "removal/1": deletion_deltas(compute_token_counts(deleted_df)),
        0: inserted(compute_token_counts(docs.union(duplicate_df))),
        "nothing": inserted(compute_token_counts(docs.limit(0))),
        "fix": revision_deltas(
            compute_token_counts(original_df), compute_token_counts(updated_df)
        ),
    }
    assert TokenRollup(spark, str(tmp_path)).totals().collect() == []
    for batch_id in [*batches, *batches]:
        TokenRollup(spark, str(tmp_path)).commit(batches[batch_id], batch_id)
    current_df = docs.where("doc_id IN (1, 2, 3)").union(duplicate_df).union(updated_df)
    assert_same_rows(
        TokenRollup(spark, str(tmp_path)).totals(), compute_expected_rollup(current_df)
    )


def test_failed_batch_is_not_committed_and_can_be_retried(spark, docs, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    deltas = inserted(compute_token_counts(docs))
    with pytest.raises(Exception, match="made-up failure"):
        rollup.commit(
            deltas.withColumn("n_docs", raise_error("made-up failure").cast("long")), 1
        )
    assert not rollup.has_batch(1) and rollup.totals().isEmpty()
    rollup.commit(deltas, 1)
    assert rollup.has_batch(1)
    assert_same_rows(rollup.totals(), compute_expected_rollup(docs))


def test_rollup_works_as_foreach_batch_sink(spark, docs, tmp_path):
    docs.repartition(2).write.parquet(f"{tmp_path}/docs")
    stream = spark.readStream.schema(docs.schema).load(
        f"{tmp_path}/docs", maxFilesPerTrigger=1
    )
    rollup = TokenRollup(spark, f"{tmp_path}/totals")
    writer = inserted(compute_token_counts(stream)).writeStream.foreachBatch(
        rollup.commit
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/at"
    ).awaitTermination()
    assert_same_rows(rollup.totals(), compute_expected_rollup(docs))
