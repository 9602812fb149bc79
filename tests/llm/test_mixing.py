"""Tests for source mixing against exact rational targets and a running-sum reference."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit

from gaintree.llm.columns import unit_hash
from gaintree.llm.mixing import apply_mix, plan_mix
from tests.brute.learning import group_by
from tests.llm.rows import (
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)

SOURCES = ["hot", "hot", "hot", "Z", "a", "", None, "é", "\U0001f600", "\uff5a"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [
        *(generate_text(i, i % 37) for i in range(300)),
        None,
        " \t",
        "one\u00a0word",
        generate_text(0, 9000),
    ]
    return add_conflicting_columns(
        documents(spark, texts, [*SOURCES * 30, "void", "void", "b", "hot"])
    )


def compute_target_sizes(sizes, weights):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights, capped_targets = (
        dict(zip(sources, cycle(weights), strict=False)),
        {},
    )
    while True:
        scale = Fraction(
            sum(sizes.values()) - sum(capped_targets.values()),
            sum(uncapped_weights.values()),
        )
        newly_capped = {
            x: 3 * sizes[x]
            for x, w in uncapped_weights.items()
            if w * scale > 3 * sizes[x]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped
        uncapped_weights = {
            source: w
            for source, w in uncapped_weights.items()
            if source not in newly_capped
        }


@pytest.mark.parametrize(("broadcast_limit", "n_parts"), [("10m", 1), ("-1", 7)])
def test_each_source_is_sampled_to_exact_budget(
    docs, settings, capsys, broadcast_limit, n_parts
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    plan_df = plan_mix(docs.repartition(n_parts), (5, 2, 1), range_rows=5)
    rows = plan_df.orderBy(unit_hash(lit(0), col("doc_id"))).collect()
    assert len(rows) == docs.count() and all(
        row.size == len(split_words(row.text)) for row in rows
    )
    by_source = group_by(rows, lambda row: row.source)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_target_sizes(sizes, (5, 2, 1)).items():
        remaining_budget = int(target + Fraction(1, 2))
        sampled_counts = Counter()
        for row in by_source[source] * 3:
            sampled_counts[row.doc_id] += min(remaining_budget, row.size)
            remaining_budget -= min(remaining_budget, row.size)
        for row in by_source[source]:
            assert (row.source_size, row.taken) == (
                sizes[source],
                sampled_counts[row.doc_id],
            )
            assert row.target == pytest.approx(target)
    plan_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_mixed_corpus_contains_exactly_the_sampled_words(docs):
    plan_df = plan_mix(docs, {"hot": 1, None: 1, "absent": 9}, total_share=0.15, seed=3)
    copies_by_doc = group_by(
        apply_mix(plan_df).orderBy("epoch").collect(), lambda row: row.doc_id
    )
    assert {rows[0].source for rows in copies_by_doc.values()} == {"hot", None}
    for row in plan_df.collect():
        words = [
            word
            for copy in copies_by_doc.get(row.doc_id, [])
            for word in split_words(copy.text)
        ]
        assert words == (split_words(row.text) * 3)[: row.taken]


def test_duplicate_rows_split_remaining_budget_evenly(spark):
    doc_df = documents(spark, [generate_text(0, 100)])
    rows = plan_mix(doc_df.union(doc_df).union(doc_df), [1], total_share=0.5).collect()
    assert [(row.source_size, row.target, row.taken) for row in rows] == [
        (300, 150.0, 50)
    ] * 3


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert apply_mix(plan_mix(documents(spark, []), [1])).collect() == []
    with pytest.raises(ValueError, match="weights"):
        plan_mix(documents(spark, []), [-1])
