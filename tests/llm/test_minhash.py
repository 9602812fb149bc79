"""Tests for MinHash deduplication against exact pairwise Jaccard similarity."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gaintree.llm import queries
from gaintree.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from gaintree.llm.shingles import shingle_sets, minhash_signatures
from gaintree.operators.staging import literal_table
from gaintree.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.rows import (
    documents,
    generate_text,
    find_connected_components,
    add_conflicting_columns,
    split_words,
)


def shingles_of(text):
    words = split_words((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_deduplicate(texts, is_candidate_pair=lambda a, b: True):
    shingles = list(map(shingles_of, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if 0
        < 3 * (len(shingles[a]) + len(shingles[b]))
        <= 7 * len(shingles[a] & shingles[b])
        and is_candidate_pair(a, b)
    ]
    roots = find_connected_components(range(len(shingles)), edges)
    return [(i, len(shingles[i]), root, i == root) for i, root in roots.items()]


def make_edge_case_texts():
    """Build texts with transitive matches, a large cluster, borderline pairs and shared boilerplate."""
    rng = random.Random(0)
    words = generate_text(0, 400).split()
    boilerplate = generate_text(1, 80)
    texts = [" ".join(words[start : start + 100]) for start in range(0, 200, 10)]
    texts += [f"{generate_text(2, 60)} {generate_text(i, 1)}" for i in range(80)] + [
        generate_text(2, 60)
    ] * 40
    texts += [
        f"{boilerplate} {generate_text(-i, rng.randint(8, 40))}" for i in range(1, 120)
    ]
    for seed in range(10, 30):
        full_words = generate_text(seed, 44).split()
        texts += [" ".join(full_words), " ".join(full_words[: 33 + seed % 2])]
    texts += [None, "", " \n", "", "One two", "one\tTWO ", "one two three", "É", "é"]
    texts += [
        "a\u00a0b",
        "a b",
        "x " * 5,
        "x " * 50,
        generate_text(3, 60_000),
        generate_text(3, 50_000),
    ]
    rng.shuffle(texts)
    return texts


def test_connected_components_match_brute_force(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = add_conflicting_columns(documents(spark, make_edge_case_texts()))
    result_df = find_near_duplicates(docs, minhash=MinHash(tile_rows=16))
    assert_same_rows(result_df, brute_force_deduplicate(make_edge_case_texts()))


def test_star_edges_preserve_connectivity_within_buckets(spark):
    texts = make_edge_case_texts()
    coarse_minhash = MinHash(n_bands=1, band_rows=1, tile_rows=16)
    buckets = coarse_minhash.sketch(pa.array([text or "" for text in texts]))[
        "buckets"
    ].to_pylist()
    expected = brute_force_deduplicate(texts, lambda a, b: buckets[a] == buckets[b])
    assert_same_rows(
        find_near_duplicates(documents(spark, texts), minhash=coarse_minhash), expected
    )


@pytest.mark.parametrize("n_shingles", [4, 40, 4000])
def test_signatures_estimate_jaccard_regardless_of_empty_bins(n_shingles):
    texts = [
        generate_text(i, 4 + n)
        for i in range(60)
        for n in (n_shingles, n_shingles * 3 // 4)
    ]
    signatures = minhash_signatures(shingle_sets(pa.array(texts), 5), 160)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.75, abs=0.02)


def test_duplicate_documents_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = [
        row.text
        for row in read_table(spark, data_dir, "documents").orderBy("doc_id").collect()
    ]
    assert_same_rows(
        queries.duplicate_documents(spark, data_dir), brute_force_deduplicate(texts)
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    expected = [(1, "a b"), (3, None), (4, None), (None, "a b"), (5, "c")]
    docs = literal_table(
        spark, [*expected, (1, "a b"), (2, "A  B")], "doc_id long, text string"
    )
    assert_same_rows(
        drop_near_duplicates(add_conflicting_columns(docs)).select(docs.columns),
        expected,
    )
    assert drop_near_duplicates(docs.limit(0)).collect() == []
