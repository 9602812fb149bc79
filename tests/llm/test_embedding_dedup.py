"""Test lattice-hash deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import numpy as np
import pytest

from gaintree.llm.embedding_dedup import dedup_embeddings
from gaintree.llm.lattice import E8_ROOTS, nearest_point
from gaintree.operators.staging import literal_table
from tests.compare import assert_same_rows
from tests.llm.rows import find_connected_components, add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = units(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_nearest_point_has_no_closer_lattice_neighbour():
    blocks = np.random.default_rng(0).normal(scale=3, size=(2000, 8))
    points = nearest_point(blocks)
    assert len(E8_ROOTS) == 240 and not (points.sum(axis=1) % 2).any()
    assert ((blocks - points) @ E8_ROOTS.T).max() <= 1


@pytest.mark.parametrize("cell_rows", [512, 1])
def test_high_recall_at_threshold_without_false_positives(spark, cell_rows):
    rng = np.random.default_rng(1)
    base = units(rng.normal(size=(600, 64)))
    vectors = np.vstack(
        [
            base,
            7 * make_vectors_at_cosine(rng, base, 0.9001),
            make_vectors_at_cosine(rng, base, 0.8999),
        ]
    )
    true_degrees = (units(vectors) @ units(vectors).T >= 0.9).sum(axis=1) - 1
    df = literal_table(spark, enumerate(vectors.tolist()), SCHEMA)
    degrees = np.array(sorted(dedup_embeddings(df, cell_rows=cell_rows).collect()))[
        :, 1
    ]
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= 0.95 * true_degrees.sum()


def test_link_counts_are_exact_for_clusters_chains_and_duplicates(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = np.random.default_rng(2)
    base = units(rng.normal(size=(100, 16)))
    chain = [[np.cos(angle), np.sin(angle), *[0] * 14] for angle in np.arange(8) * 0.3]
    clusters = [
        make_vectors_at_cosine(rng, base[[i] * 120], cosine)
        for i, cosine in enumerate([0.9999, 0.95])
    ]
    vectors = rng.permutation(np.vstack([base, chain, *clusters, base[[0] * 150]]))
    adjacency = units(vectors) @ units(vectors).T >= 0.9
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = add_conflicting_columns(
        literal_table(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    assert_same_rows(
        dedup_embeddings(df, recall=0.99999, n_probes=8, tile_rows=40),
        [
            (i, int(adjacency[i].sum()) - 1, root, i == root)
            for i, root in roots.items()
        ],
    )


def test_handles_invalid_and_extreme_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
    ]
    duplicates = [(10, [1e200, 0.0]), (11, [1e-200]), (11, [1e-200])]
    df = literal_table(
        spark, [*enumerate(invalid), (None, [1.0, 0.0]), *duplicates], SCHEMA
    )
    expected = [(i, 0, i, True) for i in [*range(len(invalid)), None]]
    assert_same_rows(
        dedup_embeddings(df), expected + [(i, 2, 10, i == 10) for i, _ in duplicates]
    )
    assert dedup_embeddings(df.limit(0)).collect() == []


def test_cluster_at_threshold_is_compared_pairwise(spark):
    rng = np.random.default_rng(3)
    centre = units(rng.normal(size=(1, 32)))
    boundary = make_vectors_at_cosine(rng, centre[[0] * 20], 0.9)
    clusters = [
        make_vectors_at_cosine(rng, vectors[[0] * 200], 0.9995)
        for vectors in (centre, boundary)
    ]
    vectors = np.vstack([boundary, *clusters])
    true_degrees = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    df = literal_table(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = dedup_embeddings(df, recall=0.99999, n_probes=16, tile_rows=30)
    assert [row.n_links for row in sorted(result_df.collect())] == true_degrees.tolist()
