"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-graph candidates.

1. Sketch every text in a single scan, and merge texts with identical shingle sets.
2. Treat each bucket as a star graph: compare its members only with its smallest id, using their
   full shingle sets. The number of candidate pairs is therefore linear in the number of documents.
3. A star misses matches between members that are dissimilar to its centre, so a bucket remains
   unresolved while its other members span multiple connected components. Prune members whose
   overlap with other components is provably too small, which empties buckets caused by boilerplate.
4. Build a new star for each bucket that is still oversized, centred on its smallest set, and repeat
   as long as this halves the remaining load. Compare the rest exactly within tasks, in bounded-size
   tiles that emit only one spanning edge per merged component.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    struct,
)

from gaintree.functions.values import column
from gaintree.llm.batches import to_list_array, batch_udf, iter_chunks
from gaintree.llm.columns import clean_text_column, unused_prefix, with_struct_fields
from gaintree.llm.components import connected_components, local_components
from gaintree.llm.shingles import (
    band_keys,
    intersection_sizes,
    shingle_sets,
    minhash_signatures,
)
from gaintree.llm.tables import Lookup, stage
from gaintree.llm.tiles import compare_in_tiles

_SHINGLES_PER_TILE_ROW = 1000


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose ``n_words``-shingles have at least ``percent``% Jaccard similarity.

    A pair with similarity ``s`` shares a bucket with probability
    ``1 - (1 - s ** band_rows) ** n_bands``, by default 0.9998 at the threshold. Each side of a tile
    holds up to about ``tile_rows`` short texts, or fewer long ones.
    """

    percent: int = 75
    n_words: int = 5
    n_bands: int = 32
    band_rows: int = 5
    tile_rows: int = 1000

    def is_link(self, n_shared, size_a, size_b):
        """Return whether sets of these sizes with ``n_shared`` common shingles meet the threshold."""
        return (100 + self.percent) * n_shared >= self.percent * (size_a + size_b)

    def sketch(self, texts: pa.Array) -> dict:
        """Compute each text's shingle count, shingle set digest and LSH bucket keys."""
        sets = shingle_sets(texts, self.n_words)
        keys = band_keys(
            minhash_signatures(sets, self.n_bands * self.band_rows), self.n_bands
        )
        return {
            "n": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "buckets": to_list_array(keys.ravel(), np.full(len(sets), self.n_bands)),
        }

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return the shingle set of each text."""
        sets = shingle_sets(texts, self.n_words)
        return to_list_array(
            np.concatenate(sets).view(np.int64), [len(shingles) for shingles in sets]
        )

    def confirm(self, pairs: pa.StructArray) -> list[bool]:
        """Check each pair of texts against the threshold using their full shingle sets."""
        texts = pa.concat_arrays(pairs.flatten()).dictionary_encode()
        sets = shingle_sets(texts.dictionary, self.n_words)
        return [
            self.is_link(
                len(np.intersect1d(sets[a], sets[b], True)), len(sets[a]), len(sets[b])
            )
            for a, b in np.asarray(texts.indices).reshape(2, -1).T
        ]

    def link_tile(self, tile: pa.Table) -> np.ndarray:
        """Return spanning edges between the components that have matching texts in ``tile``."""
        component_ids, groups = np.unique(np.asarray(tile["root"]), return_inverse=True)
        batches = (
            batch for chunk in tile["text"].chunks for batch in iter_chunks(chunk)
        )
        sets = [
            shingles
            for batch in batches
            for shingles in shingle_sets(batch, self.n_words)
        ]
        left = np.flatnonzero(tile["seeks"])
        right = np.flatnonzero(tile["sought"])
        sizes = np.array([len(shingles) for shingles in sets])
        n_shared = intersection_sizes(sets, left, right, groups)
        a, b = np.nonzero(
            (n_shared > 0) & self.is_link(n_shared, sizes[left, None], sizes[right])
        )
        roots = component_ids[
            local_components(len(component_ids), groups[left[a]], groups[right[b]])
        ]
        return np.column_stack([roots, component_ids])[roots != component_ids]


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. Texts are tokenized on ASCII whitespace with A to Z lowercased, and a
    text shorter than a shingle counts as one shingle. Every match is verified on the full sets.

    Rows with a null id, null text or no words never match and are kept. An id identifies one
    document: duplicate rows get the same result, and rows with the same id share their matches.
    """
    cleaned_docs = docs.select(
        column(id_col).cast("long").alias("id"),
        clean_text_column(text_col).alias("text"),
    )
    sketch_udf = batch_udf(minhash.sketch, "n long, digest binary, buckets array<long>")
    sketches = stage(
        with_struct_fields(cleaned_docs, sketch_udf("text")).drop("text")
    ).df
    is_eligible = expr("id IS NOT NULL AND n > 0")
    unique_sketches = stage(
        sketches.where(is_eligible)
        .groupBy("digest", "n", "buckets")
        .agg(F.min("id").alias("id"), count("*").alias("n_uses"))
    ).df
    roots_by_digest = Lookup(
        _with_roots(
            unique_sketches, _find_components(unique_sketches, cleaned_docs, minhash)
        )
        .where("n_uses > 1 OR root != id")
        .selectExpr("digest AS key", "n_uses", "root")
    )
    eligible = sketches.where(is_eligible)
    skipped = sketches.where(~is_eligible)
    eligible = roots_by_digest.attach(
        eligible, col("digest"), col("id"), "left", root="root"
    )
    return eligible.unionByName(skipped, allowMissingColumns=True).selectExpr(
        "id AS doc_id",
        "n AS n_shingles",
        "coalesce(root, id) AS component_id",
        "coalesce(root = id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, deduplicated on id and text."""
    join_key = unused_prefix(docs)
    results = find_near_duplicates(docs, id_col, text_col, minhash).where(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = stage(
        results.groupBy(col("doc_id").alias(join_key))
        .agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
        .where("NOT kept OR n_rows > 1"),
        n_repeated=count_if("kept"),
    )
    join_condition = column(id_col).cast("long") == col(join_key)
    unique_docs = docs.join(duplicate_ids.df.select(join_key), join_condition, "anti")
    if not duplicate_ids.facts["n_repeated"]:
        return unique_docs
    repeated_docs = docs.join(
        duplicate_ids.df.where("kept").select(join_key), join_condition, "semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates([id_col, text_col]))


def _find_components(
    unique_sketches: DataFrame, docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return ``(id, component_id)`` for at least the distinct sets connected to a smaller id."""
    entries = unique_sketches.select(explode("buckets").alias("bucket"), "id", "n")
    bucket_centres = Lookup(
        entries.groupBy(col("bucket").alias("key"))
        .agg(F.min("id").alias("centre"), count("*").alias("n_uses"))
        .where("n_uses > 1")
    )
    candidates = bucket_centres.attach(
        entries, col("bucket"), col("id"), centre="centre"
    )
    candidates = stage(candidates.where("id != centre")).df
    edges = candidates.selectExpr("centre AS a", "id AS b").distinct()
    degrees = edges.selectExpr("explode(array(a, b)) AS id").groupBy("id").count()
    texts = Lookup(docs.join(degrees, "id").distinct().toDF("key", "text", "n_uses"))
    components = connected_components(_verify_candidate_pairs(edges, texts, minhash))
    prev_load = math.inf

    while (
        members := _find_unresolved_members(candidates, components, texts, minhash)
    ) is not None:
        layout = _tile_layout(members, minhash.tile_rows)
        if not layout.n_rows:
            break
        layout_cols = {
            name: name for name in ("main_root", "centre", "n_across", "n_down")
        }
        candidates = layout.attach(members, col("bucket"), col("id"), **layout_cols)
        if not 0 < layout.facts["n_crowded"] <= prev_load / 2:
            return connected_components(
                _find_links_in_tiles(candidates, texts, minhash).union(components)
            )
        prev_load = layout.facts["n_crowded"]
        edges = candidates.where("n_down > 1 AND root != centre.root")
        edges = edges.selectExpr("centre.id AS a", "id AS b").distinct()
        components = connected_components(
            _verify_candidate_pairs(edges, texts, minhash).union(components)
        )
    return components


def _verify_candidate_pairs(
    edges: DataFrame, texts: Lookup, minhash: MinHash
) -> DataFrame:
    a, b = col("a"), col("b")
    pairs = texts.attach(texts.attach(edges, b, a, text_b="text"), a, b, text_a="text")
    is_match = batch_udf(minhash.confirm, "boolean")(struct("text_a", "text_b"))
    return stage(pairs.where(is_match).select("a", "b")).df


def _with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "id", "left")
    return joined.withColumn("root", coalesce("component_id", "id")).drop(
        "component_id"
    )


def _find_unresolved_members(
    candidates: DataFrame, components: DataFrame, texts: Lookup, minhash: MinHash
) -> DataFrame | None:
    """Return the ``(bucket, id, n, root)`` rows that could still match another component.

    Return None if no bucket spans multiple components.
    """
    bucket, doc_id, n, n_shared = map(col, ("bucket", "id", "n", "shared"))
    members = stage(_with_roots(candidates.select(bucket, doc_id, n), components)).df
    unresolved_buckets = Lookup(
        members.groupBy(bucket.alias("key"))
        .agg(
            expr("count(*) AS n_uses"),
            expr("min(n) AS least_n"),
            expr("min(root) != max(root) AS is_mixed"),
        )
        .where("is_mixed")
    )
    if not unresolved_buckets.n_rows:
        return None
    members = stage(
        unresolved_buckets.attach(members, bucket, doc_id, least_n="least_n")
    ).df
    shared_counts = _count_shared_shingles(members, texts, minhash)
    members = shared_counts.attach(members, col("root"), doc_id, shared="shared")
    # Similarity upper bound: the best match has all shared shingles and as few others as possible.
    return stage(
        members.where(minhash.is_link(n_shared, n, greatest(n_shared, "least_n")))
    ).df


def _find_links_in_tiles(
    members: DataFrame, texts: Lookup, minhash: MinHash
) -> DataFrame:
    tile_exprs = "id AS member_key", "root != main_root AS is_target"
    members = texts.attach(members, col("id"), col("bucket"), text="text")
    members = members.selectExpr(
        "bucket", "n_across", "n_down", "root", "text", *tile_exprs
    )
    return stage(compare_in_tiles(members, minhash.link_tile, ["a", "b"]).distinct()).df


def _tile_layout(members: DataFrame, tile_rows: int) -> Lookup:
    """Compute each multi-component bucket's largest component, smallest set and tile grid size.

    The largest component need not be compared with itself, so only the others are targets. A large
    cluster of near-duplicates with a few outliers is therefore split into many small tiles, at a
    cost linear in its size.
    """
    component_stats = members.groupBy(col("bucket").alias("key"), "root").agg(
        expr("count(*) AS n_uses"),
        expr(f"sum(1 + n div {_SHINGLES_PER_TILE_ROW}) AS load"),
        expr("min(struct(n, id, root)) AS centre"),
    )
    bucket_stats = component_stats.groupBy("key").agg(
        expr("sum(n_uses) AS n_uses"),
        expr("max(struct(load, root)).root AS main_root"),
        expr("min(centre) AS centre"),
        expr("sum(load) AS load"),
        expr("sum(load) - max(load) AS strays"),
    )
    tile_size = f"least(greatest(strays, {tile_rows} / 8), {tile_rows})"
    grid_exprs = (
        f"ceil(load / {tile_size}) AS n_across",
        f"ceil(strays / {tile_rows}) AS n_down",
    )
    oversized_load = expr("sum(if(n_down > 1, strays, 0))")
    return Lookup(
        bucket_stats.where("strays > 0").selectExpr("*", *grid_exprs),
        n_crowded=oversized_load,
    )


def _count_shared_shingles(
    members: DataFrame, texts: Lookup, minhash: MinHash
) -> Lookup:
    """Count the shingles of each component's members that also occur in other components' members.

    This is an upper bound on the intersection size of any cross-component pair. Shingles are only
    aggregated, so very common ones are combined map-side before the shuffle.
    """
    docs = members.select("id", "root").distinct()
    docs = texts.attach(docs, col("id"), col("root"), text="text")
    shingles = explode(batch_udf(minhash.shingles, "array<long>")("text"))
    component_shingles = docs.select("root", shingles.alias("shingle")).distinct()
    shingle_counts = component_shingles.groupBy("shingle").agg(
        F.min("root").alias("root"), count("*").alias("n")
    )
    deltas = (
        component_shingles.selectExpr("root AS key", "1 AS shared", "0 AS n_uses")
        .union(shingle_counts.where("n = 1").selectExpr("root", "-1", "0"))
        .union(members.selectExpr("root", "0", "1"))
    )
    return Lookup(
        deltas.groupBy("key").agg(*(F.sum(x).alias(x) for x in ("shared", "n_uses")))
    )
