"""Near-duplicate detection for embeddings using lattice-based locality-sensitive hashing (LSH).

1. Identical vectors are deduplicated. A dense cluster of near-identical vectors is summarized as a
   *bounding ball*: a leader, a weight and a radius. Balls and all remaining vectors are the *nodes*.
2. In each of several E8 hash tables, a node probes its home cell and some neighbouring cells and is
   compared by cosine similarity with the nodes hashed there. Pairs never leave the task, which
   returns a link count and one spanning edge per node. Large cells are split into tiles of bounded
   size.
3. The triangle inequality accepts or rejects a whole ball at once, so the cost of a dense cluster is
   roughly linear rather than quadratic in its size. Members are compared individually only when
   the bound is inconclusive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from gaintree.cluster import get_parallelism
from gaintree.functions.values import column
from gaintree.llm.batches import to_list_array, batch_udf
from gaintree.llm.columns import is_finite_vector
from gaintree.llm.components import connected_components
from gaintree.llm.cosines import RESULT_COLUMNS, CosineMatcher
from gaintree.llm.lattice import LatticeTable, plan_tables
from gaintree.llm.tables import Lookup, stage
from gaintree.llm.tiles import compare_in_tiles
from gaintree.operators.staging import union_all

_MIN_TILE_ROWS = 256
_NODE_COLUMNS = ("node", "id", "vector", "weight", "radius")


def dedup_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = 0.98,
    n_probes: int = 2,
    cell_rows: int = 512,
    tile_rows: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every row.

    Two rows are linked if they form an LSH candidate pair and their double-precision cosine
    similarity is at least ``threshold``. ``n_links`` counts a row's links, ``component_id`` is the
    smallest id in its connected component, and ``kept`` is true if that is the row's own id.

    ``recall`` is the approximate fraction of pairs found at the threshold, and more similar pairs
    are found more often. This holds at any input size: cells are sized for ``cell_rows`` unrelated
    vectors, and hash tables are added to compensate for smaller cells.

    Vectors that are null, empty or zero, contain a null or non-finite component, or have a null id
    have no links and are kept. Shorter vectors are zero-padded. Each id is assumed to identify one
    vector: duplicate rows link to each other, and rows with the same id share their links.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    df = vectors.select(column(id_col).cast("long"), column(vector_col)).toDF(
        "id", "vector"
    )
    row_id, vector = col("id"), col("vector")
    is_valid = (
        row_id.isNotNull() & is_finite_vector(vector) & exists(vector, lambda x: x != 0)
    )
    # Key invalid rows by id to avoid skew from sending them all to one partition.
    high = when(is_valid, xxhash64(vector)).otherwise(row_id).alias("high")
    low = when(is_valid, xxhash64(lit(1), vector)).alias("low")
    df = df.withColumn("key", struct(high, low))
    distinct = stage(
        df.where(is_valid)
        .groupBy("key", "vector")
        .agg(F.min("id").alias("id"), count("*").alias("weight"))
        .selectExpr("*", "id AS node", "0D AS radius"),
        width=F.max(size("vector")),
    )

    width = max(distinct.facts["width"] or 0, 2)
    rows_per_task = distinct.n_rows // get_parallelism(vectors.sparkSession)
    search = _DuplicateSearch(
        CosineMatcher(width, threshold),
        plan_tables(
            width, distinct.n_rows / cell_rows, threshold, recall, n_probes, seed
        ),
        crowd_rows=tile_rows,
        tile_rows=min(tile_rows, max(rows_per_task, _MIN_TILE_ROWS)),
    )
    results = Lookup(search.run(distinct.df))
    joined = results.attach(
        df, col("key"), row_id, "left", n_links="n_links", root="root"
    )
    return joined.selectExpr(
        "id AS vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(root, id) AS component_id",
        "coalesce(root = id, true) AS kept",
    )


@dataclass(frozen=True)
class _DuplicateSearch:
    """Near-duplicate search over distinct vectors ``(key, vector, id, weight, node, radius)``."""

    cosines: CosineMatcher
    tables: list[LatticeTable]
    crowd_rows: int
    tile_rows: int

    def run(self, distinct: DataFrame) -> DataFrame:
        """Return ``(key, n_uses, n_links, root)`` for every distinct vector."""
        assignments = self._gather_balls(distinct)
        has_balls = assignments is not distinct
        nodes = assignments.where("radius = 0").selectExpr(
            *_NODE_COLUMNS, "1L AS n_uses", "id AS least_id"
        )
        if has_balls:
            nodes = nodes.unionByName(stage(_aggregate_bounding_balls(assignments)).df)

        matches = self._probe(nodes)
        ambiguous = matches.where("n_links = 0")
        resolved = (
            self._settle(ambiguous, nodes, assignments)
            if has_balls
            else ambiguous.limit(0)
        )
        edges = matches.union(resolved).where("n_links > 0").select("a", "b")
        edges = edges.union(nodes.select("least_id", "node")).where("a != b")
        components = connected_components(edges)
        node_results = Lookup(
            nodes.join(
                matches.groupBy("id").agg(F.sum("n_links").alias("n_links")),
                "id",
                "left",
            )
            .join(components, "id", "left")
            .selectExpr(
                "id AS key",
                "n_uses",
                "zeroifnull(n_links) + weight - 1 AS n_links",
                "coalesce(component_id, id) AS root",
            )
            .groupBy("key", "root")
            .agg(F.sum("n_uses").alias("n_uses"), F.max("n_links").alias("n_links"))
        )
        members = assignments.join(
            resolved.groupBy("id").agg(F.sum("n_links").alias("own")), "id", "left"
        )
        return node_results.attach(
            members, col("node"), col("id"), n="n_links", root="root"
        ).selectExpr(
            "key", "weight AS n_uses", "n + zeroifnull(own) AS n_links", "root"
        )

    def _gather_balls(self, assignments: DataFrame) -> DataFrame:
        """Assign vectors near the leader of a dense cell to that leader's bounding ball.

        Members lie within a third of the threshold angle of their leader, so they match each other
        and the members of any ball whose leader is equally close. Iteration stops once a table
        clusters too few additional vectors to justify its cost.
        """
        cell = col("cell")
        row_id = col("id")
        n_clustered = 0
        for table in self.tables:
            candidates = assignments.where("radius = 0").withColumn(
                "cell", self._cells([table])[0]
            )
            cell_sizes = candidates.groupBy(cell.alias("key")).agg(
                count("*").alias("n_uses")
            )
            dense_cells = Lookup(cell_sizes.where(col("n_uses") > self.crowd_rows))
            if not dense_cells.n_rows:
                break
            leader = min_by(struct("id", "vector"), xxhash64("key", cell)).alias(
                "leader"
            )
            dense_rows = dense_cells.attach(candidates, cell, row_id, n_uses="n_uses")
            leaders = Lookup(
                dense_rows.groupBy(cell, "n_uses").agg(leader).withColumn("key", cell)
            )
            pair = struct("vector", coalesce("leader.vector", "vector").alias("other"))
            angle = batch_udf(self.cosines.angles, "double")(pair)
            in_ball = col("leader").isNotNull() & (
                3 * angle <= math.acos(self.cosines.threshold)
            )
            ball_columns = {
                "node": when(in_ball, col("leader.id")).otherwise(row_id),
                "radius": when(in_ball, angle).otherwise(0.0),
            }
            candidates = leaders.attach(
                candidates, cell, row_id, "left", leader="leader"
            ).withColumns(ball_columns)
            staged = stage(
                candidates.select(assignments.columns).union(
                    assignments.where("radius > 0")
                ),
                n_gathered=count_if(col("node") != row_id),
            )
            if staged.facts["n_gathered"] - n_clustered <= self.crowd_rows // 2:
                break
            assignments = staged.df
            n_clustered = staged.facts["n_gathered"]
        return assignments

    def _cells(self, tables: list[LatticeTable]) -> Column:
        normalize = self.cosines.units

        def hash_to_cells(vectors: pa.Array) -> pa.Array:
            points = normalize(vectors)
            cells = np.hstack([table.cells(points) for table in tables])
            return to_list_array(cells.ravel(), np.full(len(cells), cells.shape[1]))

        return batch_udf(hash_to_cells, "array<long>")("vector")

    def _probe(self, nodes: DataFrame) -> DataFrame:
        """Find matches in all cells, one table at a time to limit shuffle files on disk."""

        def explode_probes(tables: list[LatticeTable]) -> DataFrame:
            cells = nodes.select(
                "*", posexplode(self._cells(tables)).alias("place", "bucket")
            )
            is_target_expr = f"place % {tables[0].n_probes + 1} = 0 AS is_target"
            return cells.selectExpr(*_NODE_COLUMNS, "bucket", is_target_expr)

        large_buckets = self._large_buckets(explode_probes(self.tables))
        return union_all(
            self._compare(
                explode_probes([table]), large_buckets, self.tables[: index + 1]
            )
            for index, table in enumerate(self.tables)
        )

    def _settle(
        self, ambiguous: DataFrame, nodes: DataFrame, assignments: DataFrame
    ) -> DataFrame:
        """Resolve ambiguous (ball, node) pairs by comparing their members individually."""
        node_buckets = ambiguous.selectExpr(
            "stack(2, a, a, b, a) AS (key, bucket)"
        ).groupBy("key")
        sizes = nodes.groupBy(col("node").alias("key")).agg(
            F.sum("n_uses").alias("n_uses")
        )
        node_buckets = Lookup(
            node_buckets.agg(collect_set("bucket").alias("buckets")).join(sizes, "key")
        )
        if not node_buckets.n_rows:
            return ambiguous
        members = node_buckets.attach(
            assignments, col("node"), col("id"), buckets="buckets"
        )
        members = members.withColumn("radius", lit(0.0))
        members = members.select(*_NODE_COLUMNS, explode("buckets").alias("bucket"))
        members = members.withColumn("is_target", expr("node = bucket"))
        return self._compare(members, self._large_buckets(members), [])

    def _large_buckets(self, members: DataFrame) -> Lookup:
        return Lookup(
            members.groupBy(col("bucket").alias("key"))
            .agg(count("*").alias("n_uses"), count_if("is_target").alias("n_targets"))
            .where(col("n_uses") > self.tile_rows)
            .withColumn("n_across", ceil(col("n_uses") / self.tile_rows))
            .withColumn(
                "n_down", greatest(ceil(col("n_targets") / self.tile_rows), lit(1))
            )
        )

    def _compare(
        self, members: DataFrame, large_buckets: Lookup, tables: list[LatticeTable]
    ) -> DataFrame:
        members = large_buckets.attach(
            members,
            col("bucket"),
            col("id"),
            "left",
            n_across="n_across",
            n_down="n_down",
        )
        members = members.fillna(1, ["n_across", "n_down"]).withColumn(
            "member_key", col("id")
        )
        kernel = partial(self.cosines.link_tile, tables=tables)
        return stage(compare_in_tiles(members, kernel, RESULT_COLUMNS)).df


def _aggregate_bounding_balls(assignments: DataFrame) -> DataFrame:
    members = assignments.where("radius > 0").withColumnRenamed("id", "member")
    return members.groupBy("node", col("node").alias("id")).agg(
        expr("first(if(member = node, vector, NULL), true) AS vector"),
        expr("sum(weight) AS weight"),
        expr("max(radius) AS radius"),
        expr("count(*) AS n_uses"),
        expr("min(member) AS least_id"),
    )
