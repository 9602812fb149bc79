"""Single-pass tree training on a stream, based on Domingos and Hulten, *VFDT* (KDD 2000).

Rows are not retained across batches. Each leaf accumulates a contingency table and splits once the
Hoeffding bound shows that more rows are unlikely to change the split attribute. A batch may be very
large, so its rows are also routed to the new leaves, which can then split within the same batch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, sqrt
from pyspark.sql.streaming import StreamingQuery

from gaintree.operators.descent import traverse_tree, prepare_stored_tree
from gaintree.operators.levels import (
    NODE_SCHEMA,
    Limits,
    any_split,
    assign_root_node,
    decide_nodes,
    limit_lineage,
    next_node,
    route_to_children,
    collapse_splits,
)
from gaintree.operators.reshape import to_patterns
from gaintree.operators.scores import add_counts, pattern_counts, score_counts
from gaintree.operators.staging import checkpoint, materialize, union_all
from gaintree.sources.folders import is_committed, scratch_scope, list_subfolders
from gaintree.sources.tables import read_if_present, write_table
from gaintree.streaming.io import batch_folder, start

_COUNT_SCHEMA = (
    "node string, attr int, attr_value string, class_label string, n_rows bigint"
)


@dataclass(frozen=True)
class SplitCriteria:
    """Thresholds that determine when a leaf has enough data to split.

    Attributes:
        doubt: tolerated probability of choosing a different attribute than infinite data would.
        tie_margin: the top two attributes are treated as tied once the bound falls below this.
        limits: the maximum depth, and the minimum row count before a leaf is evaluated.
    """

    doubt: float = 1e-4
    tie_margin: float = 0.05
    limits: Limits = Limits(min_rows=100)


def start_tree_growth(
    stream_df: DataFrame,
    features: Sequence[str],
    label: str,
    output_dir: str,
    criteria: SplitCriteria = SplitCriteria(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Train a tree on a labelled stream; read it at any time with :func:`read_current_tree`.

    Each batch derives its state from the previous batch's state, so a replay gives the same tree.
    """

    @scratch_scope()
    def update_tree(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        previous_dir, current_dir = (
            batch_folder(f"{output_dir}/state", n) for n in (batch_id - 1, batch_id)
        )
        nodes, counts = _apply_batch(
            to_patterns(batch_df, features, label),
            read_if_present(spark, f"{previous_dir}/nodes", NODE_SCHEMA),
            read_if_present(spark, f"{previous_dir}/counts", _COUNT_SCHEMA),
            criteria,
        )
        write_table(counts, f"{current_dir}/counts")
        write_table(nodes, f"{current_dir}/nodes")

    return start(
        stream_df.select(*features, label).writeStream.foreachBatch(update_tree),
        output_dir,
        trigger_interval,
    )


def read_current_tree(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the node table of the latest committed batch.

    A node's counts cover only the rows it received while it was a leaf. Leaves that may still split
    have the ``stop`` reason ``undecided`` or ``min_rows``.
    """
    state_dir = f"{output_dir}/state"
    batch_ids = sorted(
        int(name.partition("=")[2]) for name in list_subfolders(spark, state_dir)
    )
    paths = (
        f"{batch_folder(state_dir, batch_id)}/nodes" for batch_id in reversed(batch_ids)
    )
    latest_path = next(
        (path for path in paths if is_committed(spark, path)), f"{state_dir}/none"
    )
    return read_if_present(spark, latest_path, NODE_SCHEMA)


def _apply_batch(
    patterns: DataFrame, nodes: DataFrame, counts: DataFrame, criteria: SplitCriteria
) -> tuple[DataFrame, DataFrame]:
    """Apply a batch and return the updated node table and leaf contingency tables."""
    tree = prepare_stored_tree(nodes)
    if tree.n_rows:
        # An unseen value at an internal node creates a new child leaf.
        assigned_df = traverse_tree(patterns, tree).withColumn(
            "node", coalesce(next_node(), "node")
        )
    else:
        assigned_df = assign_root_node(patterns)
    rows = materialize(assigned_df.select("node", *patterns.columns)).df

    all_nodes = [nodes.where("split_attr IS NOT NULL")]
    leaf_counts = []
    frontier_counts = add_counts(counts, pattern_counts(rows, ["node"]), ["node"])
    while True:
        frontier_counts = checkpoint(frontier_counts).df
        level = checkpoint(
            _evaluate_leaf_splits(frontier_counts, criteria), any_split=any_split()
        )
        leaf_nodes = level.df.where("stop IS NOT NULL").select("node")
        all_nodes.append(level.df)
        leaf_counts.append(
            frontier_counts.join(level.lookup(leaf_nodes), "node", "semi")
        )
        if not level.facts["any_split"]:
            return union_all(all_nodes), union_all(leaf_counts)
        rows = limit_lineage(route_to_children(rows, level), level, len(leaf_counts))
        frontier_counts = pattern_counts(rows, ["node"]).drop("n_patterns")


def _evaluate_leaf_splits(counts: DataFrame, criteria: SplitCriteria) -> DataFrame:
    """Split leaves whose best gain ratio exceeds both 0 and the runner-up by the Hoeffding bound.

    The runner-up check is skipped once the bound falls below ``criteria.tie_margin``.
    """
    runner_up = expr("coalesce(get(sort_array(collect_list(gain_ratio), false), 1), 0)")
    candidates = decide_nodes(
        score_counts(counts, ["node"]), limits=criteria.limits, runner_up=runner_up
    )
    best = col("gain_ratio")
    bound = sqrt(math.log(1 / criteria.doubt) / (2 * col("n_rows")))
    should_split = (best > bound) & (
        (best - col("runner_up") > bound) | (bound < criteria.tie_margin)
    )
    return collapse_splits(candidates, should_split, "undecided").drop("runner_up")
