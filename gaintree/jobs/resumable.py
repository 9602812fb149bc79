"""Resumable tree training that writes each level to storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from gaintree.operators.growth import stage_patterns
from gaintree.operators.levels import (
    NO_DEPTH_LIMIT,
    NODE_SCHEMA,
    UNLIMITED,
    Limits,
    any_split,
    decide_nodes,
    limit_lineage,
    route_to_children,
)
from gaintree.operators.scores import pattern_counts, score_counts
from gaintree.operators.staging import StagedFrame, measure, store, union_all
from gaintree.sources.folders import is_committed


def train_by_level(
    patterns: DataFrame,
    folder: str,
    limits: Limits = UNLIMITED,
    until_depth: int = NO_DEPTH_LIMIT,
) -> DataFrame:
    """Train and store the tree levels missing from ``folder``, up to ``until_depth``.

    Each level is committed by the job that computes it, so a crash loses only the level in
    progress. Stored levels are replayed only to route the patterns to the frontier nodes.
    Uncommitted levels are treated as missing, and a completed tree is left unchanged. Returns all
    stored nodes with the 1-based ``run_no`` of the run that wrote them.
    """
    levels = _load_levels(patterns.sparkSession, folder)
    run_no = levels[-1].facts["run_no"] + 1 if levels else 1
    rows, depth = None, 0
    while not levels or (levels[-1].facts["any_split"] and len(levels) <= until_depth):
        rows = stage_patterns(patterns).df if rows is None else rows
        for level in levels[depth:]:
            depth += 1
            rows = limit_lineage(route_to_children(rows, level), level, depth)
        scores = score_counts(pattern_counts(rows, ["node"]), ["node"])
        nodes = decide_nodes(scores, limits=limits).withColumn("run_no", lit(run_no))
        levels.append(store(nodes, _level_path(folder, depth), any_split=any_split()))
    return union_all(level.df for level in levels)


def _level_path(folder: str, depth: int) -> str:
    return f"{folder}/level-{depth:04d}"


def _load_levels(spark: SparkSession, folder: str) -> list[StagedFrame]:
    levels: list[StagedFrame] = []
    while is_committed(spark, path := _level_path(folder, len(levels))):
        nodes = spark.read.schema(f"{NODE_SCHEMA}, run_no int").parquet(path)
        levels.append(
            measure(nodes, any_split=any_split(), run_no=zeroifnull(F.max("run_no")))
        )
    return levels
