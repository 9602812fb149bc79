"""Batch jobs over all registered text datasets; see :mod:`gaintree.operators.datasets`."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, when

from gaintree.operators.datasets import binned_patterns, is_rejected, validate_lines
from gaintree.operators.growth import grow_tree
from gaintree.operators.parsing import OK
from gaintree.operators.staging import literal_table, materialize
from gaintree.operators.tree import tree_rules
from gaintree.sources.folders import list_subfolders
from gaintree.sources.tables import VersionedTable, read_if_present, write_table
from gaintree.sources.text import write_rules

_LAST_WAVE = "last-wave"
_LEAF_COLUMNS = ["dataset", "rule", "n_rows", "n_label", "stop"]
_LEAF_SCHEMA = "dataset string, rule string, n_rows bigint, n_label bigint, stop string"


def ingest_lines(lines: DataFrame, registry: DataFrame, out: str) -> DataFrame:
    """Validate all lines; write valid rows to ``out/rows`` and rejects to ``out/quarantine``.

    Returns ``(dataset, file_name, line_no, status, attr_values, class_label)`` for every line.
    """
    key_cols = ["dataset", "file_name", "line_no"]
    validated = validate_lines(lines, registry).drop("numeric")
    rejected_text = when(is_rejected(), col("line_text"))
    staged = materialize(validated.withColumn("line_text", rejected_text)).df
    accepted = staged.where(col("status") == OK).select(
        *key_cols, "attr_values", "class_label"
    )
    rejected = staged.where(is_rejected()).selectExpr(
        *key_cols, "line_text", "status AS reason"
    )
    write_table(accepted, f"{out}/rows", ["dataset"])
    write_table(rejected, f"{out}/quarantine")
    return staged.select(*key_cols, "status", "attr_values", "class_label")


def train_datasets(
    lines: DataFrame,
    registry: DataFrame,
    out: str,
    wave_size: int = 32,
    restart: bool = False,
) -> DataFrame:
    """Learn rules for every dataset and write them to ``out/rules/dataset=<name>``.

    Datasets are trained in waves of up to ``wave_size`` and marked finished after each wave. If the
    latest batch in ``out`` was interrupted, only its pending datasets are trained, unless
    ``restart`` is set. Otherwise a new batch starts and overwrites all rules.

    Returns ``(dataset, rule, n_rows, n_label, stop)`` for the whole batch.
    """
    spark = lines.sparkSession
    batch = _resolve_batch_path(spark, f"{out}/batches", restart)
    finished = _finished_datasets_table(spark, batch)
    while _LAST_WAVE not in finished.updates():
        pending_df = registry.select("dataset").join(finished.read(), "dataset", "anti")
        pending_names = [
            row.dataset for row in pending_df.orderBy("dataset").take(wave_size + 1)
        ]
        wave = pending_names[:wave_size]
        _train_wave(lines, registry, wave, f"{batch}/leaves", f"{out}/rules")
        finished_df = finished.read().union(
            literal_table(spark, zip(wave), "dataset string")
        )
        finished.publish(_LAST_WAVE if wave == pending_names else "wave", finished_df)
    return read_if_present(spark, f"{batch}/leaves", _LEAF_SCHEMA).select(_LEAF_COLUMNS)


def _finished_datasets_table(spark: SparkSession, batch: str) -> VersionedTable:
    return VersionedTable(spark, f"{batch}/finished", "dataset string")


def _resolve_batch_path(spark: SparkSession, folder: str, restart: bool) -> str:
    latest_id = max(map(int, list_subfolders(spark, folder)), default=0)
    start_new = (
        restart
        or _LAST_WAVE
        in _finished_datasets_table(spark, f"{folder}/{latest_id}").updates()
    )
    return f"{folder}/{latest_id + 1 if start_new else latest_id}"


def _train_wave(
    lines: DataFrame,
    registry: DataFrame,
    wave: Sequence[str],
    leaves_path: str,
    rules_path: str,
) -> None:
    patterns = binned_patterns(lines.where(col("dataset").isin(wave)), registry)
    rules = tree_rules(grow_tree(patterns, ["dataset"]))
    leaves = materialize(rules.select(_LEAF_COLUMNS), trained=collect_set("dataset"))
    _overwrite_partitions(leaves.df, "parquet", leaves_path)
    _overwrite_partitions(leaves.df.select("dataset", "rule"), "text", rules_path)
    _clear_rules(
        lines.sparkSession, rules_path, set(wave) - set(leaves.facts["trained"])
    )


def _overwrite_partitions(df: DataFrame, file_format: str, path: str) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("dataset").format(file_format).save(path)


def _clear_rules(spark: SparkSession, folder: str, datasets: Collection[str]) -> None:
    """Overwrite any existing partitions for ``datasets`` with an empty rule set."""
    for partition in list_subfolders(spark, folder):
        if unquote(partition.removeprefix("dataset=")) in datasets:
            write_rules(
                literal_table(spark, [], "rule string"), f"{folder}/{partition}"
            )
