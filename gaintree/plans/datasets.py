"""Ingest, profile and train on all registered text datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaintree.jobs.datasets import ingest_lines, train_datasets
from gaintree.operators import datasets
from gaintree.plans.catalog import resolve_output_folder
from gaintree.sources.tables import read_table


def _read_lines_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "dataset_lines"), read_table(
        spark, data_dir, "datasets"
    )


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.field_cells(*_read_lines_and_registry(spark, data_dir))


def ingest_labelled_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate lines; write valid rows to ``out/rows`` and invalid ones to ``out/quarantine``."""
    return ingest_lines(
        *_read_lines_and_registry(spark, data_dir), resolve_output_folder(spark, out)
    )


def read_fields_keep_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each data line on its delimiter only and flag whether the field count is valid."""
    lines = datasets.split_lines(
        *_read_lines_and_registry(spark, data_dir), split_whitespace=False
    )
    return lines.where("NOT is_header AND size(fields) > 0").selectExpr(
        "dataset",
        "file_name",
        "line_no",
        "fields",
        "size(fields) AS n_fields",
        "size(fields) = n_attributes + 1 AS fits",
    )


def numeric_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each field is all-numeric and whether the registry declares it numeric."""
    return datasets.profile_fields(_cells(spark, data_dir)).select(
        "dataset", "attr", "n_rows", "n_numbers", "all_numeric", "listed"
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each field and flag likely ID fields."""
    return datasets.estimate_cardinality(_cells(spark, data_dir))


def cut_detected_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best threshold for every all-numeric field, whether or not declared numeric."""
    return datasets.find_numeric_thresholds(_cells(spark, data_dir))


def train_all_datasets(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train on each dataset and write its rules to ``out/rules``, resuming any interrupted batch."""
    return train_datasets(
        *_read_lines_and_registry(spark, data_dir), resolve_output_folder(spark, out)
    )
