"""Reshape, index and split the claims."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaintree.operators import reshape, windows
from gaintree.operators.holdout import held_out_rows, holdout_with_keys, training_rows
from gaintree.operators.scores import best_attribute
from gaintree.operators.value_groups import group_values, recode
from gaintree.plans.catalog import (
    CATEGORICAL,
    FEATURES,
    FILING_ORDER,
    LABEL,
    labelled_claims,
    resolve_output_folder,
)
from gaintree.sources.tables import read_table, write_branches, write_table


def melt_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one labelled row per claim and attribute, with the value cast to string."""
    claims = read_table(spark, data_dir, "claims")
    return reshape.melt_attributes(claims, FEATURES, LABEL, ["claim_id"])


def split_rows_on_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled claim to a branch by splitting on ``cause``."""
    claims = labelled_claims(spark, data_dir).select("claim_id", *CATEGORICAL, LABEL)
    return reshape.split_rows(claims, "cause")


def split_rows_on_best_attribute(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    values: Sequence[str | None] | None = None,
) -> DataFrame:
    """Write one dataset per value of the best attribute, or per entry in ``values``, to ``out``."""
    claims = labelled_claims(spark, data_dir)
    best = best_attribute(claims, CATEGORICAL, LABEL).first()
    can_split = best is not None and best.best_attr is not None
    attr = best.best_attr if can_split else 0
    other_features = CATEGORICAL[:attr] + CATEGORICAL[attr + 1 :]
    branches = reshape.split_rows(
        claims.where(lit(can_split)), CATEGORICAL[attr], values
    ).select(
        "claim_id",
        lit(attr).alias("split_attr"),
        "branch",
        reshape.value_array(other_features).alias("other_values"),
        col(LABEL).alias("class_label"),
    )
    return write_branches(branches, resolve_output_folder(spark, out))


def index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every claim a zero-based row index in order of arrival."""
    sort_keys = read_table(spark, data_dir, "claims").select("received_at", "claim_id")
    indexed_df = windows.index_rows(sort_keys, sort_keys.columns, from_scan=True)
    return indexed_df.select("row_index", "claim_id")


def holdout_split(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Index and split the labelled claims by filing time; write ``out/train`` and ``out/test``."""
    out = resolve_output_folder(spark, out)
    split, keys = holdout_with_keys(
        labelled_claims(spark, data_dir), FILING_ORDER, from_scan=True
    )
    write_table(training_rows(split).drop("subset"), f"{out}/train")
    write_table(held_out_rows(split).drop("subset"), f"{out}/test")
    return keys.select("row_index", "claim_id", "subset")


def group_attribute_values(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Group values with similar class distributions.

    Writes the mapping to ``out/groups`` and the recoded claims to ``out/claims``.
    """
    out = resolve_output_folder(spark, out)
    claims = read_table(spark, data_dir, "claims")
    groups = write_table(group_values(claims, CATEGORICAL, LABEL), f"{out}/groups")
    write_table(recode(claims, CATEGORICAL, groups), f"{out}/claims")
    return groups
