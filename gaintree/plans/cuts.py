"""Split thresholds and discretization for the numeric attributes of claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaintree.model import write_attributes
from gaintree.operators import thresholds
from gaintree.operators.discretize import binarize, discretize, fit_thresholds
from gaintree.operators.intervals import multiway_intervals
from gaintree.plans.catalog import (
    FEATURES,
    LABEL,
    NUMERIC,
    NUMERIC_BY_POSITION,
    labelled_claims,
    resolve_output_folder,
)
from gaintree.sources.tables import read_table, write_table

DESK_THRESHOLDS = {"amount": 2500.0, "policy_days": 30.0, "risk_score": 65.5}

_BIN_COLUMNS = [f"{name} AS {name}_bin" for name in NUMERIC]


def candidate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate thresholds for each numeric attribute of the labelled claims."""
    return thresholds.candidate_thresholds(
        labelled_claims(spark, data_dir), NUMERIC_BY_POSITION
    )


def threshold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain ratio of every candidate threshold to show how sharp the optimum is."""
    return thresholds.threshold_scores(
        labelled_claims(spark, data_dir), NUMERIC_BY_POSITION, LABEL
    )


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best threshold and the number of candidates for each numeric attribute."""
    claims = labelled_claims(spark, data_dir)
    report = thresholds.best_threshold_report(claims, NUMERIC_BY_POSITION, LABEL)
    return report.select(
        "attr", "n_candidates", "threshold", "gain_ratio", "n_left", "n_right"
    )


def best_thresholds_per_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best threshold per office and numeric attribute."""
    claims = labelled_claims(spark, data_dir)
    best = thresholds.best_threshold(claims, NUMERIC_BY_POSITION, LABEL, ["office_id"])
    return best.select(
        "office_id", "attr", "threshold", "gain_ratio", "n_left", "n_right"
    )


def best_thresholds_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best threshold per product and numeric attribute, with its gain and gain ratio."""
    claims = labelled_claims(spark, data_dir)
    return thresholds.best_threshold(claims, NUMERIC_BY_POSITION, LABEL, ["product"])


def approx_threshold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain ratio of splits at the approximate percentiles of each numeric attribute."""
    claims = labelled_claims(spark, data_dir)
    return thresholds.percentile_scores(claims, NUMERIC_BY_POSITION, LABEL)


def multiway_discretize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretize each numeric attribute, using the labels to choose the number of intervals."""
    return multiway_intervals(
        labelled_claims(spark, data_dir), NUMERIC_BY_POSITION, LABEL
    )


def binarize_at_given_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binarize the numeric attributes of new claims at :data:`DESK_THRESHOLDS`."""
    binned = binarize(read_table(spark, data_dir, "new_claims"), DESK_THRESHOLDS)
    return binned.selectExpr("claim_id", *_BIN_COLUMNS)


def binarize_at_learned_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binarize the numeric attributes of new claims at thresholds fitted on labelled claims."""
    fitted_thresholds = fit_thresholds(labelled_claims(spark, data_dir), NUMERIC, LABEL)
    binned = binarize(read_table(spark, data_dir, "new_claims"), fitted_thresholds)
    return binned.selectExpr("claim_id", *_BIN_COLUMNS)


def categorical_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled claims with all ten attributes as categoricals, ready for training."""
    binned = discretize(labelled_claims(spark, data_dir), NUMERIC, LABEL)
    return binned.select("claim_id", *FEATURES, LABEL)


def discretize_claims(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Bin all claims at the best thresholds; write ``out/claims`` and ``out/attributes``."""
    out = resolve_output_folder(spark, out)
    claims = read_table(spark, data_dir, "claims")
    fitted_thresholds = fit_thresholds(claims, NUMERIC, LABEL)
    write_attributes(spark, FEATURES, fitted_thresholds, f"{out}/attributes")
    binned = write_table(binarize(claims, fitted_thresholds), f"{out}/claims")
    return binned.selectExpr("claim_id", *_BIN_COLUMNS, LABEL)
