"""Measure how well the categorical attributes of claims predict their outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import add_months, col, expr, lag, when

from gaintree.functions.dates import utc_month
from gaintree.functions.values import MISSING
from gaintree.operators import scores, selection
from gaintree.operators.reshape import attribute_name
from gaintree.operators.staging import checkpoint
from gaintree.plans.catalog import CATEGORICAL, LABEL, labelled_claims


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims per office and outcome."""
    return scores.class_counts(labelled_claims(spark, data_dir), LABEL, ["office_id"])


def class_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class entropy of each office, in bits."""
    return scores.class_entropy(labelled_claims(spark, data_dir), LABEL, ["office_id"])


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outcome's count and share, with the overall class entropy."""
    return scores.class_distribution(labelled_claims(spark, data_dir), LABEL)


def node_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether claims with identical attributes have the same outcome.

    If they do not, no tree can separate them.
    """
    claims = labelled_claims(spark, data_dir).fillna(MISSING, CATEGORICAL)
    return scores.node_purity(claims, LABEL, CATEGORICAL)


def value_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims per attribute, value and outcome."""
    return scores.value_class_counts(
        labelled_claims(spark, data_dir), CATEGORICAL, LABEL
    )


def branch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims per branch for a split on each attribute."""
    return scores.branch_sizes(labelled_claims(spark, data_dir), CATEGORICAL, LABEL)


def branch_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, share and class entropy per branch for a split on each attribute."""
    branches = checkpoint(
        scores.branch_entropy(labelled_claims(spark, data_dir), CATEGORICAL, LABEL),
        n_claims=expr("coalesce(sum(if(attr = 0, n_rows, 0)), 0)"),
    )
    share = (col("n_rows") / branches.facts["n_claims"]).alias("share")
    return branches.df.select(
        "attr", "attr_value", "n_rows", share, "n_classes", "entropy"
    )


def information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information gain of each attribute, in bits."""
    return scores.information_gain(labelled_claims(spark, data_dir), CATEGORICAL, LABEL)


def split_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the split information of each attribute, in bits."""
    return scores.split_info(labelled_claims(spark, data_dir), CATEGORICAL, LABEL)


def gain_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain ratio of each attribute per office."""
    return scores.gain_ratio(
        labelled_claims(spark, data_dir), CATEGORICAL, LABEL, ["office_id"]
    )


def attribute_gain_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank attributes by gain ratio and include their gain and split information."""
    ranked = scores.rank_attributes(
        scores.attribute_scores(labelled_claims(spark, data_dir), CATEGORICAL, LABEL)
    )
    name = attribute_name(col("attr"), CATEGORICAL).alias("attr_name")
    return ranked.select(
        "attr", name, "n_values", "gain", "split_info", "gain_ratio", "attr_rank"
    )


def best_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root split attribute for a tree trained on all labelled claims."""
    return scores.best_attribute(labelled_claims(spark, data_dir), CATEGORICAL, LABEL)


def best_attribute_per_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best split attribute per office, treating a null office as its own group."""
    claims = labelled_claims(spark, data_dir)
    return scores.best_attribute(claims, CATEGORICAL, LABEL, ["office_id"])


def attribute_pair_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score attribute pairs to detect feature interactions and redundancy."""
    return selection.pair_gains(labelled_claims(spark, data_dir), CATEGORICAL, LABEL)


def sampled_attribute_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each attribute's gain from a 10% random sample of the claims."""
    row_key = ["claim_id", "_metadata.file_name", "_metadata.row_index"]
    return selection.sampled_gains(
        labelled_claims(spark, data_dir), CATEGORICAL, LABEL, row_key
    )


def monthly_attribute_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attribute's gain ratio, rank and previous month's rank per filing month."""
    claims = labelled_claims(spark, data_dir)
    by = ["filed_month"]
    claims = claims.withColumn("filed_month", utc_month(col("filed_at")))
    ranked = scores.rank_attributes(
        scores.attribute_scores(claims, CATEGORICAL, LABEL, by), by
    )
    window = Window.partitionBy("attr").orderBy("filed_month")
    is_consecutive = lag("filed_month").over(window) == add_months("filed_month", -1)
    previous_rank = when(is_consecutive, lag("attr_rank").over(window)).alias(
        "previous_rank"
    )
    return ranked.select(
        "filed_month", "attr", "n_rows", "gain_ratio", "attr_rank", previous_rank
    )
