"""Two baseline classifiers for benchmarking multiway trees.

Feature values and classes are looked up with DataFrame joins, so their cardinality is not limited.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_prepend,
    coalesce,
    col,
    concat,
    exp,
    expr,
    lit,
    min_by,
    posexplode,
    struct,
)

from gaintree.functions.information import score_sort_key
from gaintree.functions.values import column, finite
from gaintree.operators.joins import apply_per_distinct_key
from gaintree.operators.reshape import labelled, value_array
from gaintree.operators.scores import class_counts, value_class_counts
from gaintree.operators.staging import StagedFrame, checkpoint
from gaintree.operators.windows import index_rows

# Non-finite numbers and unseen values sort below all other values, so one split can isolate them.
_MISSING_SENTINEL = -1e300
_PROPORTIONS_PER_VALUE = 8


def naive_bayes(
    train_df: DataFrame, df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Classify ``df`` with naive Bayes fitted on ``train_df``, using add-one (Laplace) smoothing.

    Adds ``predicted`` (ties go to the smallest class) and its ``probability``. Attribute values
    unseen in training are skipped. Returns no rows if the training set is empty.
    """
    model = checkpoint(
        _log_factors(checkpoint(value_class_counts(train_df, features, label)).df)
    )

    def predict(distinct_df: DataFrame) -> DataFrame:
        cells = posexplode(array_prepend("_values", "")).alias("place", "attr_value")
        window = Window.partitionBy("_values")
        weight = exp(col("log_score") - F.max("log_score").over(window))
        sort_key = struct(-score_sort_key(col("probability")), "class_label")
        return (
            distinct_df.select("*", cells)
            .join(model.lookup(), ["place", "attr_value"])
            .groupBy(*distinct_df.columns, "class_label")
            .agg(F.sum("log_factor").alias("log_score"))
            .withColumn("weight", weight)
            .withColumn("probability", col("weight") / F.sum("weight").over(window))
            .groupBy(*distinct_df.columns)
            .agg(min_by(struct("class_label", "probability"), sort_key).alias("_best"))
        )

    rows = df.withColumn("_values", value_array(features))
    output_cols = {
        "predicted": col("_best.class_label"),
        "probability": col("_best.probability"),
    }
    scored = apply_per_distinct_key(rows, "_values", predict)
    return scored.withColumns(output_cols).drop("_values", "_best")


def _log_factors(counts: DataFrame) -> DataFrame:
    """Return ``(place, attr_value, class_label, log_factor)``: priors at place 0, then likelihoods."""
    classes = counts.groupBy("attr", "class_label").agg(expr("sum(n_rows) AS n_class"))
    values = counts.select("attr", "attr_value").distinct()
    likelihoods = (
        values.join(classes.join(values.groupBy("attr").count(), "attr"), "attr")
        .join(counts, ["attr", "attr_value", "class_label"], "left")
        .selectExpr(
            "attr + 1 AS place",
            "attr_value",
            "class_label",
            "ln((zeroifnull(n_rows) + 1) / (n_class + count)) AS log_factor",
        )
    )
    priors = classes.where("attr = 0").selectExpr(
        "0", "''", "class_label", "ln(n_class)"
    )
    return likelihoods.union(priors)


def binary_tree(
    train_df: DataFrame,
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    label: str,
    max_depth: int = 8,
    max_bins: int = 64,
) -> DataFrame:
    """Classify ``df`` with an MLlib binary decision tree fitted on ``train_df``.

    Adds ``predicted`` and ``confidence``, that class's proportion of the leaf's training rows. Every
    categorical value, however rare, is target-encoded, so splits use its training class proportions.
    """
    class_sizes = checkpoint(class_counts(train_df, label), total=F.sum("n_rows"))
    if not class_sizes.n_rows:
        return df.limit(0).withColumns({"predicted": lit(""), "confidence": lit(0.0)})
    classes = checkpoint(
        index_rows(class_sizes.df.select("class_label"), ["class_label"])
    )
    n_buckets = min(classes.n_rows, _PROPORTIONS_PER_VALUE)
    counts = value_class_counts(train_df, categorical or [label], label)
    encodings = checkpoint(
        _class_proportions(counts.join(classes.lookup(), "class_label"), n_buckets)
    )
    numeric_cols = (
        coalesce(finite(column(name)), lit(_MISSING_SENTINEL)) for name in numeric
    )
    inputs = [
        value_array(categorical).alias("_values"),
        array(*numeric_cols).cast("array<double>").alias("_numbers"),
    ]

    # MLlib samples split candidates per partition, so partition and sort by the data for reproducibility.
    patterns = (
        labelled(train_df, label, *inputs)
        .groupBy("_values", "_numbers", "class_label")
        .count()
    )
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(classes.n_rows, 2)}
    }
    examples = (
        _with_features(patterns, encodings, len(categorical), n_buckets)
        .join(classes.lookup(), "class_label")
        .repartition(
            math.isqrt(class_sizes.facts["total"]) // 40 + 1, "_values", "_numbers"
        )
        .sortWithinPartitions("_values", "_numbers", "row_index")
        .select(
            "_features",
            "count",
            _as_double("row_index").alias("_class", metadata=label_metadata),
        )
    )
    model = DecisionTreeClassifier(
        featuresCol="_features",
        labelCol="_class",
        weightCol="count",
        predictionCol="_class_no",
        probabilityCol="_leaf",
        rawPredictionCol="",
        impurity="entropy",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=0,
    ).fit(examples)
    class_names = classes.df.select(_as_double("row_index"), "class_label").toDF(
        "_class_no", "_name"
    )
    confidence = array_max(vector_to_array("_leaf"))
    return (
        model.transform(
            _with_features(
                df.select("*", *inputs), encodings, len(categorical), n_buckets
            )
        )
        .join(classes.lookup(class_names), "_class_no")
        .withColumns({"predicted": col("_name"), "confidence": confidence})
        .drop("_values", "_numbers", "_features", "_class_no", "_leaf", "_name")
    )


def _as_double(name: str) -> Column:
    return col(name).cast("double")


def _class_proportions(counts: DataFrame, n_buckets: int) -> DataFrame:
    """Compute each value's class proportions (``shares``), bucketing classes round-robin."""
    proportions = (
        expr(f"sum(if(row_index % {n_buckets} = {bucket}, n_rows, 0)) / sum(n_rows)")
        for bucket in range(n_buckets)
    )
    return counts.groupBy("attr", "attr_value").agg(array(*proportions).alias("shares"))


def _with_features(
    df: DataFrame, encodings: StagedFrame, n_attributes: int, n_buckets: int
) -> DataFrame:
    """Assemble the ``_features`` vector from ``_numbers`` and the target-encoded ``_values``."""
    names = []
    default_encoding = lit([_MISSING_SENTINEL] * n_buckets)
    for attr, part in enumerate(encodings.parts("attr", range(n_attributes))):
        names.append(f"_shares_{attr}")
        lookup_df = part.lookup(
            part.df.selectExpr("attr_value AS _value", f"shares AS {names[-1]}")
        )
        df = df.join(lookup_df, col("_values")[attr] == col("_value"), "left").drop(
            "_value"
        )
    features = concat("_numbers", *(coalesce(name, default_encoding) for name in names))
    return df.withColumn("_features", array_to_vector(features)).drop(*names)
