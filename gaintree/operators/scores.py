"""Class counts, entropy, information gain and gain ratio.

Every score derives from one contingency table of counts per attribute, value and class, so the
input is scanned once for all attributes and partially aggregated before any shuffle. ``by`` lists
grouping columns, so one call can score every office, month or tree node. Unlabelled rows are
excluded, and null attribute values are counted as the category ``?``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    least,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    try_divide,
)

from gaintree.functions.information import (
    score_sort_key,
    entropy,
    weighted_information_gain,
    majority_label,
    weighted_entropy,
)
from gaintree.functions.values import category, column
from gaintree.operators.grouping import any_group_names
from gaintree.operators.reshape import (
    Features,
    features_by_position,
    labelled,
    labelled_cells,
)


@any_group_names
def class_counts(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per class: ``(*by, class_label, n_rows)``."""
    return (
        labelled(df, label, *by)
        .groupBy(*by, "class_label")
        .agg(count("*").alias("n_rows"))
    )


@any_group_names
def class_entropy(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute class entropy: ``(*by, n_rows, n_classes, entropy)``."""
    summary = summarize_classes(class_counts(df, label, by), by)
    return summary.select(*by, "n_rows", "n_classes", "entropy")


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Compute the class distribution: ``(class_label, n_rows, n_total, share, entropy)``."""
    counts = class_counts(df, label)
    totals = counts.agg(
        struct(F.sum("n_rows").alias("n_total"), entropy("n_rows").alias("entropy"))
    )
    return counts.withColumn("whole", totals.scalar()).selectExpr(
        "class_label",
        "n_rows",
        "whole.n_total",
        "n_rows / whole.n_total AS share",
        "whole.entropy",
    )


@any_group_names
def node_purity(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Flag groups with a single class: ``(*by, n_rows, n_classes, is_pure, label, n_label)``."""
    return summarize_classes(class_counts(df, label, by), by).select(
        *by,
        "n_rows",
        "n_classes",
        (col("n_classes") == 1).alias("is_pure"),
        "label",
        "n_label",
    )


def summarize_classes(
    counts: DataFrame, by: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate class counts to ``(*by, n_rows, n_classes, entropy, label, n_label, *extra_aggs)``."""
    n_rows = col("n_rows")
    summary = counts.groupBy(*by).agg(
        F.sum(n_rows).alias("n_rows"),
        count("*").cast("int").alias("n_classes"),
        entropy("n_rows").alias("entropy"),
        majority_label(col("class_label"), n_rows).alias("label"),
        F.max(n_rows).alias("n_label"),
        *extra_aggs,
    )
    return summary if by else summary.where("n_classes > 0")


@any_group_names
def value_class_counts(
    df: DataFrame,
    features: Features,
    label: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Build the contingency table ``(*by, attr, attr_value, class_label, n_rows)``.

    Rows are weighted by the ``weight`` column if given; otherwise each row counts once.
    """
    values = {
        attr: category(column(name))
        for attr, name in features_by_position(features).items()
    }
    n_rows = (column(weight) if weight else lit(1)).alias("n_rows")
    return (
        labelled_cells(df, label, values, "attr_value", *by, n_rows)
        .groupBy(*by, "attr", "attr_value", "class_label")
        .agg(expr("sum(n_rows) AS n_rows"))
    )


def add_counts(
    counts: DataFrame, other: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum two contingency tables, dropping cells that negative counts reduce to zero."""
    keys = [*by, "attr", "attr_value", "class_label"]
    combined = counts.select(*keys, "n_rows").unionByName(other.select(*keys, "n_rows"))
    return (
        combined.groupBy(*keys).agg(expr("sum(n_rows) AS n_rows")).where("n_rows != 0")
    )


def pattern_counts(patterns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a contingency table from patterns; ``n_patterns`` is the pattern count per cell."""
    cells = posexplode_outer("attr_values").alias("attr", "attr_value")
    return (
        patterns.select(*by, cells, "class_label", "n_rows")
        .groupBy(*by, "attr", "attr_value", "class_label")
        .agg(expr("sum(n_rows) AS n_rows"), expr("count(*) AS n_patterns"))
    )


@any_group_names
def branch_sizes(
    df: DataFrame, features: Features, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per observed attribute value: ``(*by, attr, attr_value, n_rows)``."""
    return branch_entropy(df, features, label, by).select(
        *by, "attr", "attr_value", "n_rows"
    )


@any_group_names
def branch_entropy(
    df: DataFrame, features: Features, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute class entropy per value: ``(*by, attr, attr_value, n_rows, n_classes, entropy)``."""
    keys = [*by, "attr", "attr_value"]
    summary = summarize_classes(value_class_counts(df, features, label, by), keys)
    return summary.select(*keys, "n_rows", "n_classes", "entropy")


def score_counts(
    counts: DataFrame,
    by: Sequence[str] = (),
    per_margin: Sequence[Column] = (),
    per_attribute: Sequence[Column] = (),
) -> DataFrame:
    """Score every attribute of a contingency table.

    Returns ``(*by, attr, n_values, gain, split_info, gain_ratio)`` together with the class summary
    ``(n_rows, n_classes, entropy, label, n_label)`` of the rows counted. ``gain_ratio`` is null
    for a constant attribute.

    Both marginal totals, per value and per class, come from one aggregation, so no join is
    needed. ``per_margin`` adds aggregates to that step and ``per_attribute`` to the next one, in
    which each marginal total is in either ``n_value`` or ``n_class``.
    """
    keys = [*by, "attr"]
    margins = counts.groupingSets(
        [[*keys, "attr_value"], [*keys, "class_label"]],
        *keys,
        "attr_value",
        "class_label",
    ).agg(
        expr("if(class_label IS NULL, sum(n_rows), NULL) AS n_value"),
        expr("if(class_label IS NULL, NULL, sum(n_rows)) AS n_class"),
        weighted_entropy("n_rows").alias("cell_bits"),
        *per_margin,
    )
    scores = margins.groupBy(*keys).agg(
        expr("sum(n_class) AS n_rows"),
        expr("count(n_class) AS n_classes"),
        expr("max(n_class) AS n_label"),
        expr("count(n_value) AS n_values"),
        majority_label(col("class_label"), col("n_class")).alias("label"),
        entropy("n_class").alias("entropy"),
        weighted_entropy("n_value").alias("split_bits"),
        expr("sum(if(n_class IS NULL, 0, cell_bits)) AS residual_bits"),
        *per_attribute,
    )
    split_bits = col("split_bits")
    n_rows = col("n_rows")
    gain = least(
        weighted_information_gain(split_bits, col("residual_bits")) / n_rows, "entropy"
    )
    return (
        scores.withColumns({"gain": gain, "split_info": split_bits / n_rows})
        .withColumn("gain_ratio", try_divide("gain", "split_info"))
        .drop("split_bits", "residual_bits")
    )


@any_group_names
def attribute_scores(
    df: DataFrame, features: Features, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute all :func:`score_counts` scores directly from input rows."""
    return score_counts(value_class_counts(df, features, label, by), by)


@any_group_names
def information_gain(
    df: DataFrame, features: Features, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute class entropy minus the weighted mean branch entropy: ``(*by, attr, gain)``."""
    return attribute_scores(df, features, label, by).select(*by, "attr", "gain")


@any_group_names
def split_info(
    df: DataFrame, features: Features, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the entropy of each attribute's value distribution: ``(*by, attr, split_info)``."""
    return attribute_scores(df, features, label, by).select(*by, "attr", "split_info")


@any_group_names
def gain_ratio(
    df: DataFrame, features: Features, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Divide gain by split information: ``(*by, attr, gain_ratio)``; null for constant attributes."""
    return attribute_scores(df, features, label, by).select(*by, "attr", "gain_ratio")


def ranking_key(
    score: Column | str = "gain_ratio", tie_break: Column | str = "attr"
) -> Column:
    """Build a sort key on ``score``, then ``tie_break``; higher is better and nulls are lowest."""
    return struct(
        score_sort_key(col(score) if isinstance(score, str) else score), tie_break
    )


def rank_attributes(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``attr_rank``, where 1 is best. Each group has only one row per attribute."""
    score_struct = struct(*(name for name in scores.columns if name not in by))
    return rank_candidates(
        scores.groupBy(*by).agg(collect_list(score_struct).alias("candidates")), by
    )


def rank_candidates(groups: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode each group's ``candidates`` array of attribute scores and add ``attr_rank``."""
    keyed_scores = transform(
        "candidates",
        lambda score: struct(
            ranking_key(score["gain_ratio"], score["attr"]).alias("key"),
            score.alias("score"),
        ),
    )
    ranked = posexplode(sort_array(keyed_scores, asc=False)["score"]).alias(
        "place", "score"
    )
    return groups.select(*by, ranked).select(
        *by, "score.*", expr("place + 1 AS attr_rank")
    )


@any_group_names
def best_attribute(
    df: DataFrame, features: Features, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Select the attribute with the highest gain ratio, even if that ratio is 0.

    Returns ``(*by, n_rows, entropy, best_attr, gain_ratio)``; the last two are null where all
    attributes are constant.
    """
    best = max_by(struct("n_rows", "entropy", "attr", "gain_ratio"), ranking_key())
    return (
        attribute_scores(df, features, label, by)
        .groupBy(*by)
        .agg(best.alias("best"))
        .where("best IS NOT NULL")
        .select(
            *by,
            "best.n_rows",
            "best.entropy",
            expr("if(best.gain_ratio IS NULL, NULL, best.attr) AS best_attr"),
            "best.gain_ratio",
        )
    )
