"""Prune a tree's leaf rules into a smaller, more general rule set."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_min,
    array_position,
    col,
    collect_list,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gaintree.functions import nodes as node_keys
from gaintree.functions.information import DEFAULT_Z, score_sort_key, wilson_upper_bound
from gaintree.operators.matching import RuleMatcher
from gaintree.operators.scores import summarize_classes
from gaintree.operators.staging import (
    StagedFrame,
    checkpoint,
    materialize,
    store,
    union_all,
)
from gaintree.operators.tree import leaves

# Each pass over the data evaluates every way to drop up to this many conditions from a rule.
_REMOVALS_PER_PASS = 3


def rule_text() -> Column:
    """Format the ``conditions`` and ``label`` columns as rule text."""
    return node_keys.rule_text(
        node_keys.format_conditions(col("conditions")), col("label")
    )


def shorten_rules(
    nodes: DataFrame, patterns: DataFrame, n_attributes: int, z: float = DEFAULT_Z
) -> DataFrame:
    """Generalise the leaf rules of a tree, evaluating them on all ``patterns``.

    While a rule has several conditions, the one whose removal gives the lowest pessimistic error
    is dropped, unless that error increases. Ties drop the highest position. Duplicate rules are
    then merged. Returns ``(conditions, label, n_rows, n_errors, n_leaves)``.
    """
    max_conditions = expr("max(if(is_open, size(conditions), NULL))")
    rules = checkpoint(
        leaves(nodes).select(
            sort_array(node_keys.conditions(col("node"))).alias("conditions"),
            "label",
            "n_rows",
            expr("n_rows - n_label AS n_errors"),
            expr("depth > 1 AS is_open"),
        ),
        longest=max_conditions,
    )
    finished_dfs = [rules.df.where("NOT is_open")]
    while rules.facts["longest"] is not None:
        variants = _generate_variants(rules.df.where("is_open"), rules.facts["longest"])
        rules = store(
            _select_best_variants(variants, patterns, n_attributes, z),
            longest=max_conditions,
        )
        finished_dfs.append(rules.df.where("NOT is_open"))
    return (
        union_all(finished_dfs)
        .groupBy("conditions", "label", "n_rows", "n_errors")
        .agg(F.count("*").alias("n_leaves"))
    )


def _pattern_matcher(rules: DataFrame, n_attributes: int) -> RuleMatcher:
    return RuleMatcher(
        rules, {attr: get("attr_values", attr) for attr in range(n_attributes)}
    )


def _generate_variants(rules: DataFrame, max_conditions: int) -> DataFrame:
    """Generate rule variants by removing conditions; ``dropped`` lists the removed indices."""
    index_arrays = ", ".join(
        f"array({', '.join(map(str, indices))})"
        for count in range(_REMOVALS_PER_PASS + 1)
        for indices in combinations(range(max_conditions), count)
    )
    is_valid = (
        "size(places) < size(conditions) AND forall(places, p -> p < size(conditions))"
    )
    variants = rules.withColumn("origin", monotonically_increasing_id()).selectExpr(
        "origin",
        "conditions",
        "label",
        f"explode(filter(array({index_arrays}), places -> {is_valid})) AS dropped",
    )
    remaining_conditions = expr(
        "filter(conditions, (c, place) -> NOT array_contains(dropped, place))"
    )
    return variants.withColumn("conditions", remaining_conditions)


def _select_best_variants(
    variants: DataFrame, patterns: DataFrame, n_attributes: int, z: float
) -> DataFrame:
    """Evaluate all variants in one pass, then select one per rule by greedy condition removal."""
    matcher = _pattern_matcher(
        variants.select("conditions", "label").distinct(), n_attributes
    )
    coverage = matcher.coverage(patterns).selectExpr(
        "conditions",
        "label",
        "n_matched AS n_rows",
        "n_matched - n_correct AS n_errors",
    )
    error_bound = score_sort_key(wilson_upper_bound(col("n_rows"), col("n_errors"), z))
    # Among variants that differ in one dropped index, the larger sum drops the higher position.
    tie_break = expr("-aggregate(dropped, 0, (total, place) -> total + place)")
    candidate = struct(
        error_bound.alias("bound"),
        tie_break.alias("tie"),
        "dropped",
        "conditions",
        "n_rows",
        "n_errors",
    )
    candidates = (
        variants.join(matcher.rules.lookup(coverage), ["conditions", "label"])
        .groupBy("origin", "label")
        .agg(collect_list(candidate).alias("options"))
    )

    def drop_condition(current: Column, _: Column) -> Column:
        def is_successor(other: Column) -> Column:
            newly_dropped = array_except(other["dropped"], current["dropped"])
            return (size(newly_dropped) == 1) & (
                size(other["dropped"]) > size(current["dropped"])
            )

        best = array_min(F.filter("options", is_successor))
        return when(best["bound"] <= current["bound"], best).otherwise(current)

    original = expr("filter(options, option -> size(option.dropped) = 0)[0]")
    selected = aggregate(lit(list(range(_REMOVALS_PER_PASS))), original, drop_condition)
    return candidates.select("label", inline(array(selected))).selectExpr(
        "conditions",
        "label",
        "n_rows",
        "n_errors",
        f"size(dropped) = {_REMOVALS_PER_PASS} AND size(conditions) > 1 AS is_open",
    )


def select_rule_list(
    rules: DataFrame, patterns: DataFrame, n_attributes: int, min_share: float = 0.001
) -> DataFrame:
    """Reduce overlapping rules to a short decision list that ends in a default class.

    ``rules`` is the output of :func:`shorten_rules`; the list is ordered by ascending pessimistic
    error. Starting from the majority class alone, rules are added while each reduces net
    misclassifications by at least ``min_share`` of all rows. The default is the majority class
    of the unmatched rows, or of all rows if none are unmatched.

    Returns ``(rule_no, conditions, label, n_rows, n_correct)``, numbered from 1, counting the rows
    for which each rule is the first match. The last rule has no conditions.
    """
    staged_patterns = materialize(
        patterns.withColumn("pattern_id", monotonically_increasing_id()),
        total=zeroifnull(F.sum("n_rows")),
    )
    min_gain = max(min_share * staged_patterns.facts["total"], 1)
    priority = struct(
        score_sort_key(wilson_upper_bound(col("n_rows"), col("n_errors"))).alias(
            "bound"
        ),
        xxhash64("conditions", "label").alias("tie"),
    )
    is_candidate = (size("conditions") > 0) & (expr("n_rows - n_errors") >= min_gain)
    matcher = _pattern_matcher(
        rules.where(is_candidate).select(
            "conditions", "label", priority.alias("priority")
        ),
        n_attributes,
    )

    match_groups = _group_by_matched_rules(matcher, staged_patterns.df)
    selected_ids: list[int] = []
    while new_ids := _select_rules_to_add(
        match_groups, matcher.rules, selected_ids, min_gain
    ):
        selected_ids += new_ids

    ordered_rules = (
        matcher.rules.df.where(col("rule_id").isin(selected_ids))
        .selectExpr(
            "sort_array(collect_list(struct(priority, conditions, label))) AS rules"
        )
        .selectExpr("posexplode(rules) AS (place, rule)")
        .selectExpr("place + 1 AS rule_no", "rule.conditions", "rule.label")
    )
    return _append_default_rule(
        _pattern_matcher(ordered_rules, n_attributes), staged_patterns.df
    )


def _majority_class(df: DataFrame) -> DataFrame:
    counts = df.groupBy("class_label").agg(expr("sum(n_rows) AS n_rows"))
    return summarize_classes(counts).select("label")


def _group_by_matched_rules(matcher: RuleMatcher, patterns: DataFrame) -> DataFrame:
    """Aggregate rows of one class that match the same rules, listed by priority in ``met``."""
    matched_rules = "sort_array(collect_list(struct(priority, rule_id, label = class_label AS is_right)))"
    return materialize(
        matcher.matches(patterns)
        .groupBy("pattern_id", "class_label", "n_rows")
        .agg(expr(f"{matched_rules} AS met"))
        .groupBy(
            "met",
            (col("class_label") == _majority_class(patterns).scalar()).alias(
                "is_usual"
            ),
        )
        .agg(expr("sum(n_rows) AS n_rows"))
        .withColumn("case_id", monotonically_increasing_id())
    ).df


def _select_rules_to_add(
    match_groups: DataFrame,
    rules: StagedFrame,
    selected_ids: Sequence[int],
    min_gain: float,
) -> list[int]:
    """Return a batch of rule IDs to add to ``selected_ids``, each with an independent gain.

    A misclassified row is credited only to the highest-gain rule that would correct it, so
    near-duplicate rules are not added for the same rows. This also limits the result size to the
    row count divided by ``min_gain``.
    """
    is_selected = transform("met", lambda rule: rule["rule_id"].isin(*selected_ids))
    outcome_changes = (
        match_groups.withColumn(
            "place", array_position(array_append(is_selected, True), True)
        )
        .withColumn(
            "is_right_now",
            expr("coalesce(get(met, int(place) - 1).is_right, is_usual)"),
        )
        .selectExpr(
            "case_id", "n_rows", "is_right_now", "inline(slice(met, 1, int(place) - 1))"
        )
        .where("is_right != is_right_now")
    )
    eligible_rules = (
        outcome_changes.groupBy("rule_id")
        .agg(
            expr("sum(if(is_right, n_rows, -n_rows)) AS gain"),
            expr("sum(if(is_right, 0, n_rows)) AS loss"),
        )
        .where(col("gain") >= min_gain)
    )
    accepted_rules = (
        outcome_changes.where("is_right")
        .join(rules.lookup(eligible_rules), "rule_id")
        .groupBy("case_id", "n_rows")
        .agg(expr("max_by(struct(rule_id, loss), struct(gain, priority)) AS favourite"))
        .groupBy("favourite.rule_id", "favourite.loss")
        .agg(expr("sum(n_rows) AS n_backers"))
        .where(expr("n_backers - loss") >= min_gain)
    )
    return [row.rule_id for row in accepted_rules.collect()]


def _append_default_rule(matcher: RuleMatcher, patterns: DataFrame) -> DataFrame:
    """Count each rule's first matches and append the default rule for unmatched rows."""
    first_matches = (
        matcher.matches(patterns)
        .groupBy("pattern_id")
        .agg(expr("min(rule_no) AS rule_no"))
    )
    counts = checkpoint(
        patterns.join(first_matches, "pattern_id", "left")
        .groupBy("rule_no", "class_label")
        .agg(expr("sum(n_rows) AS n_rows")),
        any_left=expr("bool_or(rule_no IS NULL)"),
    )
    default_rule_no = matcher.rules.n_rows + 1
    default_counts = (
        counts.df.where("rule_no IS NULL") if counts.facts["any_left"] else counts.df
    )
    default_rule = _majority_class(default_counts).selectExpr(
        f"{default_rule_no} AS rule_no", "array() AS conditions", "label"
    )
    return (
        matcher.rules.df.drop("rule_id")
        .unionByName(default_rule)
        .join(
            counts.lookup(counts.df.fillna(default_rule_no, "rule_no")),
            "rule_no",
            "left",
        )
        .groupBy("rule_no", "conditions", "label")
        .agg(
            expr("coalesce(sum(n_rows), 0) AS n_rows"),
            expr("sum(if(class_label = label, n_rows, 0)) AS n_correct"),
        )
    )
