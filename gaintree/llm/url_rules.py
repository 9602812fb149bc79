"""URL allow and block rules, supplied as a small mapping or a DataFrame of any size.

A rule is a host followed by a path prefix, such as ``example.org/es/``. It matches URLs on that host
or any subdomain whose path starts with the prefix. The longest match takes precedence; ties prefer
block rules, then the first rule in code point order.

A mapping compiles to one expression and needs no shuffle. A DataFrame is never evaluated rule by
rule: a few candidate rules are generated per distinct address and looked up with equi-joins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from gaintree.llm.tables import Lookup, stage

ALLOW, BLOCK = "allow", "block"

Rules = Mapping[str, str] | DataFrame
"""A mapping from rule to verdict, or a DataFrame with columns ``(rule, verdict)``."""

_INVALID_VERDICT_MESSAGE = f"a rule must {ALLOW} or {BLOCK}"


def apply_rules(urls: DataFrame, rules: Rules, salt: Column) -> DataFrame:
    """Add the best matching ``rule`` for each row's ``host`` and ``path``, and its ``verdict``.

    Both are null if no rule matches. All rows are preserved. In a rules DataFrame, null rules and
    extra columns are ignored, and conflicting verdicts resolve to ``block``. Verdicts other than
    ``allow`` or ``block`` raise ``ValueError``. Skewed addresses are salted with the hash of ``salt``.
    """
    if isinstance(rules, DataFrame):
        return _apply_rule_table(urls.drop("rule", "verdict"), rules, salt)
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(_INVALID_VERDICT_MESSAGE)
    is_blocked = col("rule").isin(
        [rule for rule, verdict in rules.items() if verdict == BLOCK]
    )
    verdict = when(is_blocked, BLOCK).when(col("rule").isNotNull(), ALLOW)
    return urls.withColumn("rule", _first_matching_rule(rules)).withColumn(
        "verdict", verdict
    )


def _first_matching_rule(rules: Mapping[str, str]) -> Column:
    dotted_host = concat(lit("."), "host")
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        host, slash, path = rule.partition("/")
        is_match = dotted_host.endswith(f".{host}") & col("path").startswith(
            slash + path
        )
        match_exprs.append(when(is_match, rule))
    return coalesce(*match_exprs, lit(None).cast("string"))


def _apply_rule_table(urls: DataFrame, rules: DataFrame, salt: Column) -> DataFrame:
    staged_rules = stage(
        rules.where("rule IS NOT NULL").selectExpr(
            "rule", "verdict", "substring_index(rule, '/', 1) AS host"
        ),
        n_valid=count_if(col("verdict").isin(ALLOW, BLOCK)),
        most_labels=expr("coalesce(max(size(split(host, '[.]'))), 1)"),
    )
    if staged_rules.facts["n_valid"] < staged_rules.n_rows:
        raise ValueError(_INVALID_VERDICT_MESSAGE)
    path_lengths = staged_rules.df.groupBy("host").agg(
        expr("collect_set(length(rule) - length(host))")
    )
    verdicts = staged_rules.df.groupBy("rule").agg(
        max_by("verdict", col("verdict") == BLOCK)
    )

    address = struct("host", "path")
    addresses = stage(urls.groupBy(address.alias("address")).count()).df
    n_labels = (
        f"least(size(split(address.host, '[.]')), {staged_rules.facts['most_labels']})"
    )
    hosts = f"transform(sequence(1, {n_labels}), n -> substring_index(address.host, '.', -n))"
    candidates = (
        "array_distinct(transform(answer, n -> asked || left(address.path, n)))"
    )
    matches = _look_up_addresses(
        _look_up_addresses(addresses, hosts, path_lengths), candidates, verdicts
    )

    sort_key = expr(f"struct(-length(asked), answer != '{BLOCK}', asked)")
    best_matches = matches.groupBy(
        col("address").alias("key"), col("count").alias("n_uses")
    ).agg(
        min_by("asked", sort_key).alias("rule"),
        min_by("answer", sort_key).alias("verdict"),
    )
    return Lookup(best_matches).attach(
        urls, address, salt, "left", rule="rule", verdict="verdict"
    )


def _look_up_addresses(
    addresses: DataFrame, keys_sql: str, table: DataFrame
) -> DataFrame:
    """Return one row per address and matching key (``asked``), with its value (``answer``).

    ``keys_sql`` is a SQL array expression, and ``table`` has a unique key and a value. Key
    frequencies are counted first so that skewed join keys, such as ``com``, can be salted.
    """
    exploded = addresses.selectExpr("address", "count", f"explode({keys_sql}) AS asked")
    key_counts = exploded.groupBy("asked").count().toDF("key", "n_uses")
    lookup = Lookup(key_counts.join(table.toDF("key", "answer"), "key"))
    return lookup.attach(exploded, col("asked"), col("address"), answer="answer")
