"""Tests for URL rule tables against a brute-force reference. All hosts and paths are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from gaintree.llm.url_rules import apply_rules
from gaintree.operators.staging import literal_table
from tests.compare import assert_same_rows

URLS = "id int, host string, path string"
RULES = "rule string, verdict string"


def address(rng, max_labels):
    host = ".".join(
        rng.choices(["com", "a", "ba", "é", ""], k=rng.randint(1, max_labels))
    )
    return host, "".join(rng.choices(["/", "/x", "/xy", "/😀"], k=rng.randrange(3)))


def find_best_matching_rule(host, path, rules):
    def matches(rule):
        rule_host, slash, rule_path = rule.partition("/")
        return f".{host}".endswith(f".{rule_host}") and path.startswith(
            slash + rule_path
        )

    matching_rules = (pair for pair in rules if matches(pair[0]))
    return min(
        matching_rules,
        key=lambda x: (-len(x[0]), x[1] != "block", x[0]),
        default=(None, None),
    )


def test_rule_table_matches_brute_force_with_broadcast_disabled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    rules = [
        ("".join(address(rng, 2)), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    rules += [("a.com/xy", "allow"), ("a.com/xy", "block")]
    addresses = [address(rng, 4) for _ in range(600)] + [("a.com", "/xy")] * 300
    rows = [
        (url_id, *pair)
        for url_id, pair in enumerate([*addresses, ("a." * 9999 + "com", "")])
    ]
    rules_df = literal_table(spark, [*rules, (None, None)], RULES)
    result_df = apply_rules(literal_table(spark, rows, URLS), rules_df, col("id"))
    assert_same_rows(
        result_df, [(*row, *find_best_matching_rule(*row[1:], rules)) for row in rows]
    )


@pytest.mark.parametrize("rows", [[], [(1, "a.com", "/")]])
def test_empty_rule_table_matches_no_urls(spark, rows):
    urls_df = literal_table(spark, rows, URLS)
    rules_df = literal_table(spark, [], RULES)
    assert_same_rows(
        apply_rules(urls_df, rules_df, col("id")), [(*row, None, None) for row in rows]
    )


def test_rejects_invalid_verdict(spark):
    for rules in ({"com/": "deny"}, literal_table(spark, [("com/", None)], RULES)):
        with pytest.raises(ValueError, match="allow or block"):
            apply_rules(literal_table(spark, [], URLS), rules, col("id"))
