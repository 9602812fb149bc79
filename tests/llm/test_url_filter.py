"""Tests for URL filtering with rules and boosted trees. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from gaintree.llm.url_filter import fit_url_model, judge_urls
from gaintree.operators.staging import literal_table
from tests.compare import assert_same_rows
from tests.llm.rows import generate_text, add_conflicting_columns

SCHEMA = "url string, blocked boolean"
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "com/de/": "block",
    "a.com/de/x": "allow",
}

# Each case is an input URL followed by its expected host, path, rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.org/es/1", "", "", None, "allow"),
    (
        "http://WWW.Example.ORG/es/1?a=/b#c",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("x://example.org?/es/", "example.org", "", None, "allow"),
    ("://com/de/\nhttp://org/", "com", "/de/\nhttp://org/", "com/de/", "block"),
    ("http://É.a.com/de/xy", "É.a.com", "/de/xy", "a.com/de/x", "allow"),
    ("http://b.com:80/de/", "b.com:80", "/de/", None, "allow"),
    (
        "http://b.com/de/" + "9z" * 100_000,
        "b.com",
        "/de/" + "9z" * 100_000,
        "com/de/",
        "block",
    ),
]


def labelled(seed):
    """Generate a URL, labelled blocked if it is under bbb.test or has both a deep path and multiple query parameters."""
    rng, (site, page) = random.Random(seed), generate_text(seed, 2).split()
    domain, depth, n_parameters = map(
        rng.choice, (["aaa", "bbb", "ccc"], range(6), range(4))
    )
    url = (
        f"https://{site}.{domain}.test"
        + f"/{page}" * depth
        + "?"
        + "k=1&" * n_parameters
    )
    return url, domain == "bbb" or (depth > 2 and n_parameters > 1)


def test_longest_matching_rule_takes_precedence(spark):
    model = fit_url_model(
        literal_table(spark, [(None, True), ("http://a", None)], SCHEMA)
    )
    urls_df = add_conflicting_columns(
        literal_table(spark, [case[:1] for case in CASES * 2], "url string")
    )
    result_df = judge_urls(urls_df, model, RULES)
    assert (
        result_df.select("url", "host", "path", "rule", "verdict").collect()
        == CASES * 2
    )
    assert set(result_df.columns) == {*urls_df.columns, "block_score", "verdict"}
    rules_df = literal_table(spark, RULES.items(), "rule string, verdict string")
    assert_same_rows(
        judge_urls(urls_df, model, rules_df).to(result_df.schema), result_df
    )
    assert judge_urls(urls_df.limit(0), model).collect() == []


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_model_classifies_unseen_urls_without_python_udfs(
    spark, settings, capsys, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    model = fit_url_model(
        literal_table(spark, map(labelled, range(3000)), SCHEMA), max_urls=1500
    )
    result_df = judge_urls(
        literal_table(spark, map(labelled, range(3000, 3500)), SCHEMA), model
    )
    rows = result_df.collect()
    assert (
        len(rows) == 500
        and sum((x.verdict == "block") == x.blocked for x in rows) >= 495
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
