"""Allow or block URLs using rules, falling back to gradient-boosted trees when no rule matches.

Parsing, feature extraction, suffix statistics, rule matching and tree inference all use built-in
expressions and joins, so no Python runs on the executors.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    get,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    spark_partition_id,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from gaintree.functions.values import column
from gaintree.llm.boosting import Split, fit_trees, log_odds_sql
from gaintree.llm.columns import clean_text_column, unused_prefix
from gaintree.llm.tables import Lookup, stage
from gaintree.llm.training import balanced_sample
from gaintree.llm.url_rules import ALLOW, BLOCK, Rules, apply_rules

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
_SUFFIX_LABELS = (1, 2, 3)
_PRIOR_URLS = 1.0


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier: label counts per host suffix, overall block rate and boosted trees."""

    suffix_counts: list[Lookup]
    base_rate: float
    trees: list[Split | float]


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    host = regexp_extract(url, _URL_PARTS_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return regexp_extract(url, _URL_PARTS_PATTERN, 2)


def fit_url_model(
    labelled: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    max_urls: int = 20_000,
    n_trees: int = 30,
    depth: int = 3,
) -> UrlModel:
    """Fit a classifier on URLs with a boolean label, where true means blocked.

    Suffix statistics use all labelled URLs; the trees are fitted on at most ``max_urls``. Training
    features use out-of-fold statistics from a two-fold split to prevent target leakage. Rows with a
    null URL or label are dropped and the rest are deduplicated. A model fitted without labels
    allows every URL.
    """
    rows = labelled.select(
        column(url_col).cast("string").alias("id"),
        column(label_col).cast("boolean").cast("int").alias("label"),
    )
    urls = stage(rows.dropna().distinct(), base_rate=avg("label"))
    url = col("id")
    base_rate = urls.facts["base_rate"] or 0.0
    fold = pmod(F.hash(url), lit(2))
    suffix_counts = [
        Lookup(
            urls.df.groupBy(_host_suffix(url, n_labels).alias("key")).agg(
                count("*").alias("n_uses"),
                array(*(_label_counts(fold == fold_id) for fold_id in (0, 1))).alias(
                    "halves"
                ),
                _label_counts(lit(True)).alias("whole"),
            )
        )
        for n_labels in _SUFFIX_LABELS
    ]
    sample = balanced_sample(urls.df, max_urls, "id")
    rates = []
    for n_labels, counts in zip(_SUFFIX_LABELS, suffix_counts, strict=True):
        sample = counts.attach(
            sample, _host_suffix(url, n_labels), url, **{f"s{n_labels}": "halves"}
        )
        rates.append(_smoothed_block_rate(get(f"s{n_labels}", 1 - fold), base_rate))
    features = [*_lexical_features(url), *rates]
    matrix = np.array(
        sorted(sample.select("label", "weight", *features).collect()), float
    )
    matrix = matrix.reshape(-1, 2 + len(features))
    trees = fit_trees(matrix[:, 2:], matrix[:, 0], matrix[:, 1], n_trees, depth)
    return UrlModel(suffix_counts, base_rate, trees)


def judge_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Rules | None = None,
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the model's ``block_score`` and the ``verdict``.

    ``rules`` assigns ``allow`` or ``block`` to hosts with path prefixes, such as ``example.org/es/``,
    as a mapping or a DataFrame of any size; see :mod:`gaintree.llm.url_rules`. The longest matching
    rule takes precedence. If none matches, a URL is blocked when its score exceeds ``threshold``.

    A null URL is treated as an empty string; without ``://``, host and path are empty. All rows are
    preserved, and duplicate rows get identical results.
    """
    url, prefix = clean_text_column(url_col), unused_prefix(pages)
    # Include the input partition ID in the salt to avoid skew from duplicate URLs, such as nulls.
    url_cols = {
        f"{prefix}url": url,
        f"{prefix}spread": xxhash64(url, spark_partition_id()),
    }
    parsed = pages.withColumns(
        url_cols | {"host": extract_host(url), "path": extract_path(url)}
    )
    url, salt = map(col, url_cols)
    result, rates = apply_rules(parsed, {} if rules is None else rules, salt), []
    for n_labels, counts in zip(_SUFFIX_LABELS, model.suffix_counts, strict=True):
        name = f"{prefix}suffix{n_labels}"
        result = counts.attach(
            result, _host_suffix(url, n_labels), salt, "left", **{name: "whole"}
        )
        rates.append(_smoothed_block_rate(col(name), model.base_rate))
    features = {
        f"{prefix}{i}": x for i, x in enumerate([*_lexical_features(url), *rates])
    }
    score = 1 / (1 + exp(-expr(log_odds_sql(model.trees, list(features)))))
    result = result.withColumns(features).withColumn("block_score", score)
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    temp_cols = (name for name in result.columns if name.startswith(prefix))
    return result.withColumn("verdict", coalesce("verdict", model_verdict)).drop(
        *temp_cols
    )


def _host_suffix(url: Column, n_labels: int) -> Column:
    return substring_index(extract_host(url), ".", -n_labels)


def _label_counts(condition: Column) -> Column:
    n_blocked = count_if(condition & (col("label") == 1))
    return struct(count_if(condition).alias("n_urls"), n_blocked.alias("n_blocked"))


def _smoothed_block_rate(counts: Column, base_rate: float) -> Column:
    """Compute a suffix's block rate, smoothed towards the base rate for low counts."""
    rate = (counts["n_blocked"] + _PRIOR_URLS * base_rate) / (
        counts["n_urls"] + _PRIOR_URLS
    )
    return coalesce(rate, lit(base_rate))


def _lexical_features(url: Column) -> list[Column]:
    host = extract_host(url)
    path = extract_path(url)
    query = regexp_extract(url, _URL_PARTS_PATTERN, 3)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return [
        *(length(part) for part in (url, host, path, query)),
        count_matches(path, "/[^/]"),
        count_matches(host, r"\."),
        count_matches(host, "-"),
        *(
            count_matches(part, "[0-9]") / greatest(length(part), lit(1))
            for part in (url, host)
        ),
        *(_entropy(part) for part in (url, host)),
        count_matches(query, "[?&;][^&;]"),
        count_matches(url, "[%@~!$*]"),
        length(regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1)),
    ]


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a string, in bits."""

    def add_term(acc: Column, char: Column) -> Column:
        probability = 1 - length(replace(text, char)) / length(text)
        return acc - probability * log2(probability)

    chars = array_distinct(split(text, ""))
    return when(text == "", 0.0).otherwise(aggregate(chars, lit(0.0), add_term))
