"""Plans for manually maintained rule books and compact rule sets learned from claims."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from gaintree.jobs.publish import publish_rules
from gaintree.operators import rulesets
from gaintree.operators.growth import grow_tree, stage_patterns
from gaintree.operators.mining import mine_rules
from gaintree.operators.rule_trees import rebuild_trees
from gaintree.operators.rulebooks import RuleBooks
from gaintree.operators.staging import StagedFrame, store
from gaintree.plans.catalog import (
    CATEGORICAL,
    FEATURES,
    LABEL,
    NUMERIC,
    READABLE_TREE_LIMITS,
    claim_patterns,
    labelled_claims,
    resolve_output_folder,
)
from gaintree.sources.tables import read_table, write_table
from gaintree.sources.text import store_rule_books

_log = logging.getLogger(__name__)


def _read_rule_books(spark: SparkSession, data_dir: str) -> RuleBooks:
    return RuleBooks(read_table(spark, data_dir, "rule_lines"), FEATURES, NUMERIC)


def _report_malformed(rule_books: RuleBooks, out: str) -> None:
    if n_malformed := store(rule_books.malformed(), out).n_rows:
        _log.warning(
            "Ignoring %d lines that are not well-formed rules; see %s", n_malformed, out
        )


def apply_rule_books(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Classify new claims by each book's first matching rule; write malformed lines to ``out``."""
    out = resolve_output_folder(spark, out)
    rule_books = _read_rule_books(spark, data_dir)
    _report_malformed(rule_books, out)
    return rule_books.classify(read_table(spark, data_dir, "new_claims"), "claim_id")


def audit_rule_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validity, match count and correct predictions of each rule book line."""
    return _read_rule_books(spark, data_dir).audit(
        labelled_claims(spark, data_dir), LABEL
    )


def rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule pairs within a book that predict different outcomes for the same new claims."""
    new_claims = read_table(spark, data_dir, "new_claims")
    conflicts = _read_rule_books(spark, data_dir).conflicts(new_claims, "claim_id")
    return conflicts.withColumnRenamed("n_rows", "n_claims")


def rebuild_trees_from_rules(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the rule books to ``out/books`` and parse the files into node tables with row counts.

    Valid trees are written to ``out/trees``. For books that do not form a tree, the conflicting
    nodes are written to ``out/clashes``. Malformed lines are written to ``out/malformed``.
    """
    out = resolve_output_folder(spark, out)
    lines = store_rule_books(read_table(spark, data_dir, "rule_lines"), f"{out}/books")
    rule_books = RuleBooks(lines, FEATURES, NUMERIC)
    _report_malformed(rule_books, f"{out}/malformed")
    nodes = store(rebuild_trees(rule_books, labelled_claims(spark, data_dir), LABEL)).df
    conflicts = store(nodes.where("kind = 'clash'"), f"{out}/clashes")
    if conflicts.n_rows:
        _log.warning(
            "The books form no tree at %d nodes; see %s/clashes", conflicts.n_rows, out
        )
    write_table(nodes.join(conflicts.lookup(), "rule_book", "anti"), f"{out}/trees")
    return nodes


def mine_class_rules(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Mine all rules with at least 80% confidence and 0.1% support and write them to ``out``."""
    return publish_rules(
        mine_rules(claim_patterns(spark, data_dir)), resolve_output_folder(spark, out)
    )


def _build_shortened_rules(patterns: StagedFrame) -> DataFrame:
    nodes = grow_tree(patterns, limits=READABLE_TREE_LIMITS)
    return rulesets.shorten_rules(nodes, patterns.df, len(CATEGORICAL))


def shorten_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size-limited tree's rules, dropping conditions that do not reduce their error."""
    rules = _build_shortened_rules(stage_patterns(claim_patterns(spark, data_dir)))
    return rules.select(
        rulesets.rule_text().alias("rule"), "n_rows", "n_errors", "n_leaves"
    )


def select_ordered_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a short first-match rule list, ending in a default class, to replace the tree."""
    patterns = stage_patterns(claim_patterns(spark, data_dir))
    return rulesets.select_rule_list(
        _build_shortened_rules(patterns), patterns.df, len(CATEGORICAL)
    ).select(
        "rule_no",
        rulesets.rule_text().alias("rule"),
        "label",
        (size("conditions") == 0).alias("is_default"),
        "n_rows",
        "n_correct",
    )
