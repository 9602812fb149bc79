"""Parse, apply and audit rule books in the exported text format."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    explode,
    expr,
    forall,
    inline,
    instr,
    lit,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from gaintree.functions.fields import drop_last_field
from gaintree.functions.values import category, column, finite, parse_number
from gaintree.operators.matching import RuleMatcher
from gaintree.operators.reshape import labelled

_RULE = ["rule_book", "line_no", "conditions", "label"]


def parse_rules(
    lines: DataFrame, n_attributes: int, numeric: Collection[int] = ()
) -> DataFrame:
    """Parse ``rule_text`` into ``conditions`` and ``label``; both are null unless ``well_formed``.

    A rule consists of ``:``-separated conditions, then ``:`` and a non-empty class label without
    ``=``. A condition is ``position=value``, or ``position=<t`` or ``position=>t`` on a ``numeric``
    position. ``:class`` has no conditions. Values that contain ``:`` cannot be expressed.
    """
    parts = split("rule_text", ":")
    label = element_at(parts, -1)
    tokens = drop_last_field(parts)
    tokens = when(tokens == array(lit("")), F.slice(tokens, 1, 0)).otherwise(tokens)

    def is_valid(token: Column) -> Column:
        bound = parse_number(substr(_value(token), lit(2)))
        is_bound = _value(token).rlike("^[<>]") & bound.isNotNull()
        is_known_attr = _parse_position(token).isin(
            [str(attr) for attr in range(n_attributes)]
        )
        is_numeric = _parse_position(token).isin([str(attr) for attr in numeric])
        return token.contains("=") & when(is_numeric, is_bound).otherwise(is_known_attr)

    def parse_condition(token: Column) -> Column:
        attr = _parse_position(token).try_cast("int")
        return struct(attr.alias("attr"), _value(token).alias("attr_value"))

    has_class = (size(parts) > 1) & (label != "") & ~label.contains("=")
    well_formed = col("well_formed")
    return lines.withColumn(
        "well_formed", has_class & forall(tokens, is_valid)
    ).withColumns(
        {
            "conditions": when(well_formed, transform(tokens, parse_condition)),
            "label": when(well_formed, label),
        }
    )


def _parse_position(token: Column) -> Column:
    return substring_index(token, "=", 1)


def _value(token: Column) -> Column:
    return substr(token, instr(token, "=") + 1)


@dataclass(frozen=True)
class RuleBooks:
    """Independent rule books over the same ``features``, some of which may be ``numeric``.

    ``lines`` has the schema ``(rule_book, line_no, rule_text)``. Malformed lines never match.
    """

    lines: DataFrame
    features: Sequence[str]
    numeric: Collection[str] = ()

    def parsed(self) -> DataFrame:
        """Return the lines with the columns added by :func:`parse_rules`."""
        return parse_rules(self.lines, len(self.features), self.numeric_positions())

    def malformed(self) -> DataFrame:
        """Return the lines that are not well-formed rules."""
        return self.parsed().where("NOT well_formed").select(self.lines.columns)

    def classify(self, df: DataFrame, id_col: str) -> DataFrame:
        """Classify each row by the first matching line of each book; ``id_col`` must be unique.

        Returns ``(rule_book, id_col, n_matches, line_no, predicted)``; the last two are null where
        no line of the book matches.
        """
        # Add an unnumbered catch-all rule to each book so every row gets a result for every book.
        catch_all_rules = (
            self.lines.select("rule_book").distinct().withColumn("conditions", array())
        )
        rules = (
            self.parsed()
            .select(_RULE)
            .unionByName(catch_all_rules, allowMissingColumns=True)
        )
        matcher = self.matcher(rules)
        labels = matcher.rules.df.selectExpr(
            "rule_book", "line_no", "label AS predicted"
        )
        return (
            matcher.matches(df.select(id_col, *self.inputs()))
            .groupBy("rule_book", id_col)
            .agg(expr("count(line_no) AS n_matches"), expr("min(line_no) AS line_no"))
            .join(matcher.rules.lookup(labels), ["rule_book", "line_no"], "left")
            .select("rule_book", id_col, "n_matches", "line_no", "predicted")
        )

    def audit(self, df: DataFrame, label: str) -> DataFrame:
        """Evaluate each rule independently on labelled rows.

        Returns ``(rule_book, line_no, well_formed, n_matched, n_correct, confidence)``; the metrics
        are null for malformed lines.
        """
        labelled_df = labelled(df, label, *self.inputs(), expr("1L AS n_rows"))
        coverage = self.matcher(self.parsed().select(*_RULE, "well_formed")).coverage(
            labelled_df
        )
        return coverage.selectExpr(
            "rule_book",
            "line_no",
            "well_formed",
            "if(well_formed, n_matched, NULL) AS n_matched",
            "if(well_formed, n_correct, NULL) AS n_correct",
            "try_divide(n_correct, n_matched) AS confidence",
        )

    def conflicts(self, df: DataFrame, id_col: str) -> DataFrame:
        """Find pairs of lines within a book that predict different classes for the same rows.

        Returns ``(rule_book, line_a, line_b, n_rows)``. Rows that match the same set of lines are
        aggregated first, and only conflicting pairs are generated.
        """
        conflict_groups = (
            self.matcher(self.parsed().select(_RULE))
            .matches(df.select(id_col, *self.inputs()))
            .groupBy("rule_book", id_col)
            .agg(expr("sort_array(collect_list(struct(line_no, label))) AS lines"))
            .where("size(array_distinct(lines.label)) > 1")
            .groupBy("rule_book", "lines")
            .agg(expr("count(*) AS n_rows"))
        )
        conflicting_lines = (
            "filter(lines, other -> other.line_no > line_no AND other.label != label)"
        )
        return (
            conflict_groups.select("*", inline("lines"))
            .withColumn("line_b", explode(expr(f"{conflicting_lines}.line_no")))
            .groupBy("rule_book", col("line_no").alias("line_a"), "line_b")
            .agg(expr("sum(n_rows) AS n_rows"))
        )

    def numeric_positions(self) -> list[int]:
        """Return the positions of the ``numeric`` features."""
        return [self.features.index(name) for name in self.numeric]

    def inputs(self) -> list[Column]:
        """Return the feature columns aliased to the internal names that :meth:`matcher` expects."""
        return [
            column(name).alias(f"_in_{attr}") for attr, name in enumerate(self.features)
        ]

    def categories(self) -> dict[int, Column]:
        """Map each categorical position to its value expression over :meth:`inputs`."""
        attrs = range(len(self.features))
        numeric_attrs = self.numeric_positions()
        return {
            attr: category(col(f"_in_{attr}"))
            for attr in attrs
            if attr not in numeric_attrs
        }

    def numbers(self) -> dict[int, Column]:
        """Map each numeric position to its value in :meth:`inputs`, or null if not finite."""
        return {
            attr: finite(col(f"_in_{attr}"))
            for attr in sorted(self.numeric_positions())
        }

    def matcher(self, rules: DataFrame) -> RuleMatcher:
        """Build a matcher for any ``rules`` over these features."""
        return RuleMatcher(rules, self.categories(), self.numbers())
