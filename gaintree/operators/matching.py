"""Match rows against potentially overlapping rules.

Matching uses an equi-join to avoid evaluating every rule on every row. A rule's *shape* is a
bitmask of the categorical attributes it tests, and its *join key* combines the hashes of the values
it requires. Each row is exploded into one join key per distinct shape. The join condition then
checks the actual values and the numeric bounds.

Rules without a categorical condition are candidates for every row. If the rule table is too large
to broadcast, their join key is salted to avoid skew: those rules are replicated to one key per
task, and the rows are distributed across the keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from gaintree.cluster import get_parallelism
from gaintree.operators.staging import checkpoint, compute_once

# Join keys use only the most frequently tested attributes, which caps the shape count at 2^8.
_MAX_KEY_ATTRIBUTES = 8


class RuleMatcher:
    """Index rules for matching against rows with an equi-join.

    Args:
        rules: DataFrame with a ``conditions`` column of type ``array<struct<attr, attr_value>>``.
            For numeric attributes the value is ``<t`` (at most ``t``) or ``>t`` (above ``t``).
        categories: mapping from categorical attribute position to the row's value expression.
        numbers: the same mapping for numeric attributes. Nulls never satisfy a condition.
    """

    def __init__(
        self,
        rules: DataFrame,
        categories: Mapping[int, Column],
        numbers: Mapping[int, Column] | None = None,
    ) -> None:
        self._categories = categories
        self._numbers = numbers or {}
        self.rules = checkpoint(
            rules.withColumn("rule_id", monotonically_increasing_id())
        )
        self._keyed = self._key_attributes()
        self._index = checkpoint(self._compile(), shapes=collect_set("_rule_shape"))

    def matches(self, rows: DataFrame) -> DataFrame:
        """Return one record per matching row-rule pair, with all columns except ``conditions``."""
        values = {**self._categories, **self._numbers}
        value_cols = [value.alias(f"value_{attr}") for attr, value in values.items()]
        hashes = [
            _hash_condition(attr, values[attr]).alias(f"hash_{attr}")
            for attr in self._keyed
        ]
        join_key_sql = " ^ ".join(
            f"if(_shape & {1 << bit} = 0, 0L, _row.hash_{attr})"
            for bit, attr in enumerate(self._keyed)
        )
        shapes = lit(sorted(self._index.facts["shapes"])).cast("array<int>")
        probe_df = (
            compute_once(rows, "_row", struct(*value_cols, *hashes))
            .withColumn("_shape", explode(shapes))
            .withColumn("_key", expr(join_key_sql or "0L"))
        )
        # Compare shapes with XOR instead of equality so the join keeps a fast, single-integer key.
        join_conditions = [
            "_key = _rule_key",
            "_shape ^ _rule_shape = 0",
            *(
                f"(_is_{a} IS NULL OR _row.value_{a} = _is_{a})"
                for a in self._categories
            ),
            *(
                f"(_above_{a} IS NULL OR _row.value_{a} > _above_{a})"
                for a in self._numbers
            ),
            *(
                f"(_up_to_{a} IS NULL OR _row.value_{a} <= _up_to_{a})"
                for a in self._numbers
            ),
        ]
        index_df = self._index.strict_lookup()
        if not self._index.is_small:
            n_salts = get_parallelism(rows.sparkSession)
            salted_key = f"if(_shape = 0, pmod(xxhash64(_row), {n_salts}), _key)"
            salts = f"explode(if(_rule_shape = 0, sequence(0L, {n_salts - 1}), array(_rule_key)))"
            probe_df = probe_df.withColumn("_key", expr(salted_key))
            index_df = index_df.withColumn("_rule_key", expr(salts))
        matched_df = probe_df.join(index_df, expr(" AND ".join(join_conditions)))
        return matched_df.select(
            *rows.columns, *self.rules.df.drop("conditions").columns
        )

    def coverage(self, rows: DataFrame) -> DataFrame:
        """Return every rule with its ``n_matched`` and ``n_correct`` row counts.

        A match is correct if the row's class equals the rule's ``label``. ``rows`` must have
        ``class_label`` and the weight column ``n_rows``.
        """
        counts = (
            self.matches(rows)
            .groupBy("rule_id")
            .agg(
                expr("sum(n_rows) AS n_matched"),
                expr("sum(if(class_label = label, n_rows, 0)) AS n_correct"),
            )
        )
        coverage_df = self.rules.df.join(self.rules.lookup(counts), "rule_id", "left")
        return coverage_df.fillna(0, ["n_matched", "n_correct"]).drop("rule_id")

    def _key_attributes(self) -> list[int]:
        if len(self._categories) <= _MAX_KEY_ATTRIBUTES:
            return list(self._categories)
        rule_attrs = self.rules.df.select(explode("conditions.attr").alias("attr"))
        counts = (
            rule_attrs.where(col("attr").isin(*self._categories))
            .groupBy("attr")
            .count()
        )
        top_attrs = counts.orderBy(desc("count"), "attr").take(_MAX_KEY_ATTRIBUTES)
        return [row.attr for row in top_attrs]

    def _compile(self) -> DataFrame:
        """Flatten conditions into columns, dropping rules with conflicting categorical values."""

        def values_sql(attr: int, prefix: str = "") -> str:
            predicate = f"c -> c.attr = {attr} AND startswith(c.attr_value, '{prefix}')"
            return f"array_distinct(filter(conditions, {predicate}).attr_value)"

        def bounds_sql(attr: int, operator: str) -> str:
            return f"transform({values_sql(attr, operator)}, bound -> double(substr(bound, 2)))"

        condition_exprs = [
            *(f"get({values_sql(attr)}, 0) AS _is_{attr}" for attr in self._categories),
            *(
                f"array_max({bounds_sql(attr, '>')}) AS _above_{attr}"
                for attr in self._numbers
            ),
            *(
                f"array_min({bounds_sql(attr, '<')}) AS _up_to_{attr}"
                for attr in self._numbers
            ),
        ]
        filters = [
            "conditions IS NOT NULL",
            *(f"size({values_sql(a)}) < 2" for a in self._categories),
        ]
        compiled = self.rules.df.where(" AND ".join(filters)).selectExpr(
            "*", *condition_exprs
        )

        key, shape = expr("0L"), lit(0)
        for bit, attr in enumerate(self._keyed):
            value = col(f"_is_{attr}")
            key = key.bitwiseXOR(
                when(value.isNull(), 0).otherwise(_hash_condition(attr, value))
            )
            shape += when(value.isNull(), 0).otherwise(1 << bit)
        return compiled.drop("conditions").withColumns(
            {"_rule_key": key, "_rule_shape": shape}
        )


def _hash_condition(attr: int, value: Column) -> Column:
    return xxhash64(lit(attr), value)
