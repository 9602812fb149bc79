"""Find the rule with the fewest unmet conditions for each row and class.

A rule is a *candidate* for the rows that satisfy a subset of its conditions. Its *cost* (the
``price`` column) is the number of remaining conditions, with ties broken by rule rank. Each row
looks up the lowest-cost candidates once per distinct attribute set. This fans out both rules and
rows, so the join uses only integers: conditions are losslessly packed into bit fields, and subsets
are selected with a bitmask. Rule text is joined back only for the best candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    expr,
    get,
    inline,
    inline_outer,
    size,
    struct,
    transform,
)

from gaintree.cluster import get_parallelism
from gaintree.functions import nodes as node_keys
from gaintree.operators.staging import StagedFrame, checkpoint, materialize, store
from gaintree.operators.windows import index_rows

_CONDITION_KEY = ["attr", "attr_value"]
_WORD_BITS = 63


class NearestRules:
    """Index rules for nearest-rule search.

    Args:
        rules: ``(rule, label, n_rows, conditions)``. ``conditions`` is an
            ``array<struct<attr, attr_value>>`` with at most one entry per attribute.
        n_attributes: number of categorical attributes per row.
    """

    def __init__(self, rules: DataFrame, n_attributes: int) -> None:
        # Values may contain ":", so different conditions can have the same text. They share a rank.
        grouped = rules.groupBy(expr("-n_rows AS rarity"), "rule", "label").agg(
            expr("collect_list(sort_array(conditions)) AS readings")
        )
        ranked = index_rows(grouped, ["rarity", "rule", "label"])
        self._rules = store(
            ranked.selectExpr("row_index AS _rank", "rule", "label", "readings")
        )

        variants = self._rules.df.selectExpr(
            "_rank", "label", "explode(readings) AS conditions"
        )
        self._packing = _BitPacking(variants.select(inline("conditions")), n_attributes)
        # The full cost of a class's shortest rule is an upper bound for any row. The bound is
        # unique per class, so it also serves as the class key.
        cost_bound = F.min(self._price(size("conditions"))).alias("ceiling")
        self._classes = checkpoint(variants.groupBy("label").agg(cost_bound))
        self._offers = self._cheapest_offers(variants)
        self._shapes = checkpoint(
            self._offers.df.select(self._packing.masks).distinct()
        )

    def search(self, df: DataFrame, values: Column) -> DataFrame:
        """Return each row of ``df`` once per class, with the nearest rule for that class.

        Rows must be distinct, and ``values`` is the array of their categorical values. Adds the
        class as ``_label`` and the rule as ``_offer``, a ``struct<n_changes, rule, changes>``.
        """

        def to_condition(value: Column, attr: Column) -> Column:
            return struct(attr.alias("attr"), value.alias("attr_value"))

        def describe_changes(conditions: Column) -> Column:
            unmet = F.filter(
                conditions, lambda c: get(values, c["attr"]) != c["attr_value"]
            )
            changes = node_keys.format_conditions(unmet).alias("changes")
            return struct(
                size(unmet).alias("n_changes"), col("rule").alias("rule"), changes
            )

        packed_df = materialize(
            self._packing.pack(df, transform(values, to_condition))
        ).df
        nearest_rule = array_min(transform("readings", describe_changes)).alias(
            "_offer"
        )
        return (
            packed_df.join(self._winners(packed_df).hint("merge"), self._packing.words)
            .join(self._rules.strict_lookup(), "_rank")
            .select(*df.columns, col("label").alias("_label"), nearest_rule)
        )

    def _price(self, n_changes: Column) -> Column:
        return n_changes.cast("long") * self._rules.n_rows + col("_rank")

    def _cheapest_offers(self, variants: DataFrame) -> StagedFrame:
        """Return the minimum ``price`` per condition subset and class, if below ``ceiling``."""
        packing = self._packing
        variants_with_attrs = variants.withColumn("attrs", col("conditions.attr"))
        subsets = checkpoint(
            variants_with_attrs.select("attrs")
            .distinct()
            .select("attrs", inline(node_keys.subsets(col("attrs"))))
            .select(
                "attrs", *packing.masks_of("kept"), size("dropped").alias("n_changes")
            )
        )
        return store(
            packing.pack(variants_with_attrs, col("conditions"))
            .join(self._classes.strict_lookup(), "label")
            .join(subsets.strict_lookup(), "attrs")
            .withColumns({**packing.keys, "price": self._price(col("n_changes"))})
            .where("price < ceiling")
            .groupBy(*packing.keys, *packing.masks, "ceiling")
            .agg(expr("min(price) AS price"))
        )

    def _winners(self, packed_df: DataFrame) -> DataFrame:
        """Return the ``_rank`` of the lowest-cost rule for each distinct packed row and class."""
        word_cols = self._packing.words
        join_keys = self._packing.keys
        n_partitions = get_parallelism(packed_df.sparkSession)
        rows = (
            packed_df.select(word_cols).repartition(n_partitions, *word_cols).distinct()
        )
        candidates = self._offers.df.drop(*self._packing.masks)
        matched_df = (
            rows.crossJoin(self._shapes.lookup())
            .withColumns(join_keys)
            .where(" OR ".join(f"{key} != 0" for key in join_keys))
            .join(self._offers.strict_lookup(candidates), list(join_keys))
            .select(*word_cols, "ceiling", "price")
        )
        fallback_costs = self._classes.df.selectExpr("ceiling", "ceiling AS price")
        return (
            matched_df.unionByName(rows.crossJoin(self._classes.lookup(fallback_costs)))
            .groupBy(*word_cols, "ceiling")
            .agg((F.min("price") % self._rules.n_rows).alias("_rank"))
            .drop("ceiling")
        )


class _BitPacking:
    """Pack conditions into one bit field per attribute, using as many ``words`` as needed.

    Each field stores the 1-based dictionary code of one of ``conditions``, or 0 if none applies.
    ``keys`` are the bitwise AND of ``words`` and ``masks``.
    """

    def __init__(self, conditions: DataFrame, n_attributes: int) -> None:
        indexed_df = index_rows(conditions.distinct(), _CONDITION_KEY)
        self._codes = store(
            indexed_df.selectExpr(*_CONDITION_KEY, "row_index + 1 AS _code")
        )
        self._bits = max(self._codes.n_rows.bit_length(), 1)
        self._per_word = _WORD_BITS // self._bits

        self._places = range(max(n_attributes - 1, 0) // self._per_word + 1)
        self.words = [f"_word_{i}" for i in self._places]
        self.masks = [f"_mask_{i}" for i in self._places]
        self.keys = {f"_key_{i}": expr(f"_word_{i} & _mask_{i}") for i in self._places}

    def pack(self, df: DataFrame, conditions: Column) -> DataFrame:
        """Encode ``conditions`` into the ``words`` columns for each distinct row of ``df``."""
        word_exprs = (
            expr(f"ifnull(bit_or({self._field('_code', i)}), 0L) AS {self.words[i]}")
            for i in self._places
        )
        return (
            df.select("*", inline_outer(conditions))
            .join(self._codes.strict_lookup(), _CONDITION_KEY, "left")
            .groupBy(df.columns)
            .agg(*word_exprs)
        )

    def masks_of(self, attrs_col: str) -> list[Column]:
        """Build the ``masks`` that select the attribute positions in the array ``attrs_col``."""
        field_masks = (self._field(f"{2**self._bits - 1}L", i) for i in self._places)
        return [
            expr(
                f"aggregate({attrs_col}, 0L, (mask, attr) -> mask | {field_mask}) AS {name}"
            )
            for field_mask, name in zip(field_masks, self.masks)
        ]

    def _field(self, value: str, word_index: int) -> str:
        """Return SQL that shifts ``value`` into the field of ``attr``, or 0 if in another word."""
        shifted = f"shiftleft({value}, attr % {self._per_word} * {self._bits})"
        return f"if(attr div {self._per_word} = {word_index}, {shifted}, 0L)"
