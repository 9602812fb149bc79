"""Mix data sources to target weights using only built-in DataFrame functions.

Each source gets a token budget made up of full epochs plus one partial epoch. For the partial
epoch, documents are ordered by a pseudorandom hash key and sampled until the budget is met exactly.

Prefix sums are computed in two stages. The keys are uniform, so equal key ranges hold equal
fractions of a source regardless of skew. Per-range totals locate the range where the budget runs
out, and only that range is sorted. The result is one plan row per source, which is joined back to
the documents to compute their token allocations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    ceil,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    spark_partition_id,
    split,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from gaintree.cluster import get_parallelism
from gaintree.functions.values import column
from gaintree.llm.columns import unit_hash, unused_prefix, word_count
from gaintree.llm.tables import Lookup, stage
from gaintree.operators.windows import add_exclusive_prefix_sum

Weights = Mapping[str | None, float] | Sequence[float]
"""Weights by source name (0 if absent), or a sequence assigned round-robin to sorted sources."""


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size: Column | None = None,
    range_rows: int = 200_000,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (tokens sampled from the document).

    ``size`` defaults to the word count of ``text``; null and negative sizes count as 0. A
    ``total_share`` fraction of all tokens is split across sources by weight. Each target is capped
    at ``max_epochs`` times the source's size, and the excess is redistributed to the other sources.
    ``taken`` sums to each source's rounded target, and is a multiple of ``size`` for every document
    except the one at the budget cutoff.

    Sources are sorted by code point; null is its own source and sorts last. Rows with the same
    source and id are all counted and share a sort position. If the cutoff falls there, they split
    the remaining budget in proportion to size, rounded down. The result depends on ``seed`` but not
    on partitioning, and each task sorts at most about ``range_rows`` keys.
    """
    size = word_count(column("text")) if size is None else size
    size = greatest(size.cast("long"), lit(0))
    source = struct(column(source_col).cast("string").alias("name"))
    sort_key = unit_hash(lit(seed), column(id_col))
    doc_sizes = stage(
        docs.select(source.alias("key"), sort_key.alias("draw"), size.alias("size"))
    ).df

    sources = doc_sizes.groupBy("key").agg(
        expr("count(*) AS n_uses"), expr("sum(size) AS size")
    )
    budgets = Lookup(
        _with_targets(_with_weights(sources, weights), total_share, max_epochs)
        .withColumn("budget", F.round("target").cast("long"))
        .withColumns(
            {
                "epochs": expr("budget div greatest(size, 1)"),
                "rest": expr("budget % greatest(size, 1)"),
                "n_ranges": ceil(greatest(sqrt("n_uses"), col("n_uses") / range_rows)),
            }
        )
    )
    plan_struct = struct("size", "target", "epochs", "cut", "cut_size", "cut_taken")
    plans = budgets.df.join(_partial_epoch_cutoffs(doc_sizes, budgets), "key", "left")
    plans = Lookup(plans.select("key", "n_uses", plan_struct.alias("plan")))

    size_col, plan_col = (unused_prefix(docs) + name for name in ("size", "plan"))
    planned = plans.attach(
        docs.withColumn(size_col, size), source, sort_key, **{plan_col: "plan"}
    )
    plan = col(plan_col)
    cutoff_tokens = expr(
        f"cast({size_col} AS decimal(19)) * {plan_col}.cut_taken div {plan_col}.cut_size"
    )
    partial_epoch_tokens = (
        when(sort_key < plan["cut"], col(size_col))
        .when(sort_key == plan["cut"], cutoff_tokens)
        .otherwise(0)
    )
    return planned.withColumns(
        {
            "size": col(size_col),
            "source_size": plan["size"],
            "target": plan["target"],
            "taken": plan["epochs"] * col(size_col) + partial_epoch_tokens,
        }
    ).drop(size_col, plan_col)


def apply_mix(planned: DataFrame, text_col: str = "text") -> DataFrame:
    """Expand a word-based :func:`plan_mix` result into one row per document and ``epoch``.

    Documents with no sampled tokens or no words are dropped. The copy at a source's budget cutoff
    is truncated after its last sampled word.
    """
    epochs = expr("sequence(0, int((taken - 1) div size))")
    copies = planned.where("taken > 0").withColumn("epoch", explode(epochs))
    n_words = expr("int(least(size, taken - epoch * size))")
    text = column(text_col)
    words = split(text, lit(r"(?<=\S)(?=\s)"), n_words + 1)
    truncated = array_join(F.slice(words, 1, n_words), "")
    return copies.withColumn(
        text_col, when(n_words < col("size"), truncated).otherwise(text)
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(x)
        for x in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= value < float("inf") for value in values):
        raise ValueError("weights must be given, finite and not negative")
    if isinstance(weights, Mapping):
        names = array(
            *(struct(lit(name).cast("string").alias("name")) for name in weights)
        )
        position = array_position(names, col("key")).cast("int")
        return stage(
            sources.withColumn("weight", get(lit([0.0, *values]), position))
        ).df

    # Sources can have high cardinality (e.g. one per website), so index them by range partition.
    ordered = sources.withColumn(
        "order", expr("struct(key.name IS NULL AS last, key.name)")
    )
    partitioned = ordered.repartitionByRange(
        get_parallelism(sources.sparkSession), "order"
    )
    partitioned = stage(
        partitioned.withColumns({"list": lit(0), "part": spark_partition_id()})
    ).df
    indexed = add_exclusive_prefix_sum(
        partitioned, lit(1), "place", ["list"], "part", "order"
    )
    weight = get(lit(values), (col("place") % len(values)).cast("int"))
    return stage(indexed.select(*sources.columns, weight.alias("weight"))).df


def _with_targets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise tokens per unit weight until no new source is capped."""
    cap, rate = col("size") * float(max_epochs), 0.0
    while True:
        is_capped = col("weight") * rate > cap
        total, capped_total, uncapped_weight = sources.agg(
            F.sum("size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        new_rate = (
            (total * total_share - (capped_total or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if new_rate <= rate:
            return sources.withColumn("target", least(col("weight") * rate, cap))
        rate = new_rate


def _partial_epoch_cutoffs(doc_sizes: DataFrame, budgets: Lookup) -> DataFrame:
    """Return the cutoff sort key and the tokens sampled at it, per source with a partial epoch."""
    key, sort_key = col("key"), col("draw")
    range_id = floor(sort_key * col("n_ranges"))
    with_budgets = budgets.attach(
        doc_sizes, key, sort_key, n_ranges="n_ranges", rest="rest", n_uses="n_uses"
    )
    by_range = with_budgets.groupBy(
        "key", "n_uses", "n_ranges", "rest", range_id.alias("part")
    )
    cutoff_ranges = Lookup(
        _find_budget_boundary(by_range.agg(F.sum("size").alias("size")), "part")
    )
    with_cutoff_range = cutoff_ranges.attach(
        doc_sizes, key, sort_key, n_ranges="n_ranges", rest="rest", last="part"
    )
    by_sort_key = with_cutoff_range.where(range_id == col("last")).groupBy(
        "key", "rest", "draw"
    )
    cutoffs = _find_budget_boundary(
        by_sort_key.agg(F.sum("size").alias("size")), "draw"
    )
    return cutoffs.selectExpr(
        "key", "draw AS cut", "size AS cut_size", "rest AS cut_taken"
    )


def _find_budget_boundary(df: DataFrame, order_col: str) -> DataFrame:
    """Return the row that exhausts each source's budget, with ``rest`` set to what is left for it."""
    preceding = (
        Window.partitionBy("key")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_budget = col("rest") - zeroifnull(F.sum("size").over(preceding))
    return df.withColumn("rest", remaining_budget).where("rest > 0 AND rest <= size")
