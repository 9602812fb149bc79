"""Durable intermediate results, and broadcast join hints based on measured size.

Staged results are written to the cluster's shared folder, so losing an executor never forces
earlier iterations to be recomputed. Size metrics are observed by the job that writes the result.

* :func:`checkpoint`: for an aggregate that will be joined;
* :func:`materialize`: for a large DataFrame that will be scanned repeatedly;
* :func:`store`: for a join input that feeds the next iteration or must be written to a given path;
* :func:`measure`: for a join input that is already stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gaintree.cluster import get_max_broadcast_bytes, ensure_checkpoint_dir
from gaintree.sources.folders import create_scratch_folder
from gaintree.sources.tables import write_table

_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class StagedFrame:
    """A stored DataFrame with the metrics observed while it was written."""

    df: DataFrame
    facts: dict[str, Any]

    @property
    def n_rows(self) -> int:
        return self.facts["n_rows"]

    @property
    def is_small(self) -> bool:
        """Whether the size was measured and is within the broadcast limit."""
        n_bytes = self.facts.get("n_bytes")
        return n_bytes is not None and n_bytes <= get_max_broadcast_bytes(
            self.df.sparkSession
        )

    def lookup(self, subset_df: DataFrame | None = None) -> DataFrame:
        """Return the DataFrame or ``subset_df`` as a join input, with a broadcast hint if small.

        ``subset_df`` must be no larger than the staged DataFrame. Without a broadcast the join
        shuffles, and adaptive query execution splits its skewed partitions.
        """
        lookup_df = self.df if subset_df is None else subset_df
        return broadcast(lookup_df) if self.is_small else lookup_df

    def strict_lookup(self, subset_df: DataFrame | None = None) -> DataFrame:
        """Like :meth:`lookup`, but hint a sort-merge equi-join if the DataFrame is not small.

        The planner estimates table size from compressed files and ignores the rows added by an
        explode. Without a hint, it can broadcast gigabytes through the driver in either case.
        """
        lookup_df = self.lookup(subset_df)
        return lookup_df if self.is_small else lookup_df.hint("merge")

    def parts(self, column: str, values: Sequence[int]) -> list[StagedFrame]:
        """Split by the given ``values`` of ``column``, so that small subsets can be broadcast."""
        if self.is_small:
            sizes = dict.fromkeys(values, self.facts["n_bytes"])
        else:
            filtered_df = self.df.where(col(column).isin(*values))
            sizes = dict(
                filtered_df.groupBy(column)
                .agg(estimate_total_bytes(self.df.schema))
                .collect()
            )
        return [
            StagedFrame(
                self.df.where(col(column) == value), {"n_bytes": sizes.get(value, 0)}
            )
            for value in values
        ]


def estimate_total_bytes(schema: StructType) -> Column:
    """Return an aggregate that estimates the hash table size in bytes for rows of ``schema``."""
    terms = [f"{_BYTES_PER_FIELD * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            terms.append(f"4L * coalesce(octet_length(string(`{field.name}`)), 0)")
    return F.expr(f"coalesce(sum({' + '.join(terms)}), 0)")


def checkpoint(df: DataFrame, **facts: Column) -> StagedFrame:
    """Checkpoint an aggregate that will be joined, observing its size and the metrics in ``facts``.

    A checkpoint keeps the planner's size estimate, which multiplies at every join. In a loop that
    reuses its own output the estimate soon has millions of digits, so use :func:`store` there.
    """
    ensure_checkpoint_dir(df.sparkSession)
    observed_df, observation = _observe(
        df, n_bytes=estimate_total_bytes(df.schema), **facts
    )
    return StagedFrame(observed_df.checkpoint(), observation.get)


def materialize(df: DataFrame, **facts: Column) -> StagedFrame:
    """Write ``df`` to Parquet for repeated scans, observing its row count and ``facts``.

    Parquet is several times smaller than a checkpoint and supports column pruning. The table is
    kept until the application ends.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark)
    observed_df, observation = _observe(df, **facts)
    observed_df.write.mode("append").parquet(path)
    return StagedFrame(spark.read.schema(df.schema).parquet(path), observation.get)


def store(df: DataFrame, path: str | None = None, **facts: Column) -> StagedFrame:
    """Like :func:`materialize`, but also measure the size, and overwrite ``path`` if given."""
    facts["n_bytes"] = estimate_total_bytes(df.schema)
    if path is None:
        return materialize(df, **facts)
    observed_df, observation = _observe(df, **facts)
    return StagedFrame(write_table(observed_df, path), observation.get)


def measure(df: DataFrame, **facts: Column) -> StagedFrame:
    """Compute the size and the metrics in ``facts`` for a table that is already stored."""
    metrics = df.agg(
        *_build_metric_columns(n_bytes=estimate_total_bytes(df.schema), **facts)
    ).first()
    return StagedFrame(df, metrics.asDict())


def _observe(df: DataFrame, **facts: Column) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, *_build_metric_columns(**facts)), observation


def _build_metric_columns(**facts: Column) -> list[Column]:
    return [
        F.expr("count(*) AS n_rows"),
        *(metric.alias(name) for name, metric in facts.items()),
    ]


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    The optimizer inlines a plain projection into every filter that references it. It does not
    inline through a generator, so exploding a one-element array prevents repeated evaluation.
    """
    return df.withColumn(name, explode(array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python task."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
