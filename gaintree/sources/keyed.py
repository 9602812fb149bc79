"""Tables clustered by an integer key, so that small updates can skip most of the data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit
from pyspark.sql.types import StructType

from gaintree.cluster import get_parallelism
from gaintree.sources.folders import is_committed, list_subfolders
from gaintree.sources.tables import write_table

_KEY_RANGES = 64
# The minimum support accepted by Spark's freqItems.
_MIN_HOT_SHARE = 1e-4


def write_clustered(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Overwrite the table at ``path``, sorted by ``keys`` to enable min/max data skipping."""
    return write_table(df.orderBy(*keys), path)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, range-partitioned so :func:`write_clustered` need not reshuffle.

    Duplicates are dropped within each range partition. Null keys and hot keys that could fill half
    a partition are deduplicated first to avoid skew.
    """
    min_support = max(1 / (2 * get_parallelism(df.sparkSession)), _MIN_HOT_SHARE)
    hot_keys = [
        value
        for value in df.freqItems([key], min_support).first()[0]
        if value is not None
    ]
    is_hot = col(key).isNull() | col(key).isin(hot_keys)
    pre_deduped_df = df.where(~is_hot).union(df.where(is_hot).dropDuplicates([key]))
    return pre_deduped_df.repartitionByRange(key).dropDuplicates([key])


def key_ranges(df: DataFrame, key: str) -> Column:
    """Build a filter of a few ranges covering all keys in ``df``, for predicate pushdown."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    bucket = floor(
        (col(key) - float(min_key)) * (_KEY_RANGES / (max_key - min_key + 1))
    )
    ranges = sorted(df.groupBy(bucket).agg(F.min(key), F.max(key)).collect())
    return expr(
        " OR ".join(
            f"`{key}` >= {low} AND `{key}` <= {high}" for _, low, high in ranges
        )
    )


class BatchLog:
    """A log of batches 0, 1, 2, ..., compacted into a few tables clustered by ``keys``.

    Compaction follows a binary counter scheme: the n-th write merges the latest k batches,
    including the new one, where k is the largest power of two that divides n. As a result, n
    batches occupy at most log2(n) + 1 tables, and each row is rewritten at most that many times.
    The tables a batch reads and writes depend only on its number, so replays are idempotent. The
    caller is responsible for expiring tables superseded by compaction.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = keys

    def n_batches(self) -> int:
        """Return the number of committed batches."""
        end_offsets = (
            int(name) for name in reversed(list_subfolders(self._spark, self._path))
        )
        return next(
            (end for end in end_offsets if is_committed(self._spark, self._table(end))),
            0,
        )

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows of all batches before ``batch_id``."""
        return self._read(0, batch_id)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, overwriting any earlier attempt. Batch IDs must be consecutive."""
        merged_df = self._read(batch_id & (batch_id + 1), batch_id).unionByName(df)
        write_clustered(merged_df, self._table(batch_id + 1), self._keys)

    def _read(self, start: int, end: int) -> DataFrame:
        dfs = [self._spark.createDataFrame([], self._schema).limit(0)]
        while end > start:
            dfs.append(self._spark.read.schema(self._schema).parquet(self._table(end)))
            end &= end - 1
        return reduce(DataFrame.union, dfs)

    def _table(self, end: int) -> str:
        return f"{self._path}/{end:012d}"
