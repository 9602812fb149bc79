"""Incrementally maintained token totals by source, language and tokenizer version.

Corpus changes are represented as signed count deltas. Each batch is pre-aggregated before the
shuffle and merged into the stored totals, so cost scales with the batch and needs no corpus scan.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, zeroifnull

from gaintree.functions.values import column
from gaintree.llm.columns import clean_text_column
from gaintree.sources.tables import VersionedTable

GROUP_COLUMNS = ("source", "lang", "tokenizer")
_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def count_tokens(
    docs: DataFrame,
    tokenizers: Mapping[str, Callable[[Column], Column]],
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
) -> DataFrame:
    """Return ``(doc_id, source, lang, tokenizer, n_tokens)`` per row and tokenizer version.

    ``tokenizers`` maps each version name to a function that counts a text's tokens, such as
    ``columns.word_count`` or ``bpe.token_counter``. Null texts have zero tokens.
    """
    counts = (
        struct(
            lit(name).alias("tokenizer"),
            count_fn(clean_text_column(text_col)).cast("long").alias("n"),
        )
        for name, count_fn in tokenizers.items()
    )
    keys = (column(name) for name in (id_col, source_col, lang_col))
    return docs.select(*keys, inline(array(*counts))).toDF(
        "doc_id", *GROUP_COLUMNS, "n_tokens"
    )


def inserted(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserting the documents in a :func:`count_tokens` result."""
    return _signed_deltas(counts, 1)


def deletion_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleting documents, given the counts they were inserted with."""
    return _signed_deltas(counts, -1)


def revision_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for updating counts, which may also move documents between groups."""
    return deletion_deltas(before).unionByName(inserted(after))


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *(col(name).cast("string").alias(name) for name in GROUP_COLUMNS),
        lit(sign).cast("long").alias("n_docs"),
        (sign * zeroifnull(col("n_tokens").cast("long"))).alias("n_tokens"),
    )


class TokenRollup:
    """Token totals stored at ``path`` and updated in batches. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, _SCHEMA)

    def commit(self, deltas: DataFrame, batch_id: int | str) -> None:
        """Merge a batch of deltas into the totals, unless ``batch_id`` is already committed.

        The totals and the batch id are committed atomically, so retrying a failed batch is
        idempotent. This method can also be used as a streaming ``foreachBatch`` callback.

        Nulls are valid grouping keys, duplicate rows are counted, extra columns are ignored, and
        groups whose totals return to zero are dropped. Batches can arrive out of order: a delete
        that precedes its insert leaves a negative total until the insert arrives.
        """

        def merge_deltas(totals: DataFrame) -> DataFrame:
            return (
                totals.unionByName(deltas.select(*totals.columns))
                .groupBy(*GROUP_COLUMNS)
                .agg(
                    F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
                )
                .where("n_docs != 0 OR n_tokens != 0")
            )

        self._table.update(_hash_batch_id(batch_id), merge_deltas)

    def has_batch(self, batch_id: int | str) -> bool:
        """Return whether the batch has been committed."""
        return _hash_batch_id(batch_id) in self._table.updates()

    def totals(self) -> DataFrame:
        """Return ``(source, lang, tokenizer, n_docs, n_tokens)``; empty before the first commit."""
        return self._table.read()


def _hash_batch_id(batch_id: int | str) -> str:
    return hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]
