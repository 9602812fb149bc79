"""Run NumPy and Arrow kernels in Spark tasks, on chunks of bounded size."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

_ROWS_PER_MEGABYTE = 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "6m"


def batch_udf(
    kernel: Callable[[pa.Array], Any], return_type: str, max_chunk_mb: int = 1
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``kernel`` on chunks of at most ``max_chunk_mb`` megabytes.

    The kernel returns one value of the DDL type ``return_type`` per row, as an array, a list or,
    for a struct, a dict of those. A single value that exceeds the limit is passed unsplit.

    Each Arrow batch is copied several times off-heap, which is costly at Spark's default batch
    size. A smaller size is therefore set unless the session already configures one.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Python workers are reused and would otherwise retain earlier tasks' models and buffers.
        gc.collect()
        for batch in batches:
            for chunk in iter_chunks(batch, max_chunk_mb):
                yield _to_arrow(kernel(chunk), arrow_type)
            pa.default_memory_pool().release_unused()

    return arrow_udf(run, spark_type)


def iter_chunks(values: pa.Array, max_chunk_mb: int = 1) -> Iterator[pa.Array]:
    """Split an array into consecutive non-empty chunks of bounded size and row count."""
    size_mb = max(values.nbytes / 2**20, len(values) / _ROWS_PER_MEGABYTE)
    if size_mb > max_chunk_mb and len(values) > 1:
        yield from iter_chunks(values[: len(values) // 2], max_chunk_mb)
        yield from iter_chunks(values[len(values) // 2 :], max_chunk_mb)
    elif len(values):
        yield values


def _to_arrow(values: Any, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, dict):
        fields = list(arrow_type)
        children = [_to_arrow(values[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(children, fields=fields)
    if isinstance(values, pa.Array):
        return values.cast(arrow_type)
    return pa.array(values, arrow_type)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into consecutive lists of the given ``sizes``."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return non-null strings as concatenated bytes plus offsets; see :func:`sizes_to_offsets`."""
    joined = pc.binary_join(to_list_array(values.cast(pa.binary()), [len(values)]), b"")
    return joined[0].as_py(), sizes_to_offsets(np.asarray(pc.binary_length(values)))


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists to matrix rows, zero-padded to ``width``."""
    flat = np.asarray(pc.list_flatten(vectors))
    if flat.size == len(vectors) * width:
        return flat.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), flat.dtype)
    matrix[np.arange(width) < np.asarray(pc.list_value_length(vectors))[:, None]] = flat
    return matrix


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's text index and vocabulary index, in order, and the vocabulary."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = pc.list_flatten(tokens).dictionary_encode()
    codes = np.asarray(encoded.indices)
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    return (
        np.asarray(pc.list_parent_indices(tokens))[is_word],
        codes[is_word],
        encoded.dictionary,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
