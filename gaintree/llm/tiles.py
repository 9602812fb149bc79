"""Task-local pairwise comparison within hash buckets, with large buckets split into tiles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, xxhash64

from gaintree.cluster import get_parallelism

_OUTPUT_ROWS = 2**16

Kernel = Callable[[pa.Table], np.ndarray]


def compare_in_tiles(
    members: DataFrame, kernel: Kernel, output_cols: list[str]
) -> DataFrame:
    """Apply ``kernel`` to tiles that cover each (member, target) pair in a bucket exactly once.

    ``members`` must have ``bucket``, ``member_key`` (unique within a bucket), ``is_target``, and
    ``n_across`` and ``n_down``, the bucket's number of member blocks and target blocks. A tile
    pairs one member block with one target block. The kernel receives the tile's rows with all other
    columns plus the flags ``seeks`` (in the member block) and ``sought`` (in the target block), and
    returns an integer matrix with one column per name in ``output_cols``.
    """
    with_blocks = members.withColumns(
        {
            "across": expr("pmod(xxhash64(member_key, 1), n_across)"),
            "down": expr("if(is_target, pmod(xxhash64(member_key, 2), n_down), -1)"),
        }
    )
    row_tiles = "sequence(across * n_down, across * n_down + n_down - 1)"
    column_tiles = "sequence(down, n_across * n_down - 1, n_down)"
    tile_ids = expr(
        f"if(is_target, array_union({row_tiles}, {column_tiles}), {row_tiles})"
    )
    tiling_cols = {"bucket", "member_key", "is_target", "n_across", "n_down"}
    tiled = with_blocks.withColumn("tile", explode(tile_ids)).select(
        xxhash64("bucket", "tile").alias("tile_key"),
        expr("tile div n_down = across AS seeks"),
        expr("tile % n_down = down AS sought"),
        *(name for name in members.columns if name not in tiling_cols),
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for _, chunks in groupby(_split_by_tile_key(batches), key=itemgetter(0)):
            result = kernel(pa.Table.from_batches(chunk for _, chunk in chunks))
            if len(result):
                buffer.append(result)
                n_buffered += len(result)
            if n_buffered >= _OUTPUT_ROWS:
                yield pa.record_batch(list(np.concatenate(buffer).T), names=output_cols)
                buffer, n_buffered = [], 0
        if buffer:
            yield pa.record_batch(list(np.concatenate(buffer).T), names=output_cols)

    return (
        tiled.repartition(get_parallelism(members.sparkSession), "tile_key")
        .sortWithinPartitions("tile_key")
        .mapInArrow(
            compare_partition, ", ".join(f"{name} long" for name in output_cols)
        )
    )


def _split_by_tile_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        keys = np.asarray(batch["tile_key"])
        for start, end in pairwise(
            [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        ):
            yield keys[start], batch[start:end]
