"""Partition numeric values into ranges with roughly equal numbers of distinct values.

Range partitioning parallelizes sort-based operations on a numeric column ``x``. The boundaries
affect only how the work is distributed, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, expr

from gaintree.cluster import get_parallelism

_RANGES_PER_TASK = 128
_MAX_RANGES = 16_384


@dataclass(frozen=True)
class ValueSample:
    """A uniform sample of the distinct values in numeric cells, with the total cell count."""

    values: Sequence[float]
    n_cells: int
    n_tasks: int

    @classmethod
    def draw(cls, cells: DataFrame) -> ValueSample:
        """Sample one value per hash bucket of :func:`value_slots` in a single pass."""
        buckets = value_slots(cells).collect()
        n_tasks = get_parallelism(cells.sparkSession)
        return cls(
            sorted(row.x for row in buckets), sum(row.n for row in buckets), n_tasks
        )

    def assign_ranges(self, cells: DataFrame, n_groups: int = 1) -> DataFrame:
        """Apply :func:`assign_ranges` with boundaries chosen for about ``n_groups`` groups.

        Each range adds one summary row per group, so small groups get fewer ranges. There are
        always enough ranges to distribute a single large group across all tasks.
        """
        n_ranges = max(
            2 * self.n_tasks, math.isqrt(self.n_cells // max(n_groups, 1)) // 2
        )
        stride = max(len(self.values) // n_ranges, 1)
        return assign_ranges(cells, self.values[stride - 1 :: stride])


def value_slots(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Hash each group's cells into a fixed number of buckets.

    Returns each bucket's cell count ``n`` and the value ``x`` with the lowest hash.
    """
    n_buckets = min(_RANGES_PER_TASK * get_parallelism(cells.sparkSession), _MAX_RANGES)
    return (
        cells.where("x IS NOT NULL")
        .groupBy(*keys, expr(f"pmod(hash(x), {n_buckets})"))
        .agg(expr("min_by(x, xxhash64(x)) AS x"), expr("count(*) AS n"))
    )


def assign_ranges(cells: DataFrame, upper_bounds: Iterable[float]) -> DataFrame:
    """Bucket ``x`` into ``range_no`` using inclusive ``upper_bounds``; nulls stay null."""
    lower_bounds = {math.nextafter(bound, math.inf) for bound in [0.0, *upper_bounds]}
    splits = sorted({-math.inf, *lower_bounds, math.inf})
    bucketed_df = Bucketizer(
        splits=splits, inputCol="x", outputCol="range_no"
    ).transform(cells)
    return bucketed_df.withColumn("range_no", expr("int(range_no)"))


def assign_balanced_ranges(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``range_no`` based on sampled values and the estimated number of groups."""
    observation = Observation()
    group_count = approx_count_distinct(F.hash(*keys), rsd=0.2).alias("n_groups")
    sample = ValueSample.draw(cells.observe(observation, group_count))
    return sample.assign_ranges(
        cells, observation.get["n_groups"] if sample.values else 1
    )
