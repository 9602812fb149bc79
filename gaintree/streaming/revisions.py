"""Incremental contingency table updates for reviews that reclassify or withdraw claims."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaintree.functions.values import column
from gaintree.operators.reviews import latest_reviews, get_superseding_reviews
from gaintree.operators.scores import add_counts, value_class_counts
from gaintree.operators.staging import checkpoint
from gaintree.sources.folders import is_committed
from gaintree.sources.keyed import BatchLog, key_ranges, write_clustered
from gaintree.sources.tables import VersionedTable
from gaintree.streaming.io import start


def count_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the contingency table maintained by :func:`start_revised_counts`."""
    schema = "attr int, attr_value string, class_label string, n_rows bigint"
    return VersionedTable(spark, f"{output_dir}/counts", schema)


def start_revised_counts(
    claims: DataFrame,
    reviews: DataFrame,
    features: Sequence[str],
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Compute initial counts from ``claims``, then update them from the ``reviews`` stream.

    The counted columns are stored once in ``output_dir/claims``, and applied reviews are logged in
    ``output_dir/applied``. A review newer than its claim's log entry retracts the old class and
    adds the new one. Both tables are clustered by claim, and each batch reads only the affected
    key ranges.
    """
    spark = claims.sparkSession
    claims_path = f"{output_dir}/claims"
    claims = claims.select("claim_id", *map(column, features), "outcome")
    if not is_committed(spark, claims_path):
        write_clustered(claims.distinct(), claims_path, ["claim_id"])
    claims = spark.read.schema(claims.schema).parquet(claims_path)
    counts = count_table(spark, output_dir)
    counts.update("load", lambda _: value_class_counts(claims, features, "outcome"))

    def apply_reviews(batch_df: DataFrame, batch_id: int) -> None:
        incoming = checkpoint(latest_reviews(batch_df))
        key_filter = key_ranges(incoming.df, "claim_id")
        log = BatchLog(spark, f"{output_dir}/applied", incoming.df.schema, ["claim_id"])
        changes = checkpoint(
            get_superseding_reviews(incoming, log.before(batch_id).where(key_filter))
        )
        log.append(batch_id, changes.df.drop("replaced"))
        corrections = (
            claims.where(key_filter)
            .join(changes.lookup(), "claim_id")
            .selectExpr(
                "*",
                """stack(2, if(replaced IS NULL, outcome, replaced.outcome), -1, review.outcome, 1)
                   AS (counted_class, sign)""",
            )
        )
        delta = value_class_counts(
            corrections, features, "counted_class", weight="sign"
        )
        counts.update(f"batch-{batch_id}", lambda current: add_counts(current, delta))

    return start(
        reviews.writeStream.foreachBatch(apply_reviews), output_dir, trigger_interval
    )
