"""Incremental updates to the contingency table from monthly deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from gaintree.functions.dates import utc_month
from gaintree.operators.scores import value_class_counts
from gaintree.operators.staging import checkpoint
from gaintree.sources.tables import VersionedTable

_COUNT_SCHEMA = """
    filed_month date, attr int, attr_value string, class_label string, n_rows bigint,
    delivery date"""


def add_deliveries(
    df: DataFrame, features: Sequence[str], label: str, path: str
) -> DataFrame:
    """Upsert the deliveries in ``df`` into the count table at ``path`` and return the totals.

    A delivery is all rows whose ``received_at`` falls in the same UTC month. Rows are counted under
    their ``filed_at`` month, including late arrivals. Deliveries are committed one at a time,
    oldest first, so an interrupted run resumes from the first uncommitted delivery.

    The latest stored delivery may cover a partial month, so it is reprocessed and its counts are
    replaced if it has grown. All earlier stored deliveries are skipped.
    """
    table = VersionedTable(df.sparkSession, path, _COUNT_SCHEMA)
    stored_sizes = dict(name.split("_") for name in table.updates())
    for month in sorted(stored_sizes)[:-1]:
        df = df.where(~_received_in_month(month))
    month_cols = {"filed_month": "filed_at", "delivery": "received_at"}
    dated = df.withColumns(
        {name: utc_month(col(source)) for name, source in month_cols.items()}
    )
    counts = checkpoint(value_class_counts(dated, features, label, list(month_cols))).df
    for delivery, size in sorted(counts.groupBy("delivery").sum("n_rows").collect()):
        if size > int(stored_sizes.get(str(delivery), 0)):
            in_delivery = col("delivery") == delivery
            upserted = (
                table.read().where(~in_delivery).unionByName(counts.where(in_delivery))
            )
            table.publish(f"{delivery}_{size}", upserted.hint("rebalance"))
    return (
        table.read()
        .groupBy("filed_month", "attr", "attr_value", "class_label")
        .agg(expr("sum(n_rows) AS n_rows"), expr("max(delivery) AS last_delivery"))
    )


def _received_in_month(month: str) -> Column:
    """Build a plain range filter, so predicate pushdown can skip already processed files."""
    start = datetime.fromisoformat(month).replace(tzinfo=UTC)
    end = (start + timedelta(days=31)).replace(day=1)
    return (col("received_at") >= start) & (col("received_at") < end)
