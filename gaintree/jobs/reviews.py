"""Incremental merge of reviews into the stored training table.

The table is stored in three parts, so that each delivery writes only its changes:

``claims``    filed claims with all their columns, written once;
``inserted``  open claims inserted by a review, each written once;
``changes``   ``(claim_id, review)`` for every review that was its claim's latest on arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gaintree.operators.reviews import (
    latest_reviews,
    rejected_reviews,
    get_superseding_reviews,
    apply_reviews,
)
from gaintree.operators.staging import checkpoint, materialize
from gaintree.sources.folders import is_committed
from gaintree.sources.keyed import (
    BatchLog,
    key_ranges,
    deduplicate_by_key,
    write_clustered,
)
from gaintree.sources.tables import write_table

_KEY = ["claim_id"]


def merge_reviews(
    claims: DataFrame,
    open_claims: DataFrame,
    reviews: DataFrame,
    out: str,
    delivery: str,
) -> DataFrame:
    """Merge a named ``delivery`` of reviews into the table in ``out``; return the active claims.

    The first call initialises the table from ``claims``. A decision updates a claim's class or
    inserts the claim from ``open_claims``; a withdrawal removes it. Reviews that are invalid or
    reference an unknown claim go to ``out/quarantine``. Apart from that quarantine output,
    replaying applied reviews is a no-op, even under a different delivery name. Only the key ranges
    affected by the delivery are read.
    """
    spark = claims.sparkSession
    incoming = checkpoint(latest_reviews(reviews))
    if not is_committed(spark, f"{out}/claims"):
        write_clustered(deduplicate_by_key(claims, "claim_id"), f"{out}/claims", _KEY)
    filed = spark.read.schema(claims.schema).parquet(f"{out}/claims")
    insert_log = BatchLog(spark, f"{out}/inserted", claims.schema, _KEY)
    change_log = BatchLog(spark, f"{out}/changes", incoming.df.schema, _KEY)
    batch_id = change_log.n_batches()
    key_filter = key_ranges(incoming.df, "claim_id")

    stored_ids = filed.union(insert_log.before(batch_id)).where(key_filter).select(_KEY)
    undecided = open_claims.where(key_filter).withColumn(
        "outcome", lit(None).cast("string")
    )
    matched_ids = _find_reviewed_claim_ids(
        incoming.df, stored_ids, undecided.select(_KEY)
    )
    rejected = rejected_reviews(reviews, matched_ids.select(_KEY))
    write_table(rejected, f"{out}/quarantine/delivery={delivery}")

    changes = checkpoint(
        get_superseding_reviews(incoming, change_log.before(batch_id).where(key_filter))
        .join(matched_ids, _KEY, "semi")
        .drop("replaced")
    )
    if changes.n_rows:
        missing = changes.lookup(
            changes.df.join(matched_ids.where("is_stored"), _KEY, "anti")
        )
        new_claims = materialize(undecided.join(missing, _KEY, "semi")).df
        insert_log.append(batch_id, deduplicate_by_key(new_claims, "claim_id"))
        # This write commits the delivery. Until then, the inserts above are invisible to readers.
        change_log.append(batch_id, changes.df)
        batch_id += 1
    latest = (
        change_log.before(batch_id).groupBy(_KEY).agg(F.max("review").alias("review"))
    )
    reviewed = apply_reviews(filed, insert_log.before(batch_id), latest)
    return reviewed.where("change != 'withdrawn'").drop("filed_outcome")


def _find_reviewed_claim_ids(
    reviews: DataFrame, stored_ids: DataFrame, open_ids: DataFrame
) -> DataFrame:
    """Return ``(claim_id, is_stored)`` for the stored and open claims that have a review.

    Downstream joins use only this subset, so all other claim IDs are shuffled just once.
    """
    ids = stored_ids.withColumn("is_stored", lit(True))
    ids = ids.union(open_ids.withColumn("is_stored", lit(False)))
    return checkpoint(ids.join(reviews, _KEY, "semi")).df
