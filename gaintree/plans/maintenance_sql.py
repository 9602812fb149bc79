"""DuckDB reference queries used to cross-check the plans in :mod:`.maintenance`."""

from gaintree.plans.attributes_sql import WITH_CLAIM_CELLS

MERGE_MONTHLY_COUNTS = f"""{WITH_CLAIM_CELLS}
    SELECT date_trunc('month', timezone('UTC', filed_at))::DATE AS filed_month,
           attr, attr_value, class_label, count(*) AS n_rows,
           date_trunc('month', timezone('UTC', max(received_at)))::DATE AS last_delivery
    FROM cells GROUP BY ALL"""

MERGE_CLAIM_REVIEWS = """
    WITH latest AS (
        SELECT * FROM claim_reviews
        WHERE review_kind = 'withdraw' OR review_kind = 'decide' AND outcome IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY claim_id ORDER BY reviewed_at DESC, review_id DESC))
    SELECT DISTINCT claim_id, office_id, cause, coalesce(r.outcome, c.outcome) AS outcome,
           review_id, if(review_id IS NULL OR r.outcome = c.outcome, 'kept', 'updated') AS change
    FROM claims c LEFT JOIN latest r USING (claim_id)
    WHERE review_kind IS DISTINCT FROM 'withdraw'
    UNION ALL
    SELECT claim_id, office_id, cause, outcome, review_id, 'inserted'
    FROM new_claims JOIN latest USING (claim_id)
    WHERE review_kind = 'decide' AND claim_id NOT IN (SELECT claim_id FROM claims)"""
