"""DuckDB reference queries used to cross-check the plans in :mod:`.reshaping`."""

INDEX_ROWS = """
    SELECT row_number() OVER (ORDER BY received_at, claim_id) - 1 AS row_index, claim_id
    FROM claims"""

HOLDOUT_SPLIT = """
    SELECT row_index, claim_id, if(row_index < top - top // 3, 'train', 'test') AS subset
    FROM (SELECT row_number() OVER (ORDER BY filed_at, claim_id) - 1 AS row_index, claim_id,
                 count(*) OVER () - 1 AS top
          FROM claims WHERE outcome IS NOT NULL)"""
