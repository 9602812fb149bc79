"""DuckDB reference queries used to cross-check the plans in :mod:`.cuts`."""

from gaintree.plans.catalog import NUMERIC_BY_POSITION


def _with_cuts(group_expr: str) -> str:
    """Build the ``cuts`` and ``best`` CTEs, grouped by ``group_expr`` and attribute."""
    cells_sql = " UNION ALL ".join(
        f"""SELECT {group_expr} AS grp, {attr} AS attr, {name}::DOUBLE AS x, outcome
            FROM claims WHERE outcome IS NOT NULL AND isfinite({name}::DOUBLE)"""
        for attr, name in NUMERIC_BY_POSITION.items()
    )
    return f"""
    WITH cells AS ({cells_sql}),
    points AS (SELECT grp, attr, x, histogram(outcome) AS counts FROM cells GROUP BY ALL),
    classes AS (SELECT grp, attr, outcome, count(*) AS total FROM cells GROUP BY ALL),
    running AS (
        SELECT p.grp, p.attr, x, lead(x) OVER upwards AS next_x, total,
               sum(coalesce(counts[outcome], 0)) OVER upwards AS l, total - l AS r
        FROM points p JOIN classes c ON p.attr = c.attr AND p.grp IS NOT DISTINCT FROM c.grp
        WINDOW upwards AS (PARTITION BY p.grp, p.attr, outcome ORDER BY x)),
    sides AS (
        SELECT grp, attr, (x + next_x) / 2 AS threshold, sum(total) AS n,
               sum(l)::BIGINT AS n_left, sum(r)::BIGINT AS n_right,
               sum(total * log2(total)
                   - l * log2(greatest(l, 1)) - r * log2(greatest(r, 1))) AS rest
        FROM running WHERE next_x IS NOT NULL GROUP BY grp, attr, x, next_x),
    cuts AS (
        SELECT *, (n_left * log2(n / n_left) + n_right * log2(n / n_right)) / n AS split_info,
               if(split_info - rest / n < 1e-12, 0, split_info - rest / n) AS gain,
               gain / split_info AS gain_ratio
        FROM sides),
    best AS (
        SELECT *, count(*) OVER (PARTITION BY grp, attr) AS n_candidates FROM cuts
        QUALIFY 1 = row_number() OVER (
            PARTITION BY grp, attr ORDER BY round(gain_ratio, 9) DESC, n_left DESC))"""


_WITH_OVERALL_CUTS = _with_cuts("'all'")

CANDIDATE_THRESHOLDS = f"{_WITH_OVERALL_CUTS} SELECT attr, threshold FROM cuts"

THRESHOLD_SCORES = f"{_WITH_OVERALL_CUTS} SELECT attr, threshold, n_left, n_right, gain, gain_ratio FROM cuts"

BEST_THRESHOLDS = f"""{_WITH_OVERALL_CUTS}
    SELECT attr, coalesce(n_candidates, 0) AS n_candidates, threshold, gain_ratio, n_left, n_right
    FROM (SELECT unnest({list(NUMERIC_BY_POSITION)}) AS attr) LEFT JOIN best USING (attr)"""

BEST_THRESHOLDS_PER_OFFICE = f"""{_with_cuts("office_id")}
    SELECT grp AS office_id, attr, threshold, gain_ratio, n_left, n_right FROM best"""

BINARIZE_AT_GIVEN_THRESHOLDS = """
    SELECT claim_id,
           if(isfinite(amount), if(amount > 2500, '>2500.0', '<2500.0'), NULL) AS amount_bin,
           if(policy_days IS NULL, NULL, if(policy_days > 30, '>30.0', '<30.0')) AS policy_days_bin,
           if(isfinite(risk_score), if(risk_score > 65.5, '>65.5', '<65.5'), NULL) AS risk_score_bin
    FROM new_claims"""
