"""DuckDB reference queries used to cross-check the plans in :mod:`.attributes`."""

from gaintree.plans.catalog import CATEGORICAL

_CELLS = " UNION ALL ".join(
    f"""SELECT office_id, filed_at, received_at, {attr} AS attr, '{name}' AS attr_name,
               coalesce({name}, '?') AS attr_value, outcome AS class_label
        FROM claims WHERE outcome IS NOT NULL"""
    for attr, name in enumerate(CATEGORICAL)
)

WITH_CLAIM_CELLS = f"WITH cells AS ({_CELLS})"


def _with_scores(group_expr: str) -> str:
    """Build a WITH clause defining the ``scores`` CTE, grouped by ``group_expr`` and attribute."""
    return f"""{WITH_CLAIM_CELLS},
    entropies AS (
        SELECT {group_expr} AS grp, attr, attr_name, count(*) AS n_rows,
               count(DISTINCT attr_value) AS n_values, entropy(class_label) AS entropy,
               entropy(attr_value) AS split_info, entropy((attr_value, class_label)) AS joint
        FROM cells GROUP BY ALL),
    ratios AS (
        SELECT *, if(entropy + split_info - joint < 1e-12, 0, entropy + split_info - joint) AS gain,
               if(n_values > 1, gain / split_info, NULL) AS gain_ratio
        FROM entropies),
    scores AS (
        SELECT *, row_number() OVER (
            PARTITION BY grp ORDER BY round(gain_ratio, 9) DESC NULLS LAST, attr DESC
        )::INT AS attr_rank
        FROM ratios)"""


_WITH_OVERALL_SCORES = _with_scores("'all'")
_WITH_OFFICE_SCORES = _with_scores("office_id")
_WITH_MONTHLY_SCORES = _with_scores(
    "date_trunc('month', timezone('UTC', filed_at))::DATE"
)

CLASS_COUNTS = """
    SELECT office_id, outcome AS class_label, count(*) AS n_rows
    FROM claims WHERE outcome IS NOT NULL GROUP BY ALL"""

CLASS_ENTROPY = """
    SELECT office_id, count(*) AS n_rows, count(DISTINCT outcome)::INT AS n_classes,
           entropy(outcome) AS entropy
    FROM claims WHERE outcome IS NOT NULL GROUP BY ALL"""

CLASS_DISTRIBUTION = """
    SELECT outcome AS class_label, count(*) AS n_rows,
           (SELECT count(outcome) FROM claims) AS n_total,
           count(*) / (SELECT count(outcome) FROM claims) AS share,
           (SELECT entropy(outcome) FROM claims) AS entropy
    FROM claims WHERE outcome IS NOT NULL GROUP BY outcome"""

NODE_PURITY = f"""
    WITH counts AS (
        SELECT {", ".join(f"coalesce({name}, '?') AS {name}" for name in CATEGORICAL)},
               outcome, count(*) AS n
        FROM claims WHERE outcome IS NOT NULL GROUP BY ALL)
    SELECT {", ".join(CATEGORICAL)}, sum(n)::BIGINT AS n_rows, count(*)::INT AS n_classes,
           count(*) = 1 AS is_pure, first(outcome ORDER BY n DESC, outcome) AS label,
           max(n) AS n_label
    FROM counts GROUP BY ALL"""

VALUE_CLASS_COUNTS = f"""{WITH_CLAIM_CELLS}
    SELECT attr, attr_value, class_label, count(*) AS n_rows FROM cells GROUP BY ALL"""

BRANCH_SIZES = f"""{WITH_CLAIM_CELLS}
    SELECT attr, attr_value, count(*) AS n_rows FROM cells GROUP BY ALL"""

BRANCH_ENTROPY = f"""{WITH_CLAIM_CELLS}
    SELECT attr, attr_value, count(*) AS n_rows,
           count(*) / (SELECT count(outcome) FROM claims) AS share,
           count(DISTINCT class_label)::INT AS n_classes, entropy(class_label) AS entropy
    FROM cells GROUP BY attr, attr_value"""

INFORMATION_GAIN = f"{_WITH_OVERALL_SCORES} SELECT attr, gain FROM scores"

SPLIT_INFO = f"{_WITH_OVERALL_SCORES} SELECT attr, split_info FROM scores"

GAIN_RATIO = (
    f"{_WITH_OFFICE_SCORES} SELECT grp AS office_id, attr, gain_ratio FROM scores"
)

ATTRIBUTE_GAIN_RATIOS = f"""{_WITH_OVERALL_SCORES}
    SELECT attr, attr_name, n_values, gain, split_info, gain_ratio, attr_rank FROM scores"""

BEST_ATTRIBUTE = f"""{_WITH_OVERALL_SCORES}
    SELECT n_rows, entropy, if(n_values > 1, attr, NULL) AS best_attr, gain_ratio
    FROM scores WHERE attr_rank = 1"""

BEST_ATTRIBUTE_PER_OFFICE = f"""{_WITH_OFFICE_SCORES}
    SELECT grp AS office_id, n_rows, entropy, if(n_values > 1, attr, NULL) AS best_attr, gain_ratio
    FROM scores WHERE attr_rank = 1"""

MONTHLY_ATTRIBUTE_SCORES = f"""{_WITH_MONTHLY_SCORES}
    SELECT s.grp AS filed_month, s.attr, s.n_rows, s.gain_ratio, s.attr_rank,
           earlier.attr_rank AS previous_rank
    FROM scores s
    LEFT JOIN scores earlier ON earlier.attr = s.attr AND earlier.grp + INTERVAL 1 MONTH = s.grp"""
