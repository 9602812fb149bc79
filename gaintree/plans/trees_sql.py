"""DuckDB reference queries used to cross-check the results of the plans in :mod:`.trees`."""

from gaintree.plans.catalog import CATEGORICAL

_DEPTHS = range(len(CATEGORICAL) + 1)

_LEVELS = ",".join(f"""
    scores_{depth} AS (
        SELECT steps, attr, entropy(v[attr + 1]) AS split_info,
               entropy(y) + split_info - entropy((v[attr + 1], y)) AS gain,
               if(gain < 1e-12, 0, gain) / split_info AS gain_ratio
        FROM (SELECT *, unnest(range(len(v)))::INT AS attr FROM rows_{depth})
        GROUP BY steps, attr HAVING min(y) < max(y) AND min(v[attr + 1]) < max(v[attr + 1])),
    splits_{depth} AS MATERIALIZED (
        SELECT steps, attr, gain_ratio FROM scores_{depth}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY steps ORDER BY round(gain_ratio, 9) DESC, attr DESC)),
    rows_{depth + 1} AS MATERIALIZED (
        SELECT list_append(steps, attr || '=' || v[attr + 1]) AS steps, v, y
        FROM rows_{depth} JOIN splits_{depth} USING (steps))""" for depth in _DEPTHS)

FIT_TREE = f"""
    WITH rows_0 AS MATERIALIZED (
        SELECT []::VARCHAR[] AS steps, [coalesce(x, '?') FOR x IN [{", ".join(CATEGORICAL)}]] AS v,
               outcome AS y
        FROM claims WHERE outcome IS NOT NULL),
    {_LEVELS},
    visits AS ({" UNION ALL ".join(f"FROM rows_{depth}" for depth in _DEPTHS)}),
    splits AS ({" UNION ALL ".join(f"FROM splits_{depth}" for depth in _DEPTHS)}),
    nodes AS (
        SELECT steps, first(y ORDER BY n DESC, y) AS label, sum(n)::BIGINT AS n_rows,
               max(n) AS n_label
        FROM (SELECT steps, y, count(*) AS n FROM visits GROUP BY ALL) GROUP BY steps)
    SELECT coalesce(array_to_string(steps, ':'), '') AS path, len(steps)::INT AS depth,
           attr AS split_attr, gain_ratio, label, n_rows, n_label,
           CASE WHEN attr IS NOT NULL THEN NULL
                WHEN n_label = n_rows THEN 'pure'
                WHEN depth = {len(CATEGORICAL)} THEN 'exhausted'
                ELSE 'no_split' END AS stop
    FROM nodes LEFT JOIN splits USING (steps)"""

WRITE_RULES = (
    f"SELECT path || ':' || label AS rule FROM ({FIT_TREE}) WHERE stop IS NOT NULL"
)
