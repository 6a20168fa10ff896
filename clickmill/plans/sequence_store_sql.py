"""DuckDB SQL that derives an append's change set by diffing two full computations."""

from clickmill.plans.shared_sql import CLICKS_AND_FEATURES_CTES, next_gap

APPEND_NEXT_CLICK = f"""
WITH {CLICKS_AND_FEATURES_CTES},
earlier AS (
    SELECT *, lag(old_gap) OVER (ORDER BY row_id) AS old_shift
    FROM (SELECT row_id, {next_gap("ip, app, device, os")} AS old_gap FROM clicks WHERE NOT is_test)
)
SELECT row_id, CASE WHEN is_test THEN 'inserted' ELSE 'updated' END AS outcome, x1, x7, nextclick, nextclick_shift
FROM features LEFT JOIN earlier USING (row_id)
WHERE is_test OR nextclick IS DISTINCT FROM old_gap OR nextclick_shift IS DISTINCT FROM old_shift"""
