"""DuckDB SQL that fully recomputes the corrected log and its statistics."""

from clickmill.plans.shared_sql import (
    CORRECTED_LOG_CTE,
    GROUP_RATE,
    KEY_COLUMNS,
    LABEL_COUNTS,
)

_COMPARED_COLUMNS = [*KEY_COLUMNS, "click_time", "is_attributed"]
_ROW_CHANGED_CONDITION = " OR ".join(
    f"now.{name} IS DISTINCT FROM was.{name}" for name in _COMPARED_COLUMNS
)

MERGE_LOG_UPDATES = f"""
WITH {CORRECTED_LOG_CTE}
SELECT now.*, CASE WHEN was.seq IS NULL THEN 'inserted' WHEN {_ROW_CHANGED_CONDITION} THEN 'changed' ELSE 'kept' END AS outcome
FROM corrected now LEFT JOIN train_log was ON was.seq = now.seq"""

CORRECTED_LOG_EXPORT = f"""
WITH {CORRECTED_LOG_CTE}
SELECT row_number() OVER (ORDER BY seq) - 1 AS row_id, *, NULL::VARCHAR AS reason FROM corrected"""

REFRESH_GROUP_STATS = f"""
WITH {CORRECTED_LOG_CTE}
SELECT ip, app, count(*) AS clicks, count(DISTINCT os) AS os_values, {LABEL_COUNTS},
       avg(hour(click_time)) AS hour_mean, var_samp(hour(click_time)) AS hour_var, {GROUP_RATE} AS rate
FROM corrected GROUP BY ip, app"""
