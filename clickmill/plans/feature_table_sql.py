"""DuckDB SQL equivalents of the feature tables."""

from clickmill.plans.shared_sql import (
    CLICKS_CTE,
    CLICKS_AND_FEATURES_CTES,
    NUMERIC_PREDICTORS,
    PLAIN_PREDICTORS,
    next_gap,
    unpivot_sql,
)

COMBINED_CLICK_LOG = f"""
WITH {CLICKS_CTE}
SELECT row_id, split, is_test, seq, click_id, ip, app, device, os, channel, click_time, is_attributed, hour, day,
       second AS epoch_second
FROM clicks"""

CLICK_FEATURES = f"""
WITH {CLICKS_AND_FEATURES_CTES}
SELECT row_id, is_test, click_id, ip, app, device, os, channel, is_attributed, hour, day,
       x0, x1, x2, x3, x4, x5, x6, x7, x8, ip_tcount, ip_app_count, ip_app_os_count,
       ip_tchan_count, ip_app_os_var, ip_app_channel_var_day, ip_app_channel_mean_hour,
       ip_attributed_rate, app_attributed_rate, device_attributed_rate, os_attributed_rate, channel_attributed_rate,
       nextclick, nextclick_shift
FROM features"""

COMPACT_FEATURE_TABLE = f"""
WITH {CLICKS_AND_FEATURES_CTES}
SELECT row_id, (x0 & 255)::SMALLINT AS x0, (x2 & 255)::SMALLINT AS x2, (x3 & 255)::SMALLINT AS x3,
       (x4 & 255)::SMALLINT AS x4, (x5 & 65535)::INT AS x5, (ip_tcount & 65535)::INT AS ip_tcount,
       (ip_app_count & 65535)::INT AS ip_app_count, (ip_app_os_count & 65535)::INT AS ip_app_os_count,
       x1 & 4294967295 AS x1, x6 & 4294967295 AS x6, x7 & 4294967295 AS x7, x8 & 4294967295 AS x8,
       ip_tchan_count::FLOAT AS ip_tchan_count, ip_app_os_var::FLOAT AS ip_app_os_var,
       ip_app_channel_var_day::FLOAT AS ip_app_channel_var_day,
       ip_app_channel_mean_hour::FLOAT AS ip_app_channel_mean_hour,
       nextclick::FLOAT AS nextclick, nextclick_shift::FLOAT AS nextclick_shift,
       greatest(f.x0, f.x2, f.x3, f.x4) > 255
           OR greatest(f.x5, f.ip_tcount, f.ip_app_count, f.ip_app_os_count) > 65535
           OR greatest(f.x1, f.x6, f.x7, f.x8) > 4294967295 AS wrapped
FROM features f"""

FEATURE_OVERFLOW_REPORT = f"""
WITH {CLICKS_AND_FEATURES_CTES}
SELECT feature, max(value) AS max_value, type_limit, count(*) FILTER (value > type_limit) AS overflow_rows
FROM (
    SELECT *, CASE WHEN feature IN ('x0', 'x2', 'x3', 'x4') THEN 255
                   WHEN feature IN ('x5', 'ip_tcount', 'ip_app_count', 'ip_app_os_count') THEN 65535
                   WHEN feature IN ('x1', 'x6', 'x7', 'x8') THEN 4294967295 END AS type_limit
    FROM {unpivot_sql("features", NUMERIC_PREDICTORS[2:], "feature", "value", "DOUBLE")}
) GROUP BY feature, type_limit"""

NEXT_CLICK_CACHE = f"""
WITH {CLICKS_CTE}
SELECT row_id, ip, app, device, os, {next_gap("ip, app, device, os")} AS nextclick, true AS from_cache FROM clicks"""

_PREDICTORS = [*NUMERIC_PREDICTORS[:2], *PLAIN_PREDICTORS, *NUMERIC_PREDICTORS[2:]]

TRAINING_MATRIX = f"""
WITH {CLICKS_AND_FEATURES_CTES}
SELECT row_id, split, is_attributed AS label, (CASE is_attributed WHEN 1 THEN 200 WHEN 0 THEN 1 END)::DOUBLE AS weight,
       {", ".join(f"{name}::DOUBLE AS {name}" for name in _PREDICTORS)}
FROM features"""

CATEGORY_VOCABULARY = f"""
WITH {CLICKS_CTE}
SELECT *, (CASE WHEN train_rows = 0 THEN 99 ELSE least(98,
           row_number() OVER (PARTITION BY feature ORDER BY train_rows DESC, feature_value) - 1) END)::INT AS bin_no
FROM (
    SELECT feature, feature_value,
           count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split <> 'train') AS other_rows
    FROM {unpivot_sql("clicks", PLAIN_PREDICTORS, "feature", "feature_value", "INT")}
    WHERE feature_value IS NOT NULL GROUP BY ALL
)"""
