"""DuckDB SQL equivalents of the additional group statistics."""

from clickmill.plans.shared_sql import (
    CLICKS_CTE,
    GROUP_RATE,
    KEY_COLUMNS,
    LABEL_COUNTS,
    rate,
    window_rate_sql,
    unpivot_sql,
)


def _out_of_fold_agg_sql(agg_func: str, key: str) -> str:
    total_sql, in_fold_sql = (
        f"{agg_func}(is_attributed) OVER (PARTITION BY {keys})"
        for keys in (key, f"{key}, fold")
    )
    return f"({total_sql} - coalesce({in_fold_sql}, 0))"


COARSE_GROUP_COUNTS = f"""
WITH {CLICKS_CTE}
SELECT is_test, seq,
       count(*) OVER (PARTITION BY app, channel) AS app_channel_count,
       count(*) OVER (PARTITION BY device, os) AS device_os_count,
       count(*) OVER (PARTITION BY channel, day, hour) AS channel_tcount,
       count(is_attributed) OVER (PARTITION BY app) AS app_label_count
FROM clicks"""

AUDIENCE_SIZE_FEATURES = f"""
WITH {CLICKS_CTE}
SELECT is_test, seq,
       count(DISTINCT ip) OVER (PARTITION BY app) AS app_ips,
       count(DISTINCT ip) OVER (PARTITION BY channel) AS channel_ips,
       count(DISTINCT ip) OVER (PARTITION BY device, os) AS device_os_ips,
       count(DISTINCT ip) OVER (PARTITION BY app, day, hour) AS app_hour_ips
FROM clicks"""

COARSE_MEAN_VARIANCE = f"""
WITH {CLICKS_CTE}
SELECT is_test, seq, avg(hour) OVER pair AS hour_mean, var_samp(hour) OVER pair AS hour_var,
       avg(gap) OVER pair AS gap_mean, var_samp(gap) OVER pair AS gap_var
FROM (SELECT *, lead(second) OVER (PARTITION BY ip, app, device, os ORDER BY row_id) - second AS gap FROM clicks)
WINDOW pair AS (PARTITION BY app, channel)"""

MULTI_KEY_ATTRIBUTED_RATES = f"""
WITH {CLICKS_CTE}
SELECT is_test, seq,
       {window_rate_sql("PARTITION BY ip, app")} AS ip_app_attributed_rate,
       {window_rate_sql("PARTITION BY app, channel")} AS app_channel_attributed_rate,
       {window_rate_sql("PARTITION BY ip, device, os")} AS ip_device_os_attributed_rate
FROM clicks"""

HOLDOUT_SAFE_RATES = f"""
WITH {CLICKS_CTE}
SELECT * FROM (
    SELECT split, seq, {", ".join(window_rate_sql(f"PARTITION BY {key}") + f" AS {key}_attributed_rate" for key in KEY_COLUMNS)}
    FROM (SELECT * REPLACE (CASE WHEN split = 'train' THEN is_attributed END AS is_attributed) FROM clicks)
) WHERE split <> 'train'"""

_OUT_OF_FOLD_RATE_EXPRS = ", ".join(
    f"{rate(_out_of_fold_agg_sql('sum', key), _out_of_fold_agg_sql('count', key))} AS {key}_attributed_rate"
    for key in KEY_COLUMNS
)

OUT_OF_FOLD_RATES = f"""
WITH {CLICKS_CTE}, training AS (SELECT * FROM clicks WHERE split = 'train')
SELECT seq, fold, {_OUT_OF_FOLD_RATE_EXPRS}
FROM (SELECT *, (5 * row_id // (SELECT count(*) FROM training))::INT AS fold FROM training)"""

ATTRIBUTED_RATE_TABLES = f"""
WITH {CLICKS_CTE}
SELECT key_name, key_value, count(*) AS clicks, {LABEL_COUNTS},
       CASE WHEN labelled > 0 THEN least(1, ln(labelled) / ln(100000)) END AS confidence, {GROUP_RATE} AS rate
FROM {unpivot_sql("clicks", KEY_COLUMNS, "key_name", "key_value", "BIGINT")} GROUP BY key_name, key_value"""
