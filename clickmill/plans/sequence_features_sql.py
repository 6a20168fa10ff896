"""DuckDB SQL equivalents of the order-dependent features."""

from clickmill.plans.shared_sql import CLICKS_CTE, next_gap, window_rate_sql

_PRECEDING_ROWS_FRAME = (
    "ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

COARSE_RUNNING_COUNTS = f"""
WITH {CLICKS_CTE}
SELECT is_test, seq,
       count(*) OVER (PARTITION BY device {_PRECEDING_ROWS_FRAME}) AS device_earlier,
       count(*) OVER (PARTITION BY app {_PRECEDING_ROWS_FRAME}) AS app_earlier,
       count(*) OVER (PARTITION BY app, channel {_PRECEDING_ROWS_FRAME}) AS app_channel_earlier
FROM clicks"""

COARSE_NEXT_CLICK = f"""
WITH {CLICKS_CTE}
SELECT is_test, seq, {next_gap("ip")} AS ip_nextclick, {next_gap("channel")} AS channel_nextclick,
       {next_gap("device, os")} AS device_os_nextclick
FROM clicks"""

PAST_ONLY_FEATURES = f"""
WITH {CLICKS_CTE}
SELECT is_test, seq,
       count(*) OVER (PARTITION BY ip, day, hour {_PRECEDING_ROWS_FRAME}) AS past_ip_tcount,
       count(DISTINCT app) OVER (PARTITION BY ip {_PRECEDING_ROWS_FRAME}) AS past_ip_apps,
       count(DISTINCT channel) OVER (PARTITION BY app {_PRECEDING_ROWS_FRAME}) AS past_app_channels,
       var_samp(hour) OVER (PARTITION BY ip, app, os {_PRECEDING_ROWS_FRAME}) AS past_ip_app_os_var,
       {window_rate_sql(f"PARTITION BY ip {_PRECEDING_ROWS_FRAME}")} AS past_ip_rate,
       {window_rate_sql(f"PARTITION BY app {_PRECEDING_ROWS_FRAME}")} AS past_app_rate
FROM clicks"""

TIME_ORDERED_CLICK_GAPS = f"""
WITH {CLICKS_CTE},
filed AS (SELECT *, lead(row_id) OVER (PARTITION BY ip, app, device, os ORDER BY row_id) AS next_in_file FROM clicks)
SELECT is_test, seq, second - lag(second) OVER timed AS prev_gap, lead(second) OVER timed - second AS next_gap,
       lead(row_id) OVER timed IS DISTINCT FROM next_in_file AS reordered
FROM filed WHERE click_time IS NOT NULL
WINDOW timed AS (PARTITION BY ip, app, device, os ORDER BY click_time, row_id)
UNION ALL
SELECT is_test, seq, NULL, NULL, NULL FROM clicks WHERE click_time IS NULL"""

SLIDING_CLICK_COUNTS = f"""
WITH {CLICKS_CTE}
SELECT is_test, seq,
       count(*) OVER (PARTITION BY ip ORDER BY second RANGE BETWEEN 59 PRECEDING AND CURRENT ROW) AS last_minute,
       count(*) OVER (PARTITION BY ip ORDER BY second RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW) AS last_hour,
       count(*) OVER (PARTITION BY ip ORDER BY second RANGE BETWEEN 1 FOLLOWING AND 3600 FOLLOWING) AS next_hour
FROM clicks WHERE click_time IS NOT NULL
UNION ALL
SELECT is_test, seq, NULL, NULL, NULL FROM clicks WHERE click_time IS NULL"""

CLICK_BURSTS = f"""
WITH {CLICKS_CTE},
pauses AS (
    SELECT *, second - lag(second) OVER (PARTITION BY ip, device, os ORDER BY second) AS pause
    FROM clicks WHERE click_time IS NOT NULL
),
bursts AS (SELECT *, count(*) FILTER (pause > 60) OVER (PARTITION BY ip, device, os ORDER BY second) AS no FROM pauses)
SELECT ip, device, os, make_timestamp(min(second) * 1000000) AS start_time,
       make_timestamp(max(second) * 1000000) AS end_time, count(*) AS clicks, count(DISTINCT app) AS apps,
       count(DISTINCT channel) AS channels, count(*) FILTER (is_attributed = 1) AS positives
FROM bursts GROUP BY ip, device, os, no"""
