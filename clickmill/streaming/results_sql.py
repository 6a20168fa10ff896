"""DuckDB reference queries for the streaming jobs' output tables after all input has been processed."""

from clickmill.plans.shared_sql import (
    CLICKS_CTE,
    CORRECTED_LOG_CTE,
    GROUP_RATE,
    KEY_COLUMNS,
    LABEL_COUNTS,
    build_csv_validation_ctes,
    next_gap,
    unpivot_sql,
    build_scoring_ctes,
    window_variance_sql,
)

STREAM_CSV_INGEST = f"""
WITH {build_csv_validation_ctes("train")}
SELECT file_name, count(accepted.row_id) AS accepted,
       count(*) FILTER (line_no > 1 AND raw.line_text <> '') - count(accepted.row_id) AS rejected,
       count(*) FILTER (line_no > 1 AND raw.line_text = '') AS empty_lines,
       count(*) FILTER (is_attributed = 1) AS positives, min(click_time) AS min_time, max(click_time) AS max_time
FROM train_csv raw LEFT JOIN train_rows accepted USING (file_name, line_no) GROUP BY file_name"""

STREAM_HOURLY_IP_COUNTS = """
SELECT ip, date_trunc('hour', click_time) AS hour_start, count(*) AS clicks, count(channel) AS n_channels,
       count(*) FILTER (is_attributed = 1) AS positives
FROM train_log WHERE click_time IS NOT NULL GROUP BY ALL"""

STREAM_IP_PROFILES = """
SELECT ip, count(*) AS clicks, count(DISTINCT channel) AS channels, count(DISTINCT app) AS apps,
       count(DISTINCT device) AS devices, avg(hour(click_time)) AS hour_mean,
       var_samp(hour(click_time)) AS hour_var, max(click_time) AS last_time
FROM train_log GROUP BY ip"""

STREAM_SEQUENCE_FEATURES = f"""
WITH {CLICKS_CTE}
SELECT seq, row_number() OVER (PARTITION BY ip, device, os ORDER BY seq) - 1 AS x1,
       row_number() OVER (PARTITION BY ip ORDER BY seq) - 1 AS x7, {next_gap("ip, app, device, os")} AS nextclick
FROM clicks WHERE NOT is_test"""

STREAM_ATTRIBUTED_RATES = f"""
WITH {CORRECTED_LOG_CTE}
SELECT key_name, key_value, count(*) AS clicks, {LABEL_COUNTS}, {GROUP_RATE} AS rate
FROM {unpivot_sql("corrected", KEY_COLUMNS[1:], "key_name", "key_value", "INT")} GROUP BY key_name, key_value"""

STREAM_CLICK_SCORES = f"""
WITH RECURSIVE {CLICKS_CTE}, {build_scoring_ctes("SELECT * FROM clicks WHERE is_test", "'plain'")}
SELECT model_name, click_id, score FROM scored"""


def _running_window_sql(partition_keys: str) -> str:
    return f"PARTITION BY {partition_keys} ORDER BY row_id"


_FEATURES_SO_FAR = f"""
SELECT *,
    count(DISTINCT channel) OVER ({_running_window_sql("ip")}) AS x0,
    count(*) OVER ({_running_window_sql("ip, device, os")}) - 1 AS x1,
    count(DISTINCT hour) OVER ({_running_window_sql("ip, day")}) AS x2,
    count(DISTINCT app) OVER ({_running_window_sql("ip")}) AS x3,
    count(DISTINCT os) OVER ({_running_window_sql("ip, app")}) AS x4,
    count(DISTINCT device) OVER ({_running_window_sql("ip")}) AS x5,
    count(DISTINCT channel) OVER ({_running_window_sql("app")}) AS x6,
    count(*) OVER ({_running_window_sql("ip")}) - 1 AS x7,
    count(DISTINCT app) OVER ({_running_window_sql("ip, device, os")}) AS x8,
    count(*) OVER ({_running_window_sql("ip, day, hour")}) AS ip_tcount,
    count(*) OVER ({_running_window_sql("ip, app")}) AS ip_app_count,
    count(*) OVER ({_running_window_sql("ip, app, os")}) AS ip_app_os_count,
    {window_variance_sql("hour", _running_window_sql("ip, day, channel"))} AS ip_tchan_count,
    {window_variance_sql("hour", _running_window_sql("ip, app, os"))} AS ip_app_os_var,
    {window_variance_sql("day", _running_window_sql("ip, app, channel"))} AS ip_app_channel_var_day,
    avg(hour) OVER ({_running_window_sql("ip, app, channel")}) AS ip_app_channel_mean_hour,
    3000000000 - second AS nextclick,
    CASE WHEN lag(row_id) OVER ({_running_window_sql("ip, app, device, os")}) = row_id - 1 THEN second ELSE 3000000000 END
        - lag(second) OVER (ORDER BY row_id) AS nextclick_shift
FROM clicks QUALIFY is_test"""

STREAM_FULL_MODEL_SCORES = f"""
WITH RECURSIVE {CLICKS_CTE}, {build_scoring_ctes(_FEATURES_SO_FAR, "'full'")}
SELECT model_name, seq, click_id, margin, score FROM scored"""
