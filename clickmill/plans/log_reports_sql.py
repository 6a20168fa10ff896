"""DuckDB SQL equivalents of the log reports."""

from clickmill.plans.shared_sql import (
    CLICKS_CTE,
    GROUP_RATE,
    KEY_COLUMNS,
    LABEL_COUNTS,
    next_gap,
    unpivot_sql,
)

LOG_COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT 'train' AS log_name, column_name, value
    FROM {unpivot_sql("train_log", [*KEY_COLUMNS, "is_attributed"], "column_name", "value", "BIGINT")}
    UNION ALL
    SELECT 'test', column_name, value FROM {unpivot_sql("test_log", [*KEY_COLUMNS, "click_id"], "column_name", "value", "BIGINT")}
),
counted AS (
    SELECT *, count(value) OVER (PARTITION BY log_name, column_name, value) AS copies,
           CASE WHEN column_name IN ('ip', 'click_id') THEN 4294967295
                WHEN column_name = 'is_attributed' THEN 1 ELSE 65535 END AS highest
    FROM cells
)
SELECT log_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_rows,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value,
       count(*) FILTER (value < 0 OR value > highest) AS out_of_range_rows,
       first(value ORDER BY copies DESC, value) AS top_value, max(copies) AS top_rows
FROM counted GROUP BY ALL"""

LOG_ORDER_AUDIT = f"""
WITH {CLICKS_CTE},
audited AS (
    SELECT *, greatest(0, max(second) OVER (PARTITION BY is_test ORDER BY seq) - second) AS lateness,
           row_number() OVER (PARTITION BY is_test, ip, app, device, os, channel, click_time ORDER BY seq) AS copy_no
    FROM clicks
)
SELECT CASE WHEN is_test THEN 'test' ELSE 'train' END AS log_name, date_trunc('hour', click_time) AS hour_start,
       count(*) AS clicks, count(*) FILTER (lateness > 0) AS late_clicks, max(lateness) AS max_lateness,
       count(*) FILTER (copy_no > 1) AS repeated_clicks
FROM audited GROUP BY ALL"""

HOLDOUT_SPLIT_REPORT = f"""
WITH {CLICKS_CTE}
SELECT scheme, split, count(*) AS row_count, {LABEL_COUNTS}, min(seq) AS first_seq, max(seq) AS last_seq,
       min(click_time) AS min_time, max(click_time) AS max_time
FROM (SELECT 'tail' AS scheme, * FROM clicks UNION ALL SELECT 'head', * REPLACE (head_split AS split) FROM clicks)
GROUP BY ALL"""

TRAIN_TEST_DRIFT = f"""
WITH {CLICKS_CTE},
counts AS (
    SELECT column_name, count(*) FILTER (NOT is_test) AS in_train, count(*) FILTER (is_test) AS in_test
    FROM {unpivot_sql("clicks", [*KEY_COLUMNS, "hour", "day"], "column_name", "value", "BIGINT")} GROUP BY column_name, value
)
SELECT column_name, count(*) FILTER (in_train > 0) AS train_values, count(*) FILTER (in_test > 0) AS test_values,
       count(*) FILTER (in_train = 0) AS unseen_values,
       coalesce(sum(in_test) FILTER (in_train = 0), 0)::BIGINT AS unseen_rows,
       sum(abs(in_train / (SELECT nullif(count(*), 0) FROM train_log)
               - in_test / (SELECT nullif(count(*), 0) FROM test_log))) / 2 AS distance
FROM counts GROUP BY column_name"""

SUSPICIOUS_IPS = f"""
WITH addresses AS (
    SELECT ip, count(*) AS clicks, {LABEL_COUNTS}, count(DISTINCT app) AS apps, count(DISTINCT channel) AS channels,
           count(DISTINCT device) AS devices, max(in_hour) AS peak_hour_clicks, labelled / (positives + 1) AS suspicion
    FROM (SELECT *, count(click_time) OVER (PARTITION BY ip, date_trunc('hour', click_time)) AS in_hour FROM train_log)
    WHERE ip IS NOT NULL GROUP BY ip
)
SELECT ip, (row_number() OVER (ORDER BY suspicion DESC, ip))::INT AS suspicion_rank, suspicion,
       clicks, labelled, positives, apps, channels, devices, peak_hour_clicks
FROM addresses QUALIFY suspicion_rank <= 100"""

CHANNEL_TRAFFIC_REPORT = f"""
WITH {CLICKS_CTE}
SELECT channel, click_time::DATE AS click_date, count(*) AS clicks, count(DISTINCT ip) AS ips,
       max(from_ip) AS top_ip_clicks, count(*) FILTER (gap IN (0, 1)) AS rapid_clicks, {LABEL_COUNTS},
       {GROUP_RATE} AS rate
FROM (
    SELECT *, {next_gap("ip, app, device, os")} AS gap,
           count(ip) OVER (PARTITION BY channel, click_time::DATE, ip) AS from_ip
    FROM clicks
) GROUP BY channel, click_date"""
