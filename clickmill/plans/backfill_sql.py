"""DuckDB SQL reference query for the daily features."""

from clickmill.plans.shared_sql import CLICKS_CTE

DAILY_FEATURE_BACKFILL = f"""
WITH {CLICKS_CTE}
SELECT is_test, seq, click_date,
       count(*) OVER (PARTITION BY ip, click_date, hour) AS hour_clicks,
       count(DISTINCT hour) OVER (PARTITION BY ip, click_date) AS active_hours,
       var_samp(hour) OVER (PARTITION BY ip, click_date, channel) AS channel_hour_var
FROM (SELECT *, click_time::DATE AS click_date FROM clicks)"""
