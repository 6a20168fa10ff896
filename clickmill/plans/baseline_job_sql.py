"""DuckDB SQL reference query for the baseline feature table."""

from clickmill.plans.shared_sql import CLICKS_CTE

HOURLY_BASELINE_FEATURES = f"""
WITH {CLICKS_CTE}
SELECT head_split AS split, seq, app, device, os, channel, hour, day,
       count(channel) OVER (PARTITION BY is_test, ip, day, hour) AS n_channels, is_attributed
FROM clicks"""
