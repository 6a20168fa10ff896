"""DuckDB SQL equivalents of the CSV ingestion plans."""

from clickmill.plans.shared_sql import build_csv_validation_ctes

INGEST_TRAIN_CSV = f"""
WITH {build_csv_validation_ctes("train")}
SELECT row_id, file_name, line_no, ip, app, device, os, channel, click_time, is_attributed FROM train_rows"""

INGEST_TEST_CSV = f"""
WITH {build_csv_validation_ctes("test")}
SELECT row_id, file_name, line_no, click_id, ip, app, device, os, channel, click_time,
       count(*) OVER (PARTITION BY click_id) > 1 AS id_repeated
FROM test_rows"""

CSV_QUARANTINE = f"""
WITH {build_csv_validation_ctes("train")}, {build_csv_validation_ctes("test")}
SELECT 'train' AS log_name, file_name, line_no, reason, line_text FROM train_lines WHERE reason IS NOT NULL
UNION ALL
SELECT 'test', file_name, line_no, reason, line_text FROM test_lines WHERE reason IS NOT NULL"""

CSV_ROW_RANGE = f"""
WITH {build_csv_validation_ctes("train")},
size AS (SELECT count(*) AS n FROM train_rows),
ranges AS (
    SELECT 'chunk' AS range_name, greatest(n * 109903890 // 184903890 - 1, 0) AS first_id,
           n * 25000000 // 184903890 AS length FROM size
    UNION ALL
    SELECT 'tail', greatest(n * 140000000 // 184903890 - 1, 0), n FROM size
)
SELECT range_name, row_id - first_id AS range_pos, row_id, ip, app, device, os, channel, click_time, is_attributed
FROM ranges JOIN train_rows ON row_id >= first_id AND row_id < first_id + length"""
