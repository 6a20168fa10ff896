"""DuckDB SQL equivalents of the saved-model scoring jobs."""

from clickmill.plans.shared_sql import (
    CLICKS_CTE,
    CLICKS_AND_FEATURES_CTES,
    build_scoring_ctes,
)

SAVED_MODEL_SCORES = f"""
WITH RECURSIVE {CLICKS_AND_FEATURES_CTES}, {build_scoring_ctes("SELECT * FROM features WHERE is_test", "'plain', 'full'")}
SELECT model_name, click_id, margin, score FROM scored"""

SUBMISSION_EXPORT = f"""
WITH RECURSIVE {CLICKS_CTE}, {build_scoring_ctes("SELECT * FROM clicks WHERE is_test", "'plain'")}
SELECT model_name, click_id, row_number() OVER (PARTITION BY model_name ORDER BY seq) AS line_no,
       printf('%.9f', score) AS score_text
FROM scored"""

BLENDED_SUBMISSION = f"""
WITH RECURSIVE {CLICKS_AND_FEATURES_CTES}, {build_scoring_ctes("SELECT * FROM features WHERE split <> 'train'", "'plain', 'full'")},
shares AS (
    SELECT *, (rank() OVER ranking - 1 + count(*) OVER (PARTITION BY model_name, split, margin) / 2)
              / count(*) OVER (PARTITION BY model_name, split) AS share
    FROM scored WINDOW ranking AS (PARTITION BY model_name, split ORDER BY margin)
)
SELECT split, seq, click_id, is_attributed, avg(share) AS blend_score FROM shares GROUP BY ALL"""
