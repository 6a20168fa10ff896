"""DuckDB SQL that fully recomputes test scores before and after the log updates."""

from clickmill.plans.shared_sql import (
    CORRECTED_LOG_CTE,
    FEATURES_CTE,
    build_clicks_cte,
    build_scoring_ctes,
)


def _scores_subquery(labelled_log: str) -> str:
    scoring_ctes = build_scoring_ctes("SELECT * FROM features WHERE is_test", "'full'")
    return f"(WITH RECURSIVE {build_clicks_cte(labelled_log)}, {FEATURES_CTE}, {scoring_ctes} SELECT * FROM scored)"


RESCORE_AFTER_UPDATES = f"""
WITH {CORRECTED_LOG_CTE}
SELECT model_name, seq, now.click_id, was.margin AS old_margin, now.margin, now.score,
       abs(now.margin - was.margin) > 1e-9 AS revised
FROM {_scores_subquery("train_log")} was JOIN {_scores_subquery("corrected")} now USING (model_name, seq)"""
