"""DuckDB SQL equivalents of the model evaluation reports."""

from clickmill.plans.shared_sql import (
    CLICKS_CTE,
    CLICKS_AND_FEATURES_CTES,
    auc,
    unpivot_sql,
    build_scoring_ctes,
)

_LABELLED_FILTER = "WHERE is_attributed IS NOT NULL"
_PLAIN_SCORES_CTE = f"""WITH RECURSIVE {CLICKS_CTE}, {build_scoring_ctes(f"SELECT * FROM clicks {_LABELLED_FILTER}", "'plain'")}"""

SAVED_MODEL_AUC = f"""
WITH RECURSIVE {CLICKS_AND_FEATURES_CTES}, {build_scoring_ctes(f"SELECT * FROM features {_LABELLED_FILTER}", "'plain', 'full'")}
{auc("scored", "model_name, split", "margin")}"""

EVAL_HISTORY = f"""
WITH RECURSIVE {CLICKS_AND_FEATURES_CTES}, {build_scoring_ctes(f"SELECT * FROM features {_LABELLED_FILTER}", "'full'")}
SELECT model_name, split, iteration, auc FROM ({auc("staged", "model_name, split, iteration", "margin")})"""

EARLY_STOPPING_ROUNDS = f"""
WITH RECURSIVE {CLICKS_AND_FEATURES_CTES}, {build_scoring_ctes("SELECT * FROM features WHERE split = 'valid'", "'plain', 'full'")},
curves AS ({auc("staged", "model_name, iteration", "margin")}),
bests AS (
    SELECT now.model_name, now.iteration, max(past.auc) AS best_auc,
           first(past.iteration ORDER BY past.auc DESC, past.iteration) AS best_iteration
    FROM curves now JOIN curves past ON past.model_name = now.model_name AND past.iteration <= now.iteration
    WHERE now.auc IS NOT NULL GROUP BY ALL
),
cases AS (SELECT model_name, unnest([10, 20, 30]) AS patience FROM models SEMI JOIN model_nodes USING (model_name))
SELECT model_name, patience, iteration - best_iteration >= patience AS stopped, iteration AS stop_iteration,
       best_iteration, best_auc
FROM cases LEFT JOIN bests USING (model_name)
QUALIFY row_number() OVER (
    PARTITION BY model_name, patience ORDER BY CASE WHEN stopped THEN iteration END NULLS LAST, iteration DESC) = 1"""

CUSTOM_METRIC_HISTORY = f"""
WITH RECURSIVE {CLICKS_CTE}, {build_scoring_ctes(f"SELECT * FROM clicks {_LABELLED_FILTER} AND split = 'valid'", "'plain'")},
losses AS (
    SELECT *, 1 / (1 + exp(-margin)) AS p, CASE WHEN is_attributed = 1 THEN -ln(p) ELSE -ln(1 - p) END AS loss,
           CASE WHEN is_attributed = 1 THEN 200 ELSE 1 END AS weight
    FROM staged
),
means AS (
    SELECT model_name, iteration, avg(loss) AS log_loss, sum(weight * loss) / sum(weight) AS weighted_log_loss,
           avg((p - is_attributed) ** 2) AS brier
    FROM losses GROUP BY ALL
)
SELECT model_name, iteration, metric, metric_value
FROM {unpivot_sql("means", ["log_loss", "weighted_log_loss", "brier"], "metric", "metric_value", "DOUBLE")}"""

SPLIT_IMPORTANCE = """
SELECT model_name, feature, count(*) AS splits, sum(gain) AS total_gain,
       splits / sum(splits) OVER (PARTITION BY model_name) AS split_share,
       (row_number() OVER (PARTITION BY model_name ORDER BY splits DESC, feature))::INT AS importance_rank
FROM model_nodes JOIN saved_models USING (model_name)
WHERE tree_no <= use_rounds AND feature IS NOT NULL
GROUP BY model_name, feature QUALIFY importance_rank <= 100"""

SCORE_CONTRIBUTIONS = f"""
WITH RECURSIVE {CLICKS_AND_FEATURES_CTES}, {build_scoring_ctes("SELECT * FROM features WHERE is_test", "'full'")},
steps AS (
    SELECT *, lead(node_value) OVER (PARTITION BY model_name, tree_no, row_id ORDER BY node_no) - node_value AS credit
    FROM visits JOIN models USING (model_name) WHERE tree_no <= use_rounds
),
per_click AS (SELECT model_name, feature, row_id, sum(credit) AS total FROM steps GROUP BY ALL)
SELECT model_name, feature, count(*) AS clicks_reached,
       sum(total) / (SELECT count(*) FROM test_log) AS mean_contribution,
       sum(abs(total)) / (SELECT count(*) FROM test_log) AS mean_abs_contribution
FROM per_click WHERE feature IS NOT NULL GROUP BY model_name, feature"""

_SEGMENTS_SUBQUERY = unpivot_sql(
    "scored",
    ["app", "channel", "device", "hour"],
    "segment_name",
    "segment_value",
    "INT",
)

SEGMENT_AUC = f"""{_PLAIN_SCORES_CTE} {auc(_SEGMENTS_SUBQUERY, "model_name, segment_name, segment_value", "margin")}"""

SCORE_GAINS_TABLE = f"""{_PLAIN_SCORES_CTE},
ranked AS (
    SELECT *, (1 + 10 * (rank() OVER (PARTITION BY model_name ORDER BY margin DESC) - 1)
               // count(*) OVER (PARTITION BY model_name))::INT AS decile
    FROM scored
)
SELECT model_name, decile, count(*) AS clicks, count(*) FILTER (is_attributed = 1) AS positives,
       avg(score) AS mean_score, positives / count(*) AS conversion_rate,
       sum(positives) OVER (PARTITION BY model_name ORDER BY decile)
           / nullif(sum(positives) OVER (PARTITION BY model_name), 0) AS captured_share
FROM ranked GROUP BY model_name, decile"""

ROC_OPERATING_POINTS = f"""{_PLAIN_SCORES_CTE},
cutoffs AS (
    SELECT DISTINCT model_name, margin AS cutoff_margin,
           count(*) FILTER (is_attributed = 1) OVER passing AS true_positives,
           count(*) FILTER (is_attributed = 0) OVER passing AS false_positives,
           count(*) FILTER (is_attributed = 1) OVER (PARTITION BY model_name) AS positives,
           count(*) FILTER (is_attributed = 0) OVER (PARTITION BY model_name) AS negatives
    FROM scored WINDOW passing AS (PARTITION BY model_name ORDER BY margin DESC)
)
SELECT model_name, target_percent, cutoff_margin, true_positives, false_positives,
       true_positives / positives AS recall, false_positives / nullif(negatives, 0) AS false_positive_rate
FROM (SELECT *, unnest([50, 80, 90, 95, 99]) AS target_percent FROM cutoffs)
WHERE positives > 0 AND 100 * true_positives >= target_percent * positives
QUALIFY row_number() OVER (PARTITION BY model_name, target_percent ORDER BY cutoff_margin DESC) = 1"""
