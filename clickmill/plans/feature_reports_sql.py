"""DuckDB SQL equivalents of the feature reports."""

from itertools import combinations

from clickmill.plans.shared_sql import (
    CLICKS_CTE,
    CLICKS_AND_FEATURES_CTES,
    KEY_COLUMNS,
    NUMERIC_PREDICTORS,
    RATE_COLUMNS,
    auc,
    unpivot_sql,
)

_GROUP_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{'_'.join(keys)}' AS key_set, is_attributed, count(*) OVER grouped AS size,"
    f" row_number() OVER grouped = 1 AS is_first FROM clicks WINDOW grouped AS (PARTITION BY {', '.join(keys)})"
    for num_keys in range(1, 6)
    for keys in combinations(KEY_COLUMNS, num_keys)
)

GROUPING_SEARCH = f"""
WITH {CLICKS_CTE}, sized AS ({_GROUP_SIZES_SQL})
SELECT shapes.*, auc
FROM (
    SELECT key_set, count(*) FILTER (is_first) AS group_count, count(*) FILTER (size = 1) AS single_groups,
           max(size) AS largest_group
    FROM sized GROUP BY key_set
) shapes LEFT JOIN ({auc("sized", "key_set", "size")}) USING (key_set)"""

PREDICTOR_AUC_SCREEN = f"""
WITH {CLICKS_AND_FEATURES_CTES},
cells AS (
    SELECT feature, split, value, is_attributed
    FROM {unpivot_sql("features", [*NUMERIC_PREDICTORS, *RATE_COLUMNS], "feature", "value", "FLOAT")}
    WHERE is_attributed IS NOT NULL
)
SELECT sizes.*, auc
FROM (SELECT feature, split, count(*) - count(value) AS null_rows, count(value) AS used_rows FROM cells GROUP BY ALL)
    sizes LEFT JOIN ({auc("cells", "feature, split", "value")}) USING (feature, split)"""

_PAIR_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS pair_rows,"
    f" CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation"
    f" FROM features WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a, b in combinations(sorted(NUMERIC_PREDICTORS), 2)
)

PREDICTOR_CORRELATIONS = f"WITH {CLICKS_AND_FEATURES_CTES} {_PAIR_CORRELATIONS_SQL}"
