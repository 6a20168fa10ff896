"""DuckDB building blocks for the SQL statements of the queries.

The statements say what a query returns as plainly as possible, with global sorts and no care for skew. They
import nothing from the jobs, so that a mistake there cannot hide by being shared.
"""


def rate(positives: str, labelled: str) -> str:
    """The confidence-weighted conversion rate."""
    return f"CASE WHEN {labelled} > 0 THEN {positives} / {labelled} * least(1, ln({labelled}) / ln(100000)) END"


def window_rate_sql(window: str) -> str:
    """The conversion rate of a window of clicks."""
    return rate(
        f"sum(is_attributed) OVER ({window})", f"count(is_attributed) OVER ({window})"
    )


def window_variance_sql(value: str, window: str) -> str:
    """The sample variance of integers, rounded only once."""
    count = f"count({value}) OVER ({window})"
    total = f"sum({value}) OVER ({window})"
    squares = f"sum({value} * {value}) OVER ({window})"
    return f"({count} * {squares} - {total} * {total}) / nullif({count} * ({count} - 1), 0)"


def next_gap(keys: str) -> str:
    """Seconds to the next click with the same keys in file order."""
    return f"lead(second, 1, 3000000000) OVER (PARTITION BY {keys} ORDER BY row_id) - second"


def auc(rows: str, by: str, score: str) -> str:
    """A query for ``positives``, ``negatives`` and ``auc`` per group."""
    return f"""
    SELECT {by}, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
           sum(pos * (up_to - neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS auc
    FROM (
        SELECT {by}, count(*) FILTER (is_attributed = 1) AS pos, count(*) FILTER (is_attributed = 0) AS neg,
               sum(neg) OVER (PARTITION BY {by} ORDER BY {score}) AS up_to
        FROM {rows} WHERE is_attributed IS NOT NULL AND {score} IS NOT NULL GROUP BY {by}, {score}
    ) GROUP BY {by}"""


LABEL_COUNTS = (
    "count(is_attributed) AS labelled, count(*) FILTER (is_attributed = 1) AS positives"
)
GROUP_RATE = rate("positives", "labelled")


def build_clicks_cte(labelled_log: str) -> str:
    """The common table expression ``clicks``: a labelled log and the test log, numbered and split."""
    return f"""
clicks AS (
    SELECT *, hour(click_time)::INT AS hour, day(click_time)::INT AS day, floor(epoch(click_time))::BIGINT AS second,
           CASE WHEN is_test THEN 'test' WHEN row_id < n - n // 10 THEN 'train' ELSE 'valid' END AS split,
           CASE WHEN is_test THEN 'test' WHEN row_id <= n // 5 THEN 'valid' ELSE 'train' END AS head_split
    FROM (
        SELECT *, row_number() OVER (ORDER BY is_test, seq) - 1 AS row_id, (SELECT count(*) FROM {labelled_log}) AS n
        FROM (SELECT false AS is_test, * FROM {labelled_log} UNION ALL BY NAME SELECT true AS is_test, * FROM test_log)
    )
)"""


CLICKS_CTE = build_clicks_cte("train_log")

FEATURES_CTE = f"""
features AS (
    SELECT *, lag(nextclick) OVER (ORDER BY row_id) AS nextclick_shift
    FROM (
        SELECT *,
            count(DISTINCT channel) OVER (PARTITION BY ip) AS x0,
            row_number() OVER (PARTITION BY ip, device, os ORDER BY row_id) - 1 AS x1,
            count(DISTINCT hour) OVER (PARTITION BY ip, day) AS x2,
            count(DISTINCT app) OVER (PARTITION BY ip) AS x3,
            count(DISTINCT os) OVER (PARTITION BY ip, app) AS x4,
            count(DISTINCT device) OVER (PARTITION BY ip) AS x5,
            count(DISTINCT channel) OVER (PARTITION BY app) AS x6,
            row_number() OVER (PARTITION BY ip ORDER BY row_id) - 1 AS x7,
            count(DISTINCT app) OVER (PARTITION BY ip, device, os) AS x8,
            count(*) OVER (PARTITION BY ip, day, hour) AS ip_tcount,
            count(*) OVER (PARTITION BY ip, app) AS ip_app_count,
            count(*) OVER (PARTITION BY ip, app, os) AS ip_app_os_count,
            {window_variance_sql("hour", "PARTITION BY ip, day, channel")} AS ip_tchan_count,
            {window_variance_sql("hour", "PARTITION BY ip, app, os")} AS ip_app_os_var,
            {window_variance_sql("day", "PARTITION BY ip, app, channel")} AS ip_app_channel_var_day,
            avg(hour) OVER (PARTITION BY ip, app, channel) AS ip_app_channel_mean_hour,
            {window_rate_sql("PARTITION BY ip")} AS ip_attributed_rate,
            {window_rate_sql("PARTITION BY app")} AS app_attributed_rate,
            {window_rate_sql("PARTITION BY device")} AS device_attributed_rate,
            {window_rate_sql("PARTITION BY os")} AS os_attributed_rate,
            {window_rate_sql("PARTITION BY channel")} AS channel_attributed_rate,
            {next_gap("ip, app, device, os")} AS nextclick
        FROM clicks
    )
)"""
CLICKS_AND_FEATURES_CTES = f"{CLICKS_CTE}, {FEATURES_CTE}"

PLAIN_PREDICTORS = "app device os channel hour day".split()
NUMERIC_PREDICTORS = """nextclick nextclick_shift ip_tcount ip_tchan_count ip_app_count ip_app_os_count ip_app_os_var
    ip_app_channel_var_day ip_app_channel_mean_hour x0 x1 x2 x3 x4 x5 x6 x7 x8""".split()
KEY_COLUMNS = "ip app device os channel".split()
RATE_COLUMNS = [f"{key}_attributed_rate" for key in KEY_COLUMNS]


def unpivot_sql(
    rows: str, columns: list[str], name: str, value: str, data_type: str
) -> str:
    """A subquery with a copy of the rows per column, giving that column's ``name`` and ``value``."""
    parts = [
        f"SELECT '{column}' AS {name}, {column}::{data_type} AS {value}, * FROM {rows}"
        for column in columns
    ]
    return f"({' UNION ALL '.join(parts)})"


def _feature_value_sql(columns: list[str]) -> str:
    cases = " ".join(f"WHEN '{column}' THEN r.{column}::DOUBLE" for column in columns)
    return f"CASE node.feature {cases} END"


def build_scoring_ctes(rows: str, recipes: str) -> str:
    """Recursive common table expressions that take the ``rows`` query through the models of the listed recipes.

    ``visits`` has every node on a click's way, ``staged`` its margin after each tree, and ``scored`` its margin
    and score with the trees in use.
    """
    value = _feature_value_sql(PLAIN_PREDICTORS)
    if "full" in recipes:
        value = f"coalesce({value}, CASE WHEN way.recipe = 'full' THEN {_feature_value_sql(NUMERIC_PREDICTORS)} END)"
    return f"""
walkers AS MATERIALIZED ({rows}),
models AS (SELECT * FROM saved_models WHERE recipe IN ({recipes})),
way AS (
    SELECT model_name, recipe, tree_no, row_id, 1::HUGEINT AS node_no
    FROM (SELECT DISTINCT model_name, recipe, tree_no FROM model_nodes JOIN models USING (model_name)), walkers
    UNION ALL
    SELECT model_name, recipe, tree_no, row_id,
           2 * node_no + CASE WHEN {value} IS NULL THEN NOT missing_left
                              WHEN categories IS NULL THEN {value} > threshold
                              ELSE NOT list_contains(categories, {value}) END::INT
    FROM way JOIN model_nodes node USING (model_name, tree_no, node_no) JOIN walkers r USING (row_id)
    WHERE node.feature IS NOT NULL
),
visits AS (
    SELECT model_name, tree_no, row_id, node_no, feature, coalesce(node_value, 0) AS node_value
    FROM way LEFT JOIN model_nodes USING (model_name, tree_no, node_no)
),
staged AS (
    SELECT model_name, tree_no AS iteration, row_id, split, is_attributed,
           sum(node_value) OVER (PARTITION BY model_name, row_id ORDER BY tree_no) AS margin
    FROM visits JOIN walkers USING (row_id) WHERE feature IS NULL
),
scored AS (
    SELECT pairs.*, coalesce(total, 0) AS margin, 1 / (1 + exp(-margin)) AS score
    FROM (SELECT model_name, walkers.* FROM models, walkers) pairs
    LEFT JOIN (
        SELECT model_name, row_id, sum(node_value) AS total FROM visits JOIN models USING (model_name)
        WHERE feature IS NULL AND tree_no <= use_rounds GROUP BY ALL
    ) USING (model_name, row_id)
)"""


CORRECTED_LOG_CTE = """
corrected AS (
    SELECT * FROM (SELECT * FROM train_log UNION ALL BY NAME SELECT * FROM train_updates)
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY update_no DESC NULLS LAST) = 1
)"""

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"]*)'
_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def _field_text_sql(column: str) -> str:
    return f"trim(line.fields[list_position(head.fields, '{column}')], ' ')"


def _parse_integer_sql(column: str, limit: int, data_type: str) -> str:
    text = _field_text_sql(column)
    valid = (
        f"regexp_full_match({text}, '[0-9]+') AND try_cast({text} AS DOUBLE) <= {limit}"
    )
    return f"CASE WHEN {valid} THEN try_cast({text} AS {data_type}) END AS {column}"


def build_csv_validation_ctes(log_name: str) -> str:
    """Common table expressions ``<log>_lines``, the data lines with a ``reason``, and the accepted ``<log>_rows``."""
    last = (
        ("is_attributed", 1, "SMALLINT")
        if log_name == "train"
        else ("click_id", 4294967295, "BIGINT")
    )
    needed = [*KEY_COLUMNS, "click_time", last[0]]
    named_once = " AND ".join(
        f"len(list_filter(head.fields, lambda f: f = '{column}')) = 1"
        for column in needed
    )
    invalid = " ".join(f"WHEN {column} IS NULL THEN '{column}'" for column in needed)
    time = _field_text_sql("click_time")
    return f"""
{log_name}_fields AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) END AS fields
    FROM {log_name}_csv
),
{log_name}_lines AS (
    SELECT *, CASE WHEN sound IS NOT TRUE THEN 'header' WHEN fits IS NOT TRUE THEN 'shape' {invalid} END AS reason
    FROM (
        SELECT line.file_name, line.line_no, line.line_text, {named_once} AS sound,
               len(line.fields) = len(head.fields) AS fits, {_parse_integer_sql("ip", 4294967295, "BIGINT")},
               {", ".join(_parse_integer_sql(column, 65535, "INT") for column in KEY_COLUMNS[1:])}, {_parse_integer_sql(*last)},
               CASE WHEN regexp_full_match({time}, '{_TIMESTAMP_PATTERN}') AND {time} >= '0001'
                    THEN try_cast({time} AS TIMESTAMP) END AS click_time
        FROM {log_name}_fields line
        LEFT JOIN {log_name}_fields head ON head.file_name = line.file_name AND head.line_no = 1
        WHERE line.line_no > 1 AND line.line_text <> ''
    )
),
{log_name}_rows AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id, * FROM {log_name}_lines WHERE reason IS NULL
)"""
