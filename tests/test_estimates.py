"""Approximate queries match exact results within their error bounds."""

import numpy as np
import pytest

from clickmill.operators.ranking import roc_auc
from clickmill.operators.sketches import binned_auc, find_heavy_hitters
from clickmill.plans import estimates, shared_sql
from clickmill.plans.catalogue import DISTINCT_COUNTS, NUMERIC_PREDICTORS
from tests.comparison import run_sql


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(query: str, data_dir: str) -> list[tuple]:
    table = run_sql(f"WITH RECURSIVE {shared_sql.CLICKS_CTE} {query}", data_dir)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def concat_keys_sql(keys) -> str:
    return " || '_' || ".join(f"coalesce({key}::TEXT, '')" for key in keys)


def assert_close_counts(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    estimated_counts, exact_counts = np.array(
        [(estimated[key], exact[key]) for key in exact]
    ).T
    assert np.array_equal(estimated_counts == 0, exact_counts == 0)
    assert (
        np.mean(
            abs(estimated_counts - exact_counts) <= np.maximum(1, 0.05 * exact_counts)
        )
        >= 0.95
    )
    assert np.all(
        abs(estimated_counts - exact_counts) <= np.maximum(5, 0.2 * exact_counts)
    )


def test_distinct_counts_are_within_tolerance(spark, data_dir):
    rows = estimates.approx_distinct_features(spark, data_dir).collect()
    for feature in DISTINCT_COUNTS:
        exact = run_exact_query(
            f"SELECT {concat_keys_sql(feature.keys)}, count(DISTINCT {feature.value}) FROM clicks GROUP BY 1",
            data_dir,
        )
        assert_close_counts(
            {
                row.group_key: row.estimate
                for row in rows
                if row.feature == feature.name
            },
            dict(exact),
        )


def test_audience_rollup_is_within_tolerance_at_every_grain(spark, data_dir):
    rows = estimates.approx_audience_rollup(spark, data_dir).collect()
    date_expr = "click_time::DATE"
    grains = {
        "app_date": f"app, {date_expr}",
        "app": "app, NULL",
        "date": f"NULL, {date_expr}",
        "all": "NULL, NULL",
    }
    assert {row.grain for row in rows} == set(grains)
    for grain, keys in grains.items():
        exact = run_exact_query(
            f"SELECT {keys}, count(*), count(DISTINCT ip) FROM clicks GROUP BY ALL",
            data_dir,
        )
        estimated = {row[1:4]: row.ip_estimate for row in rows if row.grain == grain}
        assert_close_counts(estimated, {row[:3]: row[3] for row in exact})


def test_bin_edges_approximate_quantiles(spark, data_dir):
    rows = estimates.approx_predictor_bins(spark, data_dir).collect()
    train_table = run_sql(
        f"WITH {shared_sql.CLICKS_AND_FEATURES_CTES} SELECT * FROM features WHERE split = 'train'",
        data_dir,
    )
    for feature in NUMERIC_PREDICTORS:
        values = np.sort(train_table[feature].drop_null().to_numpy())
        percentiles, counts, edges = np.array(
            sorted(row[1:] for row in rows if row.feature == feature)
        ).T
        assert list(percentiles) == list(range(1, 100)) and set(counts) == {len(values)}
        assert np.all(np.isin(edges, values)) and np.all(np.diff(edges) >= 0)
        assert np.all(
            values.searchsorted(edges, "left")
            <= (percentiles / 100 + 0.002) * len(values) + 1
        )
        assert np.all(
            values.searchsorted(edges, "right")
            >= (percentiles / 100 - 0.002) * len(values) - 1
        )


def test_daily_auc_is_within_tolerance(spark, data_dir):
    scoring_ctes = shared_sql.build_scoring_ctes(
        "SELECT * FROM clicks WHERE is_attributed IS NOT NULL", "'plain'"
    )
    periods_sql = "(FROM (SELECT *, unnest(['all', click_time::DATE::TEXT]) AS period FROM scored) WHERE period NOTNULL)"
    aucs = run_exact_query(
        f", {scoring_ctes} {shared_sql.auc(periods_sql, 'model_name, period', 'margin')}",
        data_dir,
    )
    exact = {row[:4]: row[4] for row in aucs}
    estimated = {
        row[:4]: row.auc_estimate
        for row in estimates.approx_daily_auc(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, abs=0.002)


def test_binned_auc_falls_back_to_exact_ranking_for_dense_scores(spark):
    scores_df = spark.range(2000).selectExpr(
        "id % 2 AS is_dense",
        "id * IF(id % 2 = 1, 1e-9, 1e-3) AS score",
        "CAST(hash(id) % 1500 + id > 1700 AS int) AS y",
    )
    estimated = dict(
        binned_auc(scores_df, ["is_dense"], "score", "y", tolerance=0.002)
        .select("is_dense", "auc")
        .collect()
    )
    exact = dict(
        roc_auc(scores_df, ["is_dense"], "score", "y")
        .select("is_dense", "auc")
        .collect()
    )
    assert estimated == {0: pytest.approx(exact[0], abs=0.002), 1: exact[1]}


def test_heavy_hitters_match_exact_query(spark, data_dir):
    expected = [
        row
        for keys in (["ip"], ["ip", "app"], ["ip", "app", "device", "os"])
        for row in run_exact_query(
            f"SELECT '{'_'.join(keys)}', {concat_keys_sql(keys)}, count(*) AS size FROM clicks GROUP BY ALL"
            " HAVING 1000 * size >= (SELECT count(*) FROM clicks)",
            data_dir,
        )
    ]
    assert sorted(
        estimates.approx_heavy_click_keys(spark, data_dir).collect()
    ) == sorted(expected)


def test_finds_heavy_hitter_at_threshold_among_many_rare_keys(spark):
    keys_df = spark.range(0, 20_000, numPartitions=3).selectExpr(
        "IF(id < 399, -1 - id DIV 200, id) AS k"
    )
    assert find_heavy_hitters(keys_df, [["k"]], one_in=100).collect() == [
        ("k", "-1", 200)
    ]
