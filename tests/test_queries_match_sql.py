"""Test that every query with a SQL equivalent matches its DuckDB reference statement."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from clickmill import plans, streaming
from clickmill.cli import discover_jobs
from tests.comparison import assert_same_rows, run_sql
from tests.made_up_tables import write_synthetic_tables

JOBS = discover_jobs()
STATEMENTS = {
    name.lower(): statement
    for package in (plans, streaming)
    for module in pkgutil.iter_modules(package.__path__)
    if module.name.endswith("_sql")
    for name, statement in vars(
        importlib.import_module(f"{package.__name__}.{module.name}")
    ).items()
    if name.lower() in JOBS
}


def prefetched_results(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since one query on so little data leaves most cores idle."""
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def ordinary_results(request, spark, small_dir):
    yield from prefetched_results(request, spark, small_dir)


@pytest.fixture(scope="module")
def odd_results(request, cramped_spark, odd_dir):
    yield from prefetched_results(request, cramped_spark, odd_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_typical_logs(ordinary_results, small_dir, name):
    assert_same_rows(
        ordinary_results[name].result(), run_sql(STATEMENTS[name], small_dir)
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_large_scale_strategies(
    odd_results, odd_dir, name
):
    assert_same_rows(odd_results[name].result(), run_sql(STATEMENTS[name], odd_dir))


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("log_column_profile", 12),
        ("train_test_drift", 7),
        ("grouping_search", 31),
        ("feature_overflow_report", 16),
    ],
)
def test_fixed_size_reports_keep_row_count_on_empty_logs(spark, tmp_path, name, rows):
    assert (
        JOBS[name](
            spark, write_synthetic_tables(tmp_path, train_log=[], test_log=[])
        ).count()
        == rows
    )
