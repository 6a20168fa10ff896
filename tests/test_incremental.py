"""Incremental loads produce the same tables regardless of batching, replays or interruptions."""

from datetime import date, datetime

import pytest

from clickmill.plans import backfill
from clickmill.plans.backfill_sql import DAILY_FEATURE_BACKFILL
from clickmill.plans.feature_table_sql import CLICK_FEATURES
from clickmill.plans.sequence_store import PendingClickStore, SequenceStore
from clickmill.sources.tables import ClickTables, read_table_or_empty
from tests.comparison import assert_same_rows, run_sql
from tests.made_up_tables import generate_synthetic_tables, write_synthetic_tables
from tests.stops import stop_before_publishing


@pytest.fixture
def tables(spark, odd_dir):
    return ClickTables(spark, odd_dir)


def test_incremental_appends_match_full_recompute(spark, tables, tmp_path):
    store = SequenceStore(spark, str(tmp_path))
    train_df = tables.train_log()
    for batch_no, condition in enumerate(["seq < 2000", "false", "seq >= 2000"]):
        store.append(train_df.filter(condition), batch_no)
    with stop_before_publishing("open_clicks/changes-"):
        store.append(tables.test_log(), 3)
    assert_same_rows(
        store.append(tables.test_log(), 3), store.append(tables.test_log(), 3)
    )
    assert_same_rows(
        store.features.read(),
        run_sql(CLICK_FEATURES, tables.folder).select(list(store.features.schema)),
    )
    with pytest.raises(ValueError, match="another batch-3"):
        store.append(tables.test_log().filter("app IS NULL"), 3)


def test_rejects_out_of_order_batch(spark, tables, tmp_path):
    pending_store = PendingClickStore(spark, str(tmp_path), "seq")
    train_df = tables.train_log()
    pending_store.advance(pending_store.changes(train_df.filter("seq >= 2000"), 0), 0)
    with pytest.raises(Exception, match="lies before a stored one"):
        pending_store.changes(train_df.filter("seq < 2000"), 1)


def test_backfill_resumes_and_reprocesses_selected_dates(spark, tables, tmp_path):
    clicks_df = tables.clicks()
    path = str(tmp_path)
    day = date(2023, 3, 31)
    with stop_before_publishing(f"_finished/{day}"):
        backfill.backfill(clicks_df, path, dates_per_pass=2)
    assert backfill.backfill(clicks_df, path) == [
        day,
        date(2023, 4, 1),
        date(2023, 4, 12),
        None,
    ]
    assert backfill.backfill(clicks_df, path) == []
    assert_same_rows(
        read_table_or_empty(spark, path, backfill.DAILY_TABLE_SCHEMA),
        run_sql(DAILY_FEATURE_BACKFILL, tables.folder),
    )

    files_before = set(tmp_path.glob("click_date=*/*.parquet"))
    assert backfill.backfill(clicks_df, path, redo=[day]) == [day]
    assert {
        file.parent.name
        for file in files_before ^ set(tmp_path.glob("click_date=*/*.parquet"))
    } == {f"click_date={day}"}


def test_late_arriving_click_reprocesses_only_its_partition(spark, tables, tmp_path):
    late_click = {"seq": 2**61, "ip": 1, "click_time": datetime(2023, 4, 1, 0, 30)}
    updated_dir = write_synthetic_tables(
        tmp_path / "later",
        train_log=[*generate_synthetic_tables()["train_log"], late_click],
    )
    backfill.daily_feature_backfill(
        spark, tables.folder, output_dir := f"{tmp_path}/out"
    )
    assert backfill.backfill(
        ClickTables(spark, updated_dir).clicks(), f"{output_dir}/daily_features"
    ) == [date(2023, 4, 1)]
    for data_dir in (
        updated_dir,
        write_synthetic_tables(tmp_path / "one", train_log=[late_click], test_log=[]),
    ):
        result_df = backfill.daily_feature_backfill(spark, data_dir, output_dir)
        assert_same_rows(result_df, run_sql(DAILY_FEATURE_BACKFILL, data_dir))
