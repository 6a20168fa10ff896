"""Test that streaming jobs neither lose nor duplicate records when interrupted during a micro-batch."""

import pytest

from clickmill.schemas import LOG_UPDATES_SCHEMA
from clickmill.sources.tables import ClickTables
from clickmill.streaming import (
    address_stats,
    csv_ingest,
    rates,
    results_sql,
    scores,
    sequences,
)
from clickmill.streaming.replay import run_available_now, read_parquet_stream
from tests.comparison import assert_same_rows, run_sql
from tests.stops import list_scratch_entries, stop_before_publishing


@pytest.mark.parametrize(
    ("job", "stop_at"),
    [
        (address_stats.stream_ip_profiles, "table/changes-00000001"),
        (sequences.stream_sequence_features, "open_clicks/changes-00000001"),
        (rates.stream_attributed_rates, "table/changes-00000002"),
        (csv_ingest.stream_csv_ingest, "ledger/batch=1"),
        (scores.stream_click_scores, "landed/2"),
    ],
)
def test_restart_matches_uninterrupted_run(spark, odd_dir, tmp_path, job, stop_at):
    with stop_before_publishing(stop_at):
        job(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        job(spark, odd_dir, str(tmp_path)),
        run_sql(getattr(results_sql, job.__name__.upper()), odd_dir),
    )


def test_replay_rejects_different_input_in_same_directory(
    spark, odd_dir, small_dir, tmp_path
):
    with stop_before_publishing("landed/0"):
        address_stats.stream_ip_profiles(spark, odd_dir, str(tmp_path))
    with pytest.raises(ValueError, match="another table"):
        address_stats.stream_ip_profiles(spark, small_dir, str(tmp_path))


def test_size_limited_batches_clean_up_scratch_files(spark, odd_dir, tmp_path):
    tables = ClickTables(spark, odd_dir)
    initial_entries = list_scratch_entries(spark)
    tables.train_updates().repartition(20).write.parquet(f"{tmp_path}/arrivals")
    job = rates.LiveRates(tables.train_log(), f"{tmp_path}/rates")
    run_available_now(
        job.writer(
            read_parquet_stream(
                spark, f"{tmp_path}/arrivals", LOG_UPDATES_SCHEMA, batch_bytes=1
            )
        )
    )
    assert job.table.versions == list(range(21))
    assert list_scratch_entries(spark) <= initial_entries
    assert_same_rows(
        job.table.read(), run_sql(results_sql.STREAM_ATTRIBUTED_RATES, odd_dir)
    )


def test_arriving_csv_files_are_ingested_exactly_once(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    (landing_dir := tmp_path / "arrivals").mkdir()
    job = csv_ingest.CsvIngest(spark, f"{tmp_path}/tables")
    # Generate synthetic files in which each click's IP equals its line number.
    for name, num_clicks in (
        (day2_file := "day=2/clicks.csv", 200),
        (day1_file := "day=1/clicks.csv", 10),
    ):
        clicks = [
            f"{line_no},1,1,1,1,2023-05-30 10:00:00,{int(line_no == 2)}"
            for line_no in range(2, num_clicks + 2)
        ]
        lines = [
            "ip,app,device,os,channel,click_time,is_attributed",
            *clicks,
            "",
            "broken",
        ]
        (landing_dir / name).parent.mkdir()
        (landing_dir / name).write_text("\n".join(lines))
        run_available_now(job.folder_writer(str(landing_dir)))
    assert sorted(row[:5] for row in job.read("ledger").collect()) == [
        (day1_file, 10, 1, 1, 1),
        (day2_file, 200, 1, 1, 1),
    ]
    assert (
        job.read("clicks").filter("ip = line_no").count()
        == job.read("clicks").count()
        == 210
    )
    quarantined_rows = sorted(job.read("quarantine").collect())
    assert quarantined_rows == [
        (day1_file, 13, "shape", "broken"),
        (day2_file, 203, "shape", "broken"),
    ]
