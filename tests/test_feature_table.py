"""Hand-computed feature values and tests for the feature table, its cache and key hashing."""

import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, when
from clickmill.plans import feature_table
from clickmill.plans.catalogue import CLICK_KEY
from clickmill.plans.log_reports import click_key_buckets
from clickmill.plans.sequence_features import hashed_next_click
from clickmill.sources.tables import ClickTables
from tests.comparison import assert_same_rows
from tests.made_up_tables import write_synthetic_tables
from tests.stops import stop_before_publishing

# A synthetic log with tied timestamps, a single-click IP that converts, a next click in the test log, and an unlabelled IP.
TRAIN_CSV = """ip,app,device,os,channel,click_time,note,is_attributed
1,10,1,5,100,2017-11-06 14:00:00,,0
1,10,1,5,100,2017-11-06 14:00:05,x,1
2,10,1,5,200,2017-11-06 14:00:05,x,1
1,10,1,5,200,2017-11-06 14:00:05,,0
1,20,2,6,100,2017-11-06 17:00:00,,0
1,10,1,5,100,2017-11-07 02:00:00,,0
"""
TEST_CSV = """click_id,ip,app,device,os,channel,click_time
0,1,20,2,6,100,2017-11-07 04:00:00
1,3,30,1,5,300,2017-11-07 04:00:01
"""
EXPECTED_RATE = 0.2 * math.log(5, 100_000)
EXPECTED_FEATURES = {
    "x0": [2, 2, 1, 2, 2, 2, 2, 1],
    "x1": [0, 1, 0, 2, 0, 3, 1, 0],
    "x7": [0, 1, 0, 2, 3, 4, 5, 0],
    "ip_tcount": [3, 3, 1, 3, 1, 1, 1, 1],
    "ip_tchan_count": [3, 3, None, None, 3, 2, 2, None],
    "ip_app_channel_mean_hour": [10, 10, 14, 14, 10.5, 10, 10.5, 4],
    "ip_attributed_rate": pytest.approx(
        [
            EXPECTED_RATE,
            EXPECTED_RATE,
            0,
            EXPECTED_RATE,
            EXPECTED_RATE,
            EXPECTED_RATE,
            EXPECTED_RATE,
            None,
        ]
    ),
    "nextclick": [5, 0, 1490023195, 43195, 39600, 1489980000, 1489972800, 1489972799],
    "nextclick_shift": [None, 5, 0, 1490023195, 43195, 39600, 1489980000, 1489972800],
}


def test_count_overflow_wraps_and_is_reported(spark, tmp_path):
    clicks = [
        {"seq": channel, "ip": 1, "channel": channel} for channel in range(300)
    ] + [{"seq": 300, "ip": 2}]
    data_dir = write_synthetic_tables(tmp_path, train_log=clicks, test_log=[])
    compact_df = feature_table.compact_feature_table(spark, data_dir).select(
        "x0", "wrapped"
    )
    assert Counter(map(tuple, compact_df.collect())) == {(44, True): 300, (0, False): 1}
    report_df = feature_table.feature_overflow_report(spark, data_dir)
    assert report_df.filter("overflow_rows > 0").collect() == [("x0", 300, 255, 300)]


def test_next_click_cache_hit_requires_committed_write_of_same_input(
    spark, odd_dir, tmp_path
):
    clicks_df = ClickTables(spark, odd_dir).clicks()

    def is_cache_hit(df, *row_range):
        return (
            feature_table.add_cached_next_click(df, str(tmp_path), *row_range)
            .first()
            .from_cache
        )

    with stop_before_publishing("nextclick-"):
        is_cache_hit(clicks_df)
    assert [is_cache_hit(clicks_df), is_cache_hit(clicks_df)] == [False, True]
    assert is_cache_hit(clicks_df.withColumn("is_attributed", lit(0)).repartition(5))
    assert not is_cache_hit(clicks_df, 0, 900)
    assert not is_cache_hit(
        clicks_df.withColumn("os", when(col("seq") == 2**62, 99).otherwise(col("os")))
    )


def test_cached_next_clicks_produce_same_feature_table(spark, odd_dir, tmp_path):
    clicks_df = ClickTables(spark, odd_dir).clicks()
    expected_df = feature_table.add_click_features(clicks_df)
    cached_df = feature_table.NextClickCache(str(tmp_path), clicks_df).save(expected_df)
    assert_same_rows(
        feature_table.add_click_features(clicks_df, next_clicks=cached_df).select(
            expected_df.columns
        ),
        expected_df,
    )


def test_keys_hash_evenly_into_stable_buckets(spark, odd_dir, medium_dir):
    for data_dir in (odd_dir, medium_dir):
        clicks = ClickTables(spark, data_dir).clicks().select(*CLICK_KEY).collect()
        key_rows = click_key_buckets(spark, data_dir).collect()
        bucket_sizes = Counter(row.bucket for row in key_rows)
        expected = Counter(
            "_".join("" if value is None else str(value) for value in click)
            for click in clicks
        )
        assert sorted((row.click_key, row.clicks) for row in key_rows) == sorted(
            expected.items()
        )
        assert all(
            0 <= row.bucket < 2**26 and row.keys_in_bucket == bucket_sizes[row.bucket]
            for row in key_rows
        )
        assert (
            sum(row.keys_in_bucket > 1 for row in key_rows)
            <= 20 + 2 * len(key_rows) ** 2 / 2**26
        )


def test_hashed_next_click_matches_linear_search(cramped_spark, odd_dir):
    clicks_df = ClickTables(cramped_spark, odd_dir).clicks()
    rows = sorted(
        hashed_next_click(cramped_spark, odd_dir, buckets=8)
        .join(clicks_df, ["is_test", "seq"])
        .collect()
    )
    epoch = datetime(1970, 1, 1)
    seconds = [
        row.click_time and math.floor((row.click_time - epoch).total_seconds())
        for row in rows
    ]

    def compute_gaps(groups):
        for index, group in enumerate(groups):
            next_time = (
                seconds[groups.index(group, index + 1)]
                if group in groups[index + 1 :]
                else 3_000_000_000
            )
            yield (
                None
                if next_time is None or seconds[index] is None
                else next_time - seconds[index]
            )

    assert len(rows) == clicks_df.count()
    assert [row.hashed_nextclick for row in rows] == list(
        compute_gaps([row.bucket for row in rows])
    )
    assert [row.nextclick for row in rows] == list(
        compute_gaps([[row[key] for key in CLICK_KEY] for row in rows])
    )
