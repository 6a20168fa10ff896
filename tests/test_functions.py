"""Boundary value tests for column expressions."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from clickmill.functions import keys, statistics, times
from clickmill.sources.tables import create_local_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, inputs):
        df = create_local_df(spark, [(value,) for value in inputs], {"x": data_type})
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_confidence_grows_from_zero_to_one(evaluate):
    sample_sizes = [0, 1, 10, 100_000, 200_000]
    assert evaluate(statistics.confidence(col("x")), "bigint", sample_sizes) == [
        None,
        0,
        pytest.approx(0.2),
        1,
        1,
    ]


def test_variance_of_constant_values_is_exactly_zero_for_large_counts(evaluate):
    count = col("x")
    variance = statistics.variance_from_sums(count, count * 23, count * 529)
    assert evaluate(variance, "bigint", [0, 1, 2, 10**12 + 7]) == [None, None, 0, 0]


def test_loss_stays_finite_for_extreme_margins(evaluate):
    losses = evaluate(statistics.softplus(col("x")), "double", [-1000.0, 0.0, 1000.0])
    assert losses == pytest.approx([0, math.log(2), 1000])
    assert evaluate(
        statistics.logistic(col("x")), "double", [-1000.0, 0.0, 1000.0]
    ) == [0, 0.5, 1]


def test_epoch_seconds_are_floored_and_ignore_session_time_zone(evaluate):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2023, 3, 12, 2, 30, 0, 999_999),
        None,
    ]
    assert evaluate(times.epoch_seconds("x"), "timestamp_ntz", timestamps) == [
        -1,
        1_678_588_200,
        None,
    ]
    assert evaluate(times.epoch_micros("x"), "timestamp_ntz", timestamps) == [
        -500_000,
        1_678_588_200_999_999,
        None,
    ]
    expected_hours = [datetime(1969, 12, 31, 23), datetime(2023, 3, 12, 2), None]
    assert (
        evaluate(times.hour_start("x"), "timestamp_ntz", timestamps) == expected_hours
    )


def test_epoch_seconds_support_full_datetime_range(evaluate):
    bounds = [datetime.min, datetime.max]
    assert evaluate(times.epoch_seconds("x"), "timestamp_ntz", bounds) == [
        -62_135_596_800,
        253_402_300_799,
    ]


def test_parses_only_valid_timestamps_in_exact_format(evaluate):
    texts = [
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "2024-02-29",
        "2024-02-29 23:59:59\n",
        "2024-2-29 1:00:00",
    ]
    assert evaluate(times.parse_time(col("x")), "string", texts) == [
        datetime(2024, 2, 29, 23, 59, 59),
        *[None] * 4,
    ]


def test_composite_keys_and_hashes_distinguish_null_positions(spark):
    df = create_local_df(
        spark, [(None, 1), (1, None), (None, None)], {"a": "int", "b": "int"}
    )
    composite_keys, hashes = zip(
        *df.select(keys.composite_key(["a", "b"]), keys.row_hash(["a", "b"])).collect()
    )
    assert composite_keys == ("_1", "1_", "_")
    assert len(set(hashes)) == 3
