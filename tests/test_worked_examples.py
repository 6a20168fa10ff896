"""Test report and feature edge cases on small synthetic logs against hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import avg, col, log

from clickmill.plans import (
    group_features,
    log_reports,
    model_reports,
    saved_scoring,
    sequence_features,
)
from tests.made_up_tables import generate_synthetic_tables, write_synthetic_tables

NOON = datetime(2023, 5, 30, 12)


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else NOON + timedelta(seconds=seconds)


def clicks(seconds, first_seq: int = 0, **columns) -> list[dict]:
    """Build one click row per offset in seconds from NOON. Each column is a constant or a list of per-row values."""
    return [
        {
            "seq": first_seq + index,
            "click_id": first_seq + index,
            "click_time": at(offset),
        }
        | {
            name: value[index] if isinstance(value, list) else value
            for name, value in columns.items()
        }
        for index, offset in enumerate(seconds)
    ]


def build_stump_nodes(
    tree_no: int,
    feature: str,
    threshold: float,
    values: tuple[float, float, float],
    gain: float = 1.0,
):
    common_fields = {
        "model_name": "m",
        "tree_no": tree_no,
        "threshold": threshold,
        "missing_left": True,
        "gain": 0.0,
    }
    root, left, right = (
        {**common_fields, "node_no": node_no, "node_value": value}
        for node_no, value in enumerate(values, 1)
    )
    return [root | {"feature": feature, "gain": gain}, left, right]


def model(recipe: str, use_rounds: int, *trees: list[dict]) -> dict:
    saved_models = [{"model_name": "m", "recipe": recipe, "use_rounds": use_rounds}]
    return {
        "saved_models": saved_models,
        "model_nodes": [node for tree in trees for node in tree],
    }


@pytest.fixture(params=["ordinary", "heavy"])
def route(request, spark, cramped_spark):
    """Return a session and padding rows. In the heavy case, these are much later clicks that make the null IP a hot key."""
    if request.param == "ordinary":
        return spark, []
    return cramped_spark, clicks([100_000] * 300, first_seq=1000)


def test_burst_continues_after_60_second_gap_and_ends_after_61(route, tmp_path):
    session, padding = route
    train = clicks(
        [0.9, 60.95, None, 121], app=[1, 2, 3, None], is_attributed=[1, 0, 1, None]
    )
    data_dir = write_synthetic_tables(
        tmp_path, train_log=train + padding, test_log=clicks([181], channel=5)
    )
    bursts = (
        sequence_features.click_bursts(session, data_dir)
        .filter("clicks < 300")
        .drop("ip", "device", "os")
    )
    assert sorted(bursts.collect()) == [
        (at(0), at(60), 2, 2, 0, 1),
        (at(121), at(181), 2, 0, 1, 0),
    ]


def test_sliding_click_counts_at_window_boundaries(route, tmp_path):
    session, padding = route
    train = clicks([0.5, 0.9, -59, -60, -3599, -3600, 1, 3600.9, 3601, None])
    data_dir = write_synthetic_tables(tmp_path, train_log=train + padding, test_log=[])
    counts = sequence_features.sliding_click_counts(session, data_dir).filter(
        "seq IN (0, 9)"
    )
    assert sorted(counts.collect()) == [
        (False, 0, 3, 5, 2),
        (False, 9, None, None, None),
    ]


def test_click_gaps_order_by_exact_timestamp_but_subtract_whole_seconds(
    route, tmp_path
):
    session, padding = route
    train = clicks([10.9, 10.1, 11, None, 30]) + [
        click | {"app": 1} for click in padding
    ]
    data_dir = write_synthetic_tables(tmp_path, train_log=train, test_log=clicks([30]))
    assert sorted(
        sequence_features.time_ordered_click_gaps(session, data_dir)
        .filter("seq < 9")
        .collect()
    ) == [
        (False, 0, 0, 1, True),
        (False, 1, None, 0, True),
        (False, 2, 1, 19, True),
        (False, 3, None, None, None),
        (False, 4, 19, 0, False),
        (True, 0, 0, None, False),
    ]


def test_tied_margins_share_decile_and_roc_threshold(spark, tmp_path):
    # Apps 3, 2 and 1 have margins 1, 0 and -1, and conversion rates 2/3, 2/2 and 1/5 over labelled clicks.
    train = clicks(
        [0] * 11,
        app=[3, 3, 3, 2, 2, 1, 1, 1, 1, 1, 3],
        is_attributed=[1, 1, 0, 1, 1, 1, 0, 0, 0, 0, None],
    )
    model_tables = model(
        "plain",
        2,
        build_stump_nodes(1, "app", 1, (0, -1, 0)),
        build_stump_nodes(2, "app", 2, (0, 0, 1)),
    )
    data_dir = write_synthetic_tables(tmp_path, train_log=train, **model_tables)
    assert [
        tuple(row)[1:]
        for row in sorted(model_reports.score_gains_table(spark, data_dir).collect())
    ] == [
        pytest.approx((1, 3, 2, 1 / (1 + 1 / math.e), 2 / 3, 0.4)),
        pytest.approx((4, 2, 2, 0.5, 1, 0.8)),
        pytest.approx((6, 5, 1, 1 / (1 + math.e), 0.2, 1)),
    ]
    assert [
        tuple(row)[1:]
        for row in sorted(model_reports.roc_operating_points(spark, data_dir).collect())
    ] == [
        *[(percent, 0, 4, 1, 0.8, 0.2) for percent in (50, 80)],
        *[(percent, -1, 5, 5, 1, 1) for percent in (90, 95, 99)],
    ]


def test_contributions_sum_to_mean_margin_and_split_importance_excludes_unused_trees(
    spark, tmp_path
):
    trees = (
        build_stump_nodes(1, "app", 1, (0.5, -1, 2), 3),
        build_stump_nodes(2, "x7", 0, (0.25, 1, 0), 2),
        build_stump_nodes(3, "os", 0, (9, 9, 9)),
    )
    data_dir = write_synthetic_tables(
        tmp_path,
        train_log=[],
        test_log=clicks([0] * 4, app=[1, 1, 1, 2]),
        **model("full", 2, *trees),
    )
    contributions = sorted(model_reports.score_contributions(spark, data_dir).collect())
    assert contributions == [("m", "app", 4, -0.75, 1.5), ("m", "x7", 4, 0, 0.375)]
    mean_margin = avg(log(col("score") / (1 - col("score"))))
    assert saved_scoring.saved_model_scores(spark, data_dir).agg(mean_margin).first()[
        0
    ] == pytest.approx(0.5 + 0.25 - 0.75)
    importance = sorted(model_reports.split_importance(spark, data_dir).collect())
    assert importance == [("m", "app", 1, 3, 0.5, 1), ("m", "x7", 1, 2, 0.5, 2)]


def test_lateness_uses_whole_seconds_and_duplicates_require_exact_timestamp(
    spark, tmp_path
):
    train = clicks(
        [10.9, 10.1, None, 3600, 10.1, None], is_attributed=[0, 0, 0, 0, 1, 1]
    )
    data_dir = write_synthetic_tables(
        tmp_path, train_log=train, test_log=clicks([10.1])
    )
    assert set(map(tuple, log_reports.log_order_audit(spark, data_dir).collect())) == {
        ("train", at(0), 3, 1, 3590, 1),
        ("train", at(3600), 1, 0, 0, 0),
        ("train", None, 2, 0, 0, 1),
        ("test", at(0), 1, 0, 0, 0),
    }


def test_rapid_clicks_are_detected_across_channels_and_dates(spark, tmp_path):
    train = clicks(
        [43_197, 43_199, 5, 5, 4],
        channel=7,
        ip=[1, 1, None, None, None],
        is_attributed=[1, 0, 0, 0, None],
    )
    data_dir = write_synthetic_tables(
        tmp_path, train_log=train, test_log=clicks([43_200], channel=8, ip=1)
    )
    assert sorted(log_reports.channel_traffic_report(spark, data_dir).collect()) == [
        (
            7,
            date(2023, 5, 30),
            5,
            1,
            2,
            2,
            4,
            1,
            pytest.approx(0.25 * math.log(4, 100_000)),
        ),
        (8, date(2023, 5, 31), 1, 1, 1, 0, 0, 0, None),
    ]


def test_flipped_label_changes_rates_in_every_fold_except_its_own(
    spark, odd_dir, tmp_path
):
    train = sorted(generate_synthetic_tables()["train_log"], key=lambda row: row["seq"])
    flipped_row = next(row for row in train if row["is_attributed"] == 0)
    flipped_row["is_attributed"] = 1
    data_dirs = odd_dir, write_synthetic_tables(tmp_path, train_log=train)
    before, after = (
        set(group_features.out_of_fold_rates(spark, data_dir).collect())
        for data_dir in data_dirs
    )
    assert {row.fold for row in before if row.seq == flipped_row["seq"]} == {0}
    assert {row.fold for row in before ^ after} == {1, 2, 3, 4}
