"""Test blending, updating and streaming saved model scores on synthetic logs small enough to verify by hand."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from clickmill.plans.catalogue import PREDICTORS
from clickmill.plans.saved_scoring import blended_submission, load_saved_models
from clickmill.plans.shared_sql import CLICKS_AND_FEATURES_CTES
from clickmill.sources.tables import ClickTables
from clickmill.streaming.full_scores import LiveFullScores
from clickmill.streaming.results_sql import STREAM_FULL_MODEL_SCORES
from tests.comparison import assert_same_rows, run_sql
from tests.made_up_tables import generate_synthetic_tables, write_synthetic_tables
from tests.stops import stop_before_publishing


def build_stump_tables(**models: tuple[str, float, float]) -> dict[str, list[dict]]:
    """Build model tables for decision stumps that output 0 up to a feature threshold and the given value above it."""
    defaults = {"tree_no": 1, "missing_left": True, "gain": 0.0}
    return {
        "saved_models": [
            {"model_name": name, "recipe": "full", "use_rounds": 1} for name in models
        ],
        "model_nodes": [
            defaults
            | {
                "model_name": name,
                "node_no": node_no,
                "feature": split_feature,
                "threshold": threshold,
                "node_value": output,
            }
            for name, (feature, threshold, value) in models.items()
            for node_no, split_feature, output in (
                (1, feature, 0.0),
                (2, None, 0.0),
                (3, None, value),
            )
        ],
    }


def click(seq: int, ip: int, **fields) -> dict:
    click_time = datetime(2023, 5, 30) + timedelta(seconds=seq)
    return {
        "seq": seq,
        "click_id": 100 - seq,
        "ip": ip,
        "app": 1,
        "channel": 1,
        "click_time": click_time,
    } | fields


def test_blend_averages_ranks_regardless_of_margin_scale(spark, tmp_path):
    train_rows = [
        click(seq, 1, app=seq % 2, os=0, is_attributed=seq % 2) for seq in range(20)
    ]
    test_rows = [
        click(seq, 1, app=app, os=os)
        for seq, (app, os) in enumerate([(0, 0), (0, 1), (0, 1), (1, 0)])
    ]
    model_tables = build_stump_tables(
        loud=("app", 0.5, 1000.0), quiet=("os", 0.5, 0.001)
    )
    data_dir = write_synthetic_tables(
        tmp_path, train_log=train_rows, test_log=test_rows, **model_tables
    )
    blend_df = blended_submission(spark, data_dir, str(tmp_path), single_file=True)

    assert dict(
        blend_df.filter("split = 'valid'").select("seq", "blend_score").collect()
    ) == {18: 0.375, 19: 0.625}
    lines = [
        "click_id,is_attributed",
        "100,0.312500000",
        "99,0.562500000",
        "98,0.562500000",
        "97,0.562500000",
    ]
    assert (tmp_path / "submission_blend.csv").read_text().splitlines() == lines
    report = json.loads((tmp_path / "blend_report.json").read_text())
    assert report == {
        "valid_auc": {"models": {"loud": 1.0, "quiet": 0.5}, "blend": 1.0}
    }


def test_blend_is_empty_without_models(spark, tmp_path):
    assert blended_submission(
        spark, write_synthetic_tables(tmp_path, saved_models=[])
    ).isEmpty()


def test_streaming_predictors_are_point_in_time_correct(spark, tmp_path):
    train_rows = generate_synthetic_tables()["train_log"]
    last_train_row = max(train_rows, key=lambda row: row["seq"])
    source_rows = generate_synthetic_tables()["test_log"]
    # Repeat keys across the history/stream boundary, across a batch boundary, and within a batch (an all-null key).
    test_rows = [
        row | {"seq": seq, "click_id": seq}
        for seq, row in enumerate(
            [last_train_row, *source_rows[:3], *source_rows[2:6], {}, {}]
        )
    ]
    tables = ClickTables(spark, write_synthetic_tables(tmp_path, test_log=test_rows))
    job = LiveFullScores(
        tables.train_log(), load_saved_models(tables, "full"), f"{tmp_path}/live"
    )
    batches = [
        tables.test_log().filter(condition) for condition in ("seq < 4", "seq >= 4")
    ]
    with stop_before_publishing("address_cells/changes-00000001"):
        job.process(batches[0], 0)
    for batch_id, batch in enumerate(batches):
        job.process(batch, batch_id)
    assert_same_rows(job.read(), run_sql(STREAM_FULL_MODEL_SCORES, tables.folder))

    stream_rows = [
        row
        for batch_id, batch in enumerate(batches)
        for row in job.predictors(batch, batch_id).collect()
    ]
    assert len(stream_rows) == len(test_rows)
    latest_row_sql = f"WITH {CLICKS_AND_FEATURES_CTES} SELECT seq, click_id, {', '.join(PREDICTORS)} FROM features ORDER BY row_id DESC LIMIT 1"
    for row in stream_rows:
        truncated_dir = write_synthetic_tables(
            tmp_path / f"up-to-{row.seq}", test_log=test_rows[: row.seq + 1]
        )
        assert [row.asDict()] == run_sql(latest_row_sql, truncated_dir).to_pylist()
    with pytest.raises(Exception, match="lies before one of an earlier batch"):
        job.process(batches[0].filter("seq = 0").replace(0, -1, "seq"), 2)


def test_batch_appends_state_rows_without_modifying_existing_ones(spark, tmp_path):
    train_rows = [click(seq, ip=1, is_attributed=0) for seq in (1, 2, 3)]
    test_rows = [click(seq, ip=1) for seq in (4, 5, 6)]
    tables = ClickTables(
        spark,
        write_synthetic_tables(tmp_path, train_log=train_rows, test_log=test_rows),
    )
    job = LiveFullScores(
        tables.train_log(), load_saved_models(tables, "full"), f"{tmp_path}/live"
    )
    job.process(tables.test_log().filter("seq < 6"), 0)
    assert sorted(job.addresses.read().select("seq", "clicks").collect()) == [
        (3, 3),
        (5, 2),
    ]
    assert job.predictors(tables.test_log().filter("seq = 6"), 1).select(
        "x7", "x0", "ip_tcount"
    ).first() == (5, 1, 6)
