"""Tests for Platt scaling of model margins."""

import math

import numpy as np
import pytest

from clickmill.models.calibration import fit_platt_scaling
from clickmill.plans.model_reports import calibrated_test_scores
from clickmill.plans.saved_scoring import load_saved_models
from clickmill.sources.tables import ClickTables, create_local_df

SCORED_SCHEMA = {"model_name": "string", "margin": "double", "label": "int"}


def test_platt_scaling_finds_optimum_when_one_exists(spark):
    samples = {
        "two levels": [
            (1.0, 1),
            (1.0, 0),
            (1.0, 0),
            (3.0, 1),
            (3.0, 1),
            (3.0, 0),
            (9.0, None),
        ],
        "nearly separated": [(step / 10, int(step > 0)) for step in range(-200, 200)]
        + [(0.15, 0)],
        "outlier": [(0.0, 0)] * 300 + [(0.0, 1), (40.0, 1), (40.0, 1), (39.0, 0)],
        "touching": [(0.0, 0), (1.0, 0), (1.0, 1), (2.0, 1)],
        "one class": [(0.0, 0), (0.0, 0)],
    }
    scored_df = create_local_df(
        spark,
        [(name, *row) for name, rows in samples.items() for row in rows],
        SCORED_SCHEMA,
    )
    fits = {
        row.model_name: row
        for row in fit_platt_scaling(
            scored_df, "label", [*samples, "no rows"]
        ).collect()
    }

    assert fits["two levels"][3:5] == pytest.approx((-2 * math.log(2), math.log(2)))
    for name in ("nearly separated", "outlier"):
        margins, labels = np.array(samples[name]).T
        calibrated_margins = fits[name].intercept + fits[name].slope * margins
        residuals = 0.5 + 0.5 * np.tanh(calibrated_margins / 2) - labels
        assert [residuals.sum(), residuals @ margins] == pytest.approx([0, 0], abs=1e-8)
        assert fits[name].log_loss == pytest.approx(
            np.logaddexp(0, calibrated_margins * (1 - 2 * labels)).mean()
        )
    assert fits["touching"][3:] == (None, None, None)
    assert fits["one class"][1:] == (2, 0.5, None, None, None)
    assert fits["no rows"][1:] == (0, None, None, None, None)


def test_mean_calibrated_score_approximates_conversion_rate(
    spark, medium_dir, tmp_path
):
    tables = ClickTables(spark, medium_dir)
    saved_tables = ClickTables(spark, f"{tmp_path}/calibrated_models")
    scores = (
        calibrated_test_scores(spark, medium_dir, str(tmp_path)).toArrow().to_pandas()
    )
    (conversion_rate,) = tables.train_log().agg({"is_attributed": "avg"}).first()
    assert load_saved_models(saved_tables) == load_saved_models(tables, "plain")
    for calibration in spark.read.parquet(
        saved_tables.path("model_corrections")
    ).collect():
        model_scores = scores[scores.model_name == calibration.model_name]
        calibrated_margins = calibration.intercept + calibration.slope * np.log(
            model_scores.score / (1 - model_scores.score)
        )
        assert (
            model_scores.click_id.nunique()
            == len(model_scores)
            == tables.test_log().count()
        )
        np.testing.assert_allclose(
            model_scores.probability, 1 / (1 + np.exp(-calibrated_margins))
        )
        assert model_scores.probability.mean() == pytest.approx(
            conversion_rate, rel=0.5
        )
