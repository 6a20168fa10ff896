"""End-to-end tests for the scoring jobs: holdout accuracy, outputs and restarts."""

import json
import math
from dataclasses import replace

import pytest

from clickmill import cli
from clickmill.operators.ranking import roc_auc
from clickmill.plans import baseline_job
from clickmill.plans.feature_table_sql import COMPACT_FEATURE_TABLE
from clickmill.plans.shared_sql import CLICKS_CTE
from clickmill.sources.tables import ClickTables
from tests.comparison import assert_same_rows
from tests.made_up_tables import generate_synthetic_tables, write_synthetic_tables


def validation_auc(scores_df) -> float:
    return (
        roc_auc(
            scores_df.filter("split = 'valid'"), ["split"], "score", "is_attributed"
        )
        .first()
        .auc
    )


def get_rows_sorted_by_seq(table_name: str) -> list[dict]:
    return sorted(generate_synthetic_tables()[table_name], key=lambda row: row["seq"])


def test_cli_runs_and_lists_jobs_by_name(spark, odd_dir, tmp_path, capsys):
    cli.main(
        [
            "run",
            "suspicious_ips",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path),
            "--set",
            "top=5",
        ]
    )
    assert (
        spark.read.parquet(json.loads(capsys.readouterr().out)["result"]).count() == 5
    )
    cli.main(["list"])
    assert "suspicious_ips: " in capsys.readouterr().out


def test_baseline_model_ignores_skipped_rows_and_test_log(spark, odd_dir, tmp_path):
    tables = ClickTables(spark, odd_dir)
    result = baseline_job.score_baseline_logs(
        tables.train_log(), tables.test_log(), f"{tmp_path}/out", skip_rows=100
    )
    trimmed_dir = write_synthetic_tables(
        tmp_path / "data",
        train_log=get_rows_sorted_by_seq("train_log")[100:],
        test_log=[],
    )
    assert_same_rows(
        result.scores.filter("split = 'valid'"),
        baseline_job.hourly_baseline_job(spark, trimmed_dir),
    )
