"""Baseline job: a ten-tree model trained on the raw click fields and one hourly count feature."""

import logging

from pyspark.sql import DataFrame, SparkSession

from clickmill import schemas
from clickmill.functions.times import with_calendar
from clickmill.models.boosting import EvaluationSet, Variant, fit
from clickmill.models.store import save_fit
from clickmill.models.training_data import TrainingData
from clickmill.operators.features import add_features
from clickmill.operators.ordering import RowOrder
from clickmill.operators.splits import combine_logs, combine_with_split, head_split
from clickmill.plans.catalogue import BASELINE_PREDICTORS, HOURLY_CLICKS
from clickmill.plans.ingest import load_logs
from clickmill.plans.presets import BASELINE_SETTINGS
from clickmill.plans.scoring_job import ScoringRun, score_held_out, take_rows
from clickmill.schemas import FILE_ORDER, LABEL
from clickmill.sources.cache import digest, fingerprint, load_or_compute
from clickmill.sources.csv_lines import read_lines
from clickmill.sources.score_files import write_score_file
from clickmill.sources.storage import resolve_output_dir, write_json, write_table
from clickmill.sources.tables import ClickTables, read_table

log = logging.getLogger(__name__)


def build_baseline_table(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union both logs with ``split`` and the baseline predictors, holding out the first 20% of labelled rows."""
    clicks_df = with_calendar(combine_with_split(train_df, test_df, head_split)).drop(
        "click_time"
    )
    features_df = add_features(
        clicks_df, [HOURLY_CLICKS], RowOrder(clicks_df, FILE_ORDER), shard_key="ip"
    )
    return features_df.select("split", "seq", "click_id", *BASELINE_PREDICTORS, LABEL)


def score_baseline_logs(
    train_df: DataFrame,
    test_df: DataFrame,
    output_dir: str,
    skip_rows: int = 0,
    single_file: bool = False,
) -> ScoringRun:
    """Train on the labelled log, skipping its first ``skip_rows`` rows, and write ``submission.csv`` and a report.

    Features and trees are cached under ``work`` and reused by reruns on the same input.
    """
    spark, train_df = train_df.sparkSession, take_rows(train_df, start=skip_rows)
    work_dir = f"{output_dir}/work/baseline-{digest(fingerprint(combine_logs(train_df, test_df)), HOURLY_CLICKS)}"
    features_df, _ = load_or_compute(
        spark, f"{work_dir}/features", lambda: build_baseline_table(train_df, test_df)
    )
    validation_df = features_df.filter("split = 'valid'")
    training_data = TrainingData.prepare(
        features_df.filter("split = 'train'"),
        BASELINE_PREDICTORS,
        (),
        LABEL,
        "seq",
        BASELINE_SETTINGS.bins,
    )
    variant = Variant(
        "baseline", BASELINE_SETTINGS, BASELINE_PREDICTORS, recipe="hourly"
    )
    fitted = fit(
        training_data,
        EvaluationSet(validation_df, LABEL, validation_df.count()),
        variant,
        f"{work_dir}/progress",
    )
    log.info("Validation AUC per iteration: %s", fitted.valid_auc)
    save_fit(spark, fitted, f"{output_dir}/baseline_model")
    scores_df = write_table(
        score_held_out(features_df.filter("split <> 'train'"), fitted),
        f"{output_dir}/baseline_scores",
    )
    write_score_file(
        scores_df.filter("split = 'test'"),
        f"{output_dir}/submission.csv",
        ["seq"],
        test_df,
        single_file,
    )
    report = {
        "best_iteration": fitted.best_iteration,
        "valid_auc_per_iteration": list(fitted.valid_auc.values()),
    }
    write_json(spark, report, f"{output_dir}/baseline_report.json")
    return ScoringRun(scores_df, report, fitted, features_df)


def score_baseline_tables(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_dir: str,
    skip_rows: int = 0,
    single_file: bool = False,
) -> ScoringRun:
    """Run the baseline on train and test logs stored as Parquet."""
    train_df = read_table(spark, train_path, schemas.TRAIN_LOG_SCHEMA)
    test_df = read_table(spark, test_path, schemas.TEST_LOG_SCHEMA)
    return score_baseline_logs(train_df, test_df, output_dir, skip_rows, single_file)


def score_baseline_csv_folders(
    spark: SparkSession,
    train_dir: str,
    test_dir: str,
    output_dir: str,
    skip_rows: int = 0,
    single_file: bool = False,
) -> ScoringRun:
    """Run the baseline on train and test directories of CSV files with header rows."""
    train_df, test_df = load_logs(
        read_lines(spark, train_dir), read_lines(spark, test_dir), f"{output_dir}/work"
    )
    return score_baseline_logs(train_df, test_df, output_dir, skip_rows, single_file)


def hourly_baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline feature table: each click with its split and its IP's hourly click count in the same log."""
    tables = ClickTables(spark, data_dir)
    return build_baseline_table(tables.train_log(), tables.test_log()).drop("click_id")


def hourly_baseline_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the baseline on the whole labelled log, and return the validation and test scores."""
    paths = map(ClickTables(spark, data_dir).path, ("train_log", "test_log"))
    return score_baseline_tables(
        spark, *paths, resolve_output_dir(spark, output_dir)
    ).scores
