"""Score clicks with saved models, without retraining."""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from clickmill.functions.times import with_calendar
from clickmill.models.scoring import score
from clickmill.models.store import load_models
from clickmill.models.trees import Model
from clickmill.operators.ranking import mean_rank_share, roc_auc
from clickmill.operators.sizing import rebalance, spread
from clickmill.plans import catalogue
from clickmill.plans.feature_table import FEATURE_ROW_WEIGHT, split_features
from clickmill.schemas import LABEL
from clickmill.session import run_concurrently
from clickmill.sources.score_files import read_score_file, write_score_file
from clickmill.sources.storage import (
    materialize,
    resolve_output_dir,
    write_json,
    write_output,
    write_table,
)
from clickmill.sources.tables import ClickTables, create_local_df

_EXPORTED_LINES = {
    "model_name": "string",
    "click_id": "bigint",
    "line_no": "bigint",
    "score_text": "string",
}


def load_saved_models(tables: ClickTables, recipe: str | None = None) -> list[Model]:
    """Load saved models, optionally filtered by recipe: 'full' (all features) or 'plain' (per-click fields only)."""
    models_df = tables.saved_models()
    if recipe is not None:
        models_df = models_df.filter(col("recipe") == recipe)
    return load_models(
        models_df,
        tables.model_nodes(),
        {"full": catalogue.PREDICTORS},
        fallback=catalogue.CATEGORICAL_PREDICTORS,
    )


def score_with_plain_models(
    tables: ClickTables, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Score every labelled click with each plain model."""
    labelled_df = with_calendar(spread(tables.train_log())).filter(isnotnull(LABEL))
    return score(
        labelled_df, load_saved_models(tables, "plain"), [LABEL, *passthrough_cols]
    )


def auc_by_model(
    scored_df: DataFrame, model_names: Sequence[str], score_col: str = "margin"
) -> dict[str, float | None]:
    """Return the AUC of ``score_col`` per ``model_name``, with None where either class is missing."""
    auc_df = roc_auc(scored_df, ["model_name"], score_col, LABEL).select(
        "model_name", "auc"
    )
    return dict.fromkeys(model_names) | dict(auc_df.collect())


def saved_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each saved model's margin and score for every test click, partitioned by model."""
    tables = ClickTables(spark, data_dir)
    features_df, row_count = split_features(tables.clicks(), "test")
    scores_df = score(
        rebalance(features_df, row_count, weight=FEATURE_ROW_WEIGHT),
        load_saved_models(tables),
        ["click_id"],
    )
    scores_df = scores_df.select("model_name", "click_id", "margin", "score")
    return write_output(scores_df, output_dir, "scores", partition_by=["model_name"])


def submission_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write each plain model's test scores to ``submission_<model>.csv``, then read back and return the lines."""
    tables = ClickTables(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    test_df = tables.test_log()
    features_df = with_calendar(spread(test_df))

    def export_scores(model: Model) -> DataFrame:
        path = f"{output_root}/submission_{quote(model.name, safe='')}.csv"
        write_score_file(
            score(features_df, [model], ["seq", "click_id"]),
            path,
            ["seq"],
            test_df,
            single_file,
        )
        return read_score_file(spark, path).withColumn("model_name", lit(model.name))

    exported_dfs = run_concurrently(
        spark, export_scores, load_saved_models(tables, "plain")
    )
    return reduce(
        DataFrame.unionByName, exported_dfs, create_local_df(spark, [], _EXPORTED_LINES)
    )


def blended_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Blend all saved models by rank averaging, ranking the validation and test splits separately.

    Ranking makes margins on different scales comparable. Test scores are written to ``submission_blend.csv``,
    and the validation AUC of each model and of the blend to ``blend_report.json``. If there are no saved models,
    the result is empty and no score file is written.
    """
    tables = ClickTables(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    models = load_saved_models(tables)
    passthrough_cols = ["split", "seq", "click_id", LABEL]
    features_df, row_count = split_features(tables.clicks(), "valid", "test")
    margins_df = score(
        rebalance(features_df, row_count, weight=FEATURE_ROW_WEIGHT),
        models,
        passthrough_cols,
    )
    margins_df = materialize(
        margins_df.withColumn("score", col("margin")).drop("margin"), "margins"
    )
    blend_df = write_table(
        mean_rank_share(margins_df, ["split"], "model_name", "blend_score"),
        f"{output_root}/blended_scores",
    )

    is_validation = col("split") == "valid"
    blend_cols = {"model_name": lit("blend"), "score": col("blend_score")}
    report = {
        "models": auc_by_model(
            margins_df.filter(is_validation), [model.name for model in models], "score"
        )
    }
    report |= auc_by_model(
        blend_df.filter(is_validation).withColumns(blend_cols), ["blend"], "score"
    )
    if models:
        test_scores_df = blend_df.filter(~is_validation).withColumns(blend_cols)
        write_score_file(
            test_scores_df,
            f"{output_root}/submission_blend.csv",
            ["seq"],
            tables.test_log(),
            single_file,
        )
    write_json(spark, {"valid_auc": report}, f"{output_root}/blend_report.json")
    return blend_df
