"""Evaluation reports for saved models: ranking metrics, decision thresholds and feature importance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    try_divide,
)

from clickmill.functions.statistics import logistic
from clickmill.functions.times import with_calendar
from clickmill.models.calibration import fit_platt_scaling
from clickmill.models.curves import (
    Metric,
    auc_curves,
    brier,
    simulate_early_stopping,
    log_loss,
    compute_metric_curves,
)
from clickmill.models.scoring import margin_tallies, mean_contributions, score
from clickmill.models.store import save_models, split_counts
from clickmill.operators.joins import broadcast_if_small
from clickmill.operators.ordering import RowOrder
from clickmill.operators.ranking import (
    auc_from_partial_counts,
    roc_auc,
    score_counts,
    with_counts_above,
)
from clickmill.operators.sizing import MIN_ROWS_PER_TASK, rebalance, spread
from clickmill.operators.splits import training_size
from clickmill.plans.catalogue import POSITIVE_WEIGHT
from clickmill.plans.feature_table import FEATURE_ROW_WEIGHT, split_features
from clickmill.plans.saved_scoring import load_saved_models, score_with_plain_models
from clickmill.schemas import LABEL
from clickmill.sources.storage import materialize, resolve_output_dir
from clickmill.sources.tables import ClickTables

SEGMENTS = ("app", "channel", "device", "hour")


def _load_validation_clicks(tables: ClickTables) -> DataFrame:
    """Load the labelled validation rows with the features used by plain models."""
    train_df = tables.train_log()
    order = RowOrder(train_df, ["seq"])
    train_row_count = training_size(order.row_count)
    validation_df = train_df.filter(
        order.between(train_row_count) & isnotnull(LABEL)
    ).withColumn("split", lit("valid"))
    return with_calendar(
        rebalance(validation_df, order.row_count - train_row_count, MIN_ROWS_PER_TASK)
    )


def saved_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's exact AUC on the training and validation splits."""
    tables = ClickTables(spark, data_dir)
    features_df, _ = split_features(tables.clicks(), "train", "valid")
    counts_df = margin_tallies(
        features_df.filter(isnotnull(LABEL)),
        load_saved_models(tables),
        ["split"],
        LABEL,
    )
    counts_df = materialize(
        counts_df.withColumnRenamed("margin", "score"),
        "margin-tallies",
        {"compression": "zstd"},
    )
    return auc_from_partial_counts(counts_df, ["model_name", "split"])


def eval_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full-feature models' training and validation AUC at each boosting iteration."""
    tables = ClickTables(spark, data_dir)
    features_df, row_count = split_features(tables.clicks(), "train", "valid")
    curves_df = auc_curves(
        features_df, load_saved_models(tables, "full"), LABEL, row_count
    )
    return curves_df.select("model_name", "split", "iteration", "auc")


def early_stopping_rounds(
    spark: SparkSession, data_dir: str, patiences: Sequence[int] = (10, 20, 30)
) -> DataFrame:
    """Simulate early stopping on validation AUC and return the stop and best iterations per model and patience."""
    tables = ClickTables(spark, data_dir)
    features_df, row_count = split_features(tables.clicks(), "valid")
    features_df = rebalance(features_df, row_count, weight=FEATURE_ROW_WEIGHT)
    curves_df = auc_curves(features_df, load_saved_models(tables), LABEL, row_count)
    iterations_df = tables.model_nodes().join(
        tables.saved_models(), "model_name", "left_semi"
    )
    iterations_df = iterations_df.select(
        "model_name", col("tree_no").alias("iteration")
    ).distinct()
    return simulate_early_stopping(
        iterations_df.join(curves_df, ["model_name", "iteration"], "left"),
        ["model_name"],
        patiences,
    )


def custom_metric_history(
    spark: SparkSession, data_dir: str, metrics: Mapping[str, Metric] | None = None
) -> DataFrame:
    """Compute the plain models' validation metrics per iteration (default: log loss, weighted log loss and Brier)."""
    metrics = metrics or {
        "log_loss": log_loss(),
        "weighted_log_loss": log_loss(POSITIVE_WEIGHT),
        "brier": brier,
    }
    tables = ClickTables(spark, data_dir)
    return compute_metric_curves(
        _load_validation_clicks(tables),
        load_saved_models(tables, "plain"),
        LABEL,
        metrics,
    ).drop("split")


def split_importance(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return each saved model's ``top`` features by split count, with their total gain."""
    tables = ClickTables(spark, data_dir)
    return split_counts(tables.saved_models(), tables.model_nodes(), top)


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean contribution to the full-feature models' margins on the test split."""
    tables = ClickTables(spark, data_dir)
    features_df, row_count = split_features(tables.clicks(), "test")
    return mean_contributions(
        rebalance(features_df, row_count, weight=FEATURE_ROW_WEIGHT),
        load_saved_models(tables, "full"),
    )


def segment_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the plain models' exact AUC for each app, channel, device and hour to find underperforming segments."""
    scored_df = score_with_plain_models(ClickTables(spark, data_dir), SEGMENTS)
    segments_df = scored_df.unpivot(
        ["model_name", "margin", LABEL], list(SEGMENTS), "segment_name", "segment_value"
    )
    return roc_auc(
        segments_df, ["model_name", "segment_name", "segment_value"], "margin", LABEL
    )


def score_gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean score, conversion rate and cumulative share of conversions per plain model and score decile."""
    scored_df = score_with_plain_models(ClickTables(spark, data_dir))
    counts_df = scored_df.groupBy("model_name", col("margin").alias("score")).agg(
        count("*").alias("clicks"), count_if(col(LABEL) == 1).alias("positives")
    )
    ranked_df = with_counts_above(counts_df, ["model_name"], ["clicks", "positives"])
    decile = expr("CAST(1 + 10 * clicks_above DIV clicks_total AS int)").alias("decile")
    cumulative_positives = F.max(col("positives_above") + col("positives"))
    return ranked_df.groupBy("model_name", decile).agg(
        F.sum("clicks").alias("clicks"),
        F.sum("positives").alias("positives"),
        (F.sum(col("clicks") * logistic(col("score"))) / F.sum("clicks")).alias(
            "mean_score"
        ),
        (F.sum("positives") / F.sum("clicks")).alias("conversion_rate"),
        try_divide(cumulative_positives, F.max("positives_total")).alias(
            "captured_share"
        ),
    )


def roc_operating_points(
    spark: SparkSession,
    data_dir: str,
    target_percents: Sequence[int] = (50, 80, 90, 95, 99),
) -> DataFrame:
    """Find each plain model's highest threshold that meets each target recall, with its false positive rate."""
    counts_df = score_counts(
        score_with_plain_models(ClickTables(spark, data_dir)),
        ["model_name"],
        "margin",
        LABEL,
    )
    cumulative_counts = {
        name: col(f"{name}_above") + col(name) for name in ("positives", "negatives")
    }
    thresholds_df = (
        with_counts_above(counts_df, ["model_name"], list(cumulative_counts))
        .filter("positives > 0")
        .withColumns(cumulative_counts)
    )
    thresholds_df = thresholds_df.withColumn(
        "target_percent", explode(lit(list(target_percents)))
    )
    # Neither count decreases as the threshold drops, so both minima occur at the highest qualifying threshold.
    qualifying_df = thresholds_df.filter(
        "100 * positives >= target_percent * positives_total"
    )
    return qualifying_df.groupBy("model_name", "target_percent").agg(
        F.max("score").alias("cutoff_margin"),
        F.min("positives").alias("true_positives"),
        F.min("negatives").alias("false_positives"),
        (F.min("positives") / F.max("positives_total")).alias("recall"),
        try_divide(F.min("negatives"), F.max("negatives_total")).alias(
            "false_positive_rate"
        ),
    )


def score_recalibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit Platt scaling on the validation split to map each plain model's margins to calibrated probabilities.

    The calibration parameters are saved as ``model_corrections`` alongside a copy of the models.
    """
    tables = ClickTables(spark, data_dir)
    models = load_saved_models(tables, "plain")
    scored_df = score(_load_validation_clicks(tables), models, [LABEL])
    calibration_df = fit_platt_scaling(
        scored_df, LABEL, [model.name for model in models]
    )
    model_dir = f"{resolve_output_dir(spark, output_dir)}/calibrated_models"
    save_models(spark, models, model_dir, model_corrections=calibration_df)
    return spark.read.parquet(ClickTables(spark, model_dir).path("model_corrections"))


def calibrated_test_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the calibrated conversion ``probability`` per test click and plain model; null if uncalibrated."""
    tables = ClickTables(spark, data_dir)
    calibration_df = broadcast_if_small(
        score_recalibration(spark, data_dir, output_dir)
    )
    scored_df = score(
        with_calendar(spread(tables.test_log())),
        load_saved_models(tables, "plain"),
        ["click_id"],
    )
    probability = logistic(col("intercept") + col("slope") * col("margin")).alias(
        "probability"
    )
    return scored_df.join(calibration_df, "model_name").select(
        "model_name", "click_id", "score", probability
    )
