"""Additional per-click group statistics, mostly over heavily skewed keys."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, get, lit, when

from clickmill.functions.statistics import confidence, label_counts, weighted_rate
from clickmill.functions.times import with_time_fields
from clickmill.operators.features import add_features
from clickmill.operators.group_stats import (
    Count,
    DistinctCount,
    Feature,
    Mean,
    SmallIntVariance,
    Variance,
    WeightedRate,
    add_group_stats,
    attributed_rate,
    learn_group_stats,
)
from clickmill.operators.ordering import RowOrder
from clickmill.operators.sequences import NextGap
from clickmill.operators.splits import (
    combine_with_split,
    fold_starts,
    tail_split,
    training_size,
)
from clickmill.plans import catalogue
from clickmill.schemas import FILE_ORDER, KEY_COLUMNS, LABEL
from clickmill.session import run_concurrently
from clickmill.sources.storage import write_output
from clickmill.sources.tables import ClickTables


def compute_click_features(clicks: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Return ``is_test``, ``seq`` and the given features for each click in a combined log."""
    clicks = with_time_fields(clicks)
    enriched = add_features(
        clicks, features, RowOrder(clicks, FILE_ORDER), shard_key="ip"
    )
    return enriched.select(*FILE_ORDER, *[feature.name for feature in features])


def coarse_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-click count features over groupings of app, channel, device/OS and hour."""
    features = [
        Count("app_channel_count", ("app", "channel")),
        Count("device_os_count", ("device", "os")),
        Count("channel_tcount", ("channel", "day", "hour")),
        Count("app_label_count", ("app",), LABEL),
    ]
    return compute_click_features(ClickTables(spark, data_dir).clicks(), features)


def audience_size_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct IP counts for each click's app, channel, device/OS and app/hour groups."""
    features = [
        DistinctCount("app_ips", ("app",), "ip"),
        DistinctCount("channel_ips", ("channel",), "ip"),
        DistinctCount("device_os_ips", ("device", "os"), "ip"),
        DistinctCount("app_hour_ips", ("app", "day", "hour"), "ip"),
    ]
    return compute_click_features(ClickTables(spark, data_dir).clicks(), features)


def coarse_mean_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variance of click hour and next-click gap for each click's app/channel group."""
    clicks = with_time_fields(ClickTables(spark, data_dir).clicks())
    group_keys = ("app", "channel")
    gap = NextGap("gap", catalogue.CLICK_KEY, "second", stand_in=None)
    stats = [
        Mean("hour_mean", group_keys, "hour"),
        SmallIntVariance("hour_var", group_keys, "hour"),
        Mean("gap_mean", group_keys, "gap"),
        Variance("gap_var", group_keys, "gap"),
    ]
    add_stats = learn_group_stats(
        add_features(clicks, [gap], RowOrder(clicks, FILE_ORDER), "ip"), stats
    )
    return add_stats(clicks).select(*FILE_ORDER, *[stat.name for stat in stats])


def multi_key_attributed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-click confidence-weighted conversion rates for three composite keys."""
    rates = [
        attributed_rate("ip", "app"),
        attributed_rate("app", "channel"),
        attributed_rate("ip", "device", "os"),
    ]
    return compute_click_features(ClickTables(spark, data_dir).clicks(), rates)


def holdout_safe_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode validation and test clicks with training split conversion rates to avoid target leakage."""
    tables = ClickTables(spark, data_dir)
    clicks = combine_with_split(tables.train_log(), tables.test_log(), tail_split)
    # Keep holdout clicks with their labels masked, so skew detection also finds keys that are hot only in the holdout.
    masked_clicks = clicks.withColumn(LABEL, when(col("split") == "train", col(LABEL)))
    add_rates = learn_group_stats(masked_clicks, catalogue.ATTRIBUTED_RATES)
    holdout_clicks = clicks.filter("split <> 'train'")
    return add_rates(holdout_clicks).select(
        "split", "seq", *[rate.name for rate in catalogue.ATTRIBUTED_RATES]
    )


def out_of_fold_rates(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Target-encode training clicks with out-of-fold conversion rates to avoid target leakage.

    Together with ``holdout_safe_rates`` this covers every click. Folds are contiguous row ranges rather than
    random samples, so a burst of near-duplicate clicks does not leak its labels across folds.
    """
    train_log = ClickTables(spark, data_dir).train_log()
    order = RowOrder(train_log, ["seq"]).measure()
    fold_ends = fold_starts(training_size(order.row_count), folds)[1:]
    *boundary_conditions, is_training = run_concurrently(spark, order.before, fold_ends)
    train_clicks = train_log.filter(is_training).withColumn(
        "fold",
        sum(((~is_before).cast("int") for is_before in boundary_conditions), lit(0)),
    )
    oof_rates_by_name = {
        rate.name: [
            WeightedRate(
                f"{rate.name}_{fold}",
                rate.keys,
                f"CASE WHEN fold <> {fold} THEN {LABEL} END",
            )
            for fold in range(folds)
        ]
        for rate in catalogue.ATTRIBUTED_RATES
    }
    rate_columns = [
        get(array(*[rate.name for rate in rates]), "fold").alias(name)
        for name, rates in oof_rates_by_name.items()
    ]
    return add_group_stats(train_clicks, chain(*oof_rates_by_name.values())).select(
        "seq", "fold", *rate_columns
    )


def attributed_rate_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return conversion rate lookup tables for IP, app, device, OS and channel."""
    clicks = ClickTables(spark, data_dir).clicks()
    labelled_count = col("labelled")
    rates = (
        clicks.unpivot(LABEL, list(KEY_COLUMNS), "key_name", "key_value")
        .groupBy("key_name", "key_value")
        .agg(count("*").alias("clicks"), *label_counts(LABEL))
        .withColumns(
            {
                "confidence": confidence(labelled_count),
                "rate": weighted_rate(col("positives"), labelled_count),
            }
        )
    )
    return write_output(
        rates, output_dir, "attributed_rates", partition_by=["key_name"]
    )
