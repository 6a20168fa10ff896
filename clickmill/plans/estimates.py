"""Cheaper, approximate counterparts of the exact features and reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    zeroifnull,
)

from clickmill.functions.keys import composite_key
from clickmill.functions.times import with_time_fields
from clickmill.operators.group_stats import group_features_by_keys
from clickmill.operators.sizing import spread
from clickmill.operators.sketches import (
    binned_auc,
    distinct_sketch,
    find_heavy_hitters,
    quantile_edges,
)
from clickmill.plans import catalogue
from clickmill.plans.feature_table import split_features
from clickmill.plans.saved_scoring import score_with_plain_models
from clickmill.schemas import LABEL
from clickmill.sources.storage import write_output
from clickmill.sources.tables import ClickTables


def approx_distinct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the seven distinct-count features per group with HyperLogLog sketches."""
    clicks_df = with_time_fields(spread(ClickTables(spark, data_dir).clicks()))
    estimate_dfs = [
        clicks_df.groupBy(*keys)
        .agg(
            *[
                hll_sketch_estimate(distinct_sketch(feature.value)).alias(feature.name)
                for feature in features
            ]
        )
        .unpivot(
            composite_key(keys).alias("group_key"),
            [feature.name for feature in features],
            "feature",
            "estimate",
        )
        for keys, features in group_features_by_keys(catalogue.DISTINCT_COUNTS).items()
    ]
    return reduce(DataFrame.union, estimate_dfs).select(
        "feature", "group_key", "estimate"
    )


def roll_up_audiences(daily_df: DataFrame) -> DataFrame:
    """Roll up daily summaries to clicks and estimated distinct IPs per app and date, per app, per date and overall."""
    grains = lit(["app_date", "app", "date"])
    aggs = [
        zeroifnull(F.sum("clicks")).alias("clicks"),
        hll_sketch_estimate(hll_union_agg("addresses")).alias("ip_estimate"),
    ]
    subtotals = daily_df.groupingSets(
        [("app", "click_date"), ("app",), ("click_date",)], "app", "click_date"
    )
    subtotals = subtotals.agg(
        get(grains, grouping_id().cast("int")).alias("grain"), *aggs
    )
    rollup_df = subtotals.unionByName(
        daily_df.agg(lit("all").alias("grain"), *aggs), allowMissingColumns=True
    )
    return rollup_df.select("grain", "app", "click_date", "clicks", "ip_estimate")


def approx_audience_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a HyperLogLog sketch of IPs per app and day, and merge the sketches to estimate reach at every grain."""
    by_app_date = (
        ClickTables(spark, data_dir)
        .clicks()
        .groupBy("app", col("click_time").cast("date").alias("click_date"))
    )
    daily_df = by_app_date.agg(
        count("*").alias("clicks"), distinct_sketch("ip").alias("addresses")
    )
    return roll_up_audiences(write_output(daily_df, output_dir, "daily_audiences"))


def approx_predictor_bins(
    spark: SparkSession, data_dir: str, bins: int = 100
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for each numeric predictor on the training split."""
    train_df, _ = split_features(ClickTables(spark, data_dir).clicks(), "train")
    return quantile_edges(train_df, catalogue.NUMERIC_PREDICTORS, bins)


def approx_daily_auc(
    spark: SparkSession, data_dir: str, tolerance: float = 0.002
) -> DataFrame:
    """Estimate each plain model's AUC per calendar date and overall ('all'), within ``tolerance``."""
    scored_df = score_with_plain_models(ClickTables(spark, data_dir), ["click_time"])
    click_date = col("click_time").cast("date")
    # Count each click under the null date, which represents 'all', and under its own date if it has one.
    periods = when(click_date.isNull(), array(click_date)).otherwise(
        array(click_date, lit(None))
    )
    exploded_df = scored_df.withColumn("date", explode(periods))
    return binned_auc(
        exploded_df, ["model_name", "date"], "margin", LABEL, tolerance
    ).select(
        "model_name",
        coalesce(col("date").cast("string"), lit("all")).alias("period"),
        "positives",
        "negatives",
        col("auc").alias("auc_estimate"),
    )


def approx_heavy_click_keys(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find the IPs and composite keys that account for at least ``1 / one_in`` of all clicks, in bounded memory."""
    key_sets = [("ip",), ("ip", "app"), catalogue.CLICK_KEY]
    heavy_hitters_df = find_heavy_hitters(
        ClickTables(spark, data_dir).clicks(), key_sets, one_in
    )
    return heavy_hitters_df.withColumnRenamed("count", "click_estimate")
