"""Per-click features that depend on file order or event-time order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    size,
    when,
    zeroifnull,
)

from clickmill.functions.keys import KEY_BUCKETS, composite_key, hash_bucket
from clickmill.functions.times import epoch_micros, epoch_seconds, from_epoch_seconds
from clickmill.operators.features import add_features
from clickmill.operators.group_stats import SmallIntVariance, WeightedRate
from clickmill.operators.ordering import RowOrder
from clickmill.operators.sequences import (
    NO_NEXT_CLICK,
    Earlier,
    NextGap,
    NextRow,
    PreviousRow,
    preceding_distinct_features,
)
from clickmill.operators.timeline import add_burst_start, add_range_counts
from clickmill.plans.catalogue import CLICK_KEY, DEVICE_KEY
from clickmill.plans.group_features import compute_click_features
from clickmill.schemas import FILE_ORDER, LABEL
from clickmill.sources.tables import ClickTables


def coarse_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-based running click counts in file order per device, per app and per (app, channel)."""
    features = [
        Earlier("device_earlier", ("device",)),
        Earlier("app_earlier", ("app",)),
        Earlier("app_channel_earlier", ("app", "channel")),
    ]
    return compute_click_features(ClickTables(spark, data_dir).clicks(), features)


def coarse_next_click(
    spark: SparkSession, data_dir: str, sentinel: int | None = NO_NEXT_CLICK
) -> DataFrame:
    """Compute the seconds to the next click in file order per IP, per channel and per (device, os)."""
    features = [
        NextGap("ip_nextclick", ("ip",), "second", sentinel),
        NextGap("channel_nextclick", ("channel",), "second", sentinel),
        NextGap("device_os_nextclick", ("device", "os"), "second", sentinel),
    ]
    return compute_click_features(ClickTables(spark, data_dir).clicks(), features)


def hashed_next_click(
    spark: SparkSession, data_dir: str, buckets: int = KEY_BUCKETS
) -> DataFrame:
    """Compute each click's next-click gap both by exact key and by hash bucket.

    The two differ only on hash collisions, which shows the accuracy cost of a fixed-size lookup table at serving time.
    """
    bucket = hash_bucket(composite_key(CLICK_KEY), buckets)
    clicks_df = (
        ClickTables(spark, data_dir)
        .clicks()
        .withColumns({"bucket": bucket, "second": epoch_seconds()})
    )
    features = [
        NextGap("nextclick", ("bucket", *CLICK_KEY), "second"),
        NextGap("hashed_nextclick", ("bucket",), "second"),
    ]
    gaps_df = add_features(
        clicks_df, features, RowOrder(clicks_df, FILE_ORDER), shard_key="bucket"
    )
    return gaps_df.select(
        *FILE_ORDER, "bucket", *[feature.name for feature in features]
    )


def past_only_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build count, distinct count, variance and rate features from preceding clicks only, as in online scoring."""
    features = [
        Earlier("past_ip_tcount", ("ip", "day", "hour")),
        *preceding_distinct_features("past_ip_apps", ("ip",), "app", FILE_ORDER),
        *preceding_distinct_features(
            "past_app_channels", ("app",), "channel", FILE_ORDER
        ),
        Earlier("past_ip_app_os_var", ("ip", "app", "os"), "hour", SmallIntVariance),
        Earlier("past_ip_rate", ("ip",), LABEL, WeightedRate),
        Earlier("past_app_rate", ("app",), LABEL, WeightedRate),
    ]
    clicks_df = compute_click_features(ClickTables(spark, data_dir).clicks(), features)
    return clicks_df.drop("past_ip_apps_first", "past_app_channels_first")


def time_ordered_click_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute previous- and next-click gaps by event time, flagging clicks whose next click differs in file order."""
    clicks_df = ClickTables(spark, data_dir).clicks()
    clicks_df = clicks_df.select(
        *FILE_ORDER,
        *CLICK_KEY,
        isnotnull("click_time").alias("has_time"),
        zeroifnull(epoch_micros()).alias("instant"),
        epoch_seconds().alias("second"),
    )
    click_struct = "struct(is_test, seq, second)"
    partition_cols = (*CLICK_KEY, "has_time")
    features_df = add_features(
        clicks_df,
        [NextRow("in_file", CLICK_KEY, click_struct)],
        RowOrder(clicks_df, FILE_ORDER),
        "ip",
    )
    event_time_features = [
        NextRow("in_time", partition_cols, click_struct),
        PreviousRow("previous", partition_cols, "second"),
    ]
    features_df = add_features(
        features_df,
        event_time_features,
        RowOrder(clicks_df, ("instant", *FILE_ORDER)),
        "ip",
    )
    return features_df.select(
        *FILE_ORDER,
        (col("second") - col("previous.value")).alias("prev_gap"),
        (col("in_time.value.second") - col("second")).alias("next_gap"),
        when(col("has_time"), ~col("in_time").eqNullSafe(col("in_file"))).alias(
            "reordered"
        ),
    )


def sliding_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per IP over sliding windows: each click's trailing minute, trailing hour and following hour."""
    clicks_df = (
        ClickTables(spark, data_dir)
        .clicks()
        .select(*FILE_ORDER, "ip", epoch_seconds().alias("second"))
    )
    window_bounds = {
        "last_minute": (-59, 0),
        "last_hour": (-3599, 0),
        "next_hour": (1, 3600),
    }
    return add_range_counts(clicks_df, ["ip"], "second", window_bounds).select(
        *FILE_ORDER, *window_bounds
    )


def click_bursts(
    spark: SparkSession, data_dir: str, max_gap_seconds: int = 60
) -> DataFrame:
    """Sessionize each device's clicks into bursts split at gaps over ``max_gap_seconds``, and aggregate each burst."""
    clicks_df = ClickTables(spark, data_dir).clicks()
    clicks_df = clicks_df.select(
        *DEVICE_KEY, "app", "channel", LABEL, epoch_seconds().alias("second")
    )
    bursts_df = add_burst_start(clicks_df, DEVICE_KEY, "second", max_gap_seconds)
    # App and channel are 16-bit codes, so the collect_set results stay small regardless of burst length.
    return bursts_df.groupBy(
        *DEVICE_KEY, from_epoch_seconds(col("burst_start")).alias("start_time")
    ).agg(
        from_epoch_seconds(F.max("second")).alias("end_time"),
        count("*").alias("clicks"),
        size(collect_set("app")).cast("bigint").alias("apps"),
        size(collect_set("channel")).cast("bigint").alias("channels"),
        count_if(col(LABEL) == 1).alias("positives"),
    )
