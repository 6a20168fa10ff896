"""Backfill of features that depend on a single calendar date into a date-partitioned table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, hour, isnull, lit

from clickmill.operators.features import add_features
from clickmill.operators.group_stats import Count, DistinctCount, SmallIntVariance
from clickmill.operators.ordering import RowOrder
from clickmill.schemas import FILE_ORDER
from clickmill.sources.cache import content_fingerprint_aggs, digest
from clickmill.sources.storage import (
    list_names,
    resolve_output_dir,
    publish,
    read_json,
    staging_path,
    write_json,
)
from clickmill.sources.tables import ClickTables, read_table_or_empty

DAILY_FEATURES = (
    Count("hour_clicks", ("ip", "click_date", "hour")),
    DistinctCount("active_hours", ("ip", "click_date"), "hour"),
    SmallIntVariance("channel_hour_var", ("ip", "click_date", "channel"), "hour"),
)
DAILY_TABLE_SCHEMA = {
    "is_test": "boolean",
    "seq": "bigint",
    "click_date": "date",
    "hour_clicks": "bigint",
    "active_hours": "bigint",
    "channel_hour_var": "double",
}


def _partition_path(day: date | None) -> str:
    return f"click_date={day or '__HIVE_DEFAULT_PARTITION__'}"


def _completion_marker_path(day: date | None) -> str:
    return f"_finished/{day or 'undated'}.json"


def _date_filter(days: Collection[date | None]) -> Column:
    """Build a predicate matching ``days``. The range enables row group skipping; the IN list makes it exact."""
    non_null_days = [day for day in days if day is not None]
    click_date = col("click_date")
    predicate = (
        click_date.between(min(non_null_days), max(non_null_days))
        & click_date.isin(non_null_days)
        if non_null_days
        else lit(False)
    )
    return predicate | isnull("click_date") if None in days else predicate


def backfill(
    clicks_df: DataFrame,
    path: str,
    redo: Collection[date | None] = (),
    dates_per_pass: int = 31,
) -> list[date | None]:
    """Write the date partitions that are not marked complete or are listed in ``redo``. Return the dates written.

    Each completion marker stores the date's click count and fingerprint, so a late or corrected click triggers
    a rewrite of that date. None represents clicks with a null timestamp. Dates are processed in batches, but each
    is published and marked complete separately, so other partitions are not touched.
    """
    spark = clicks_df.sparkSession
    clicks_df = clicks_df.withColumns(
        {"click_date": col("click_time").cast("date"), "hour": hour("click_time")}
    )
    clicks_df = clicks_df.select(*FILE_ORDER, "ip", "channel", "click_date", "hour")
    daily_stats = (
        clicks_df.groupBy("click_date")
        .agg(*content_fingerprint_aggs(clicks_df.columns))
        .collect()
    )
    markers = {
        day: {"clicks": count, "fingerprint": digest(hashes, DAILY_FEATURES)}
        for day, count, *hashes in daily_stats
    }
    existing_paths = set(list_names(spark, path))
    pending_days = [
        day
        for day in sorted(markers, key=_partition_path)
        if day in redo
        or _partition_path(day) not in existing_paths
        or read_json(spark, f"{path}/{_completion_marker_path(day)}") != markers[day]
    ]
    for offset in range(0, len(pending_days), dates_per_pass):
        batch_days = pending_days[offset : offset + dates_per_pass]
        staging_dir = staging_path(f"{path}/pass")
        batch_df = clicks_df.filter(_date_filter(batch_days))
        batch_df = add_features(
            batch_df, DAILY_FEATURES, RowOrder(batch_df, FILE_ORDER), shard_key="ip"
        )
        batch_df.select(*DAILY_TABLE_SCHEMA).write.partitionBy("click_date").parquet(
            staging_dir
        )
        for day in batch_days:
            if _partition_path(day) in existing_paths:
                write_json(
                    spark,
                    {"being_replaced": True},
                    f"{path}/{_completion_marker_path(day)}",
                )
            publish(
                spark,
                f"{staging_dir}/{_partition_path(day)}",
                f"{path}/{_partition_path(day)}",
            )
            write_json(spark, markers[day], f"{path}/{_completion_marker_path(day)}")
    return pending_days


def daily_feature_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill daily features for new or changed dates, and return the feature rows for all dates in both logs."""
    clicks_df = ClickTables(spark, data_dir).clicks()
    path = f"{resolve_output_dir(spark, output_dir)}/daily_features"
    backfill(clicks_df, path)
    days = [
        day
        for (day,) in clicks_df.select(col("click_time").cast("date"))
        .distinct()
        .collect()
    ]
    return read_table_or_empty(spark, path, DAILY_TABLE_SCHEMA).filter(
        _date_filter(days)
    )
