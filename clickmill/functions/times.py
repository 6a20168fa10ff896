"""Arithmetic on timezone-naive click timestamps. All results are independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofmonth, expr, floor, hour, lit, pmod, when

_TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _seconds_since_epoch(time_col: str) -> Column:
    return (col(time_col) - expr(_EPOCH)).cast("decimal(18, 6)")


def epoch_seconds(time_col: str = "click_time") -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    return floor(_seconds_since_epoch(time_col)).cast("bigint")


def epoch_micros(time_col: str = "click_time") -> Column:
    """Return microseconds since the Unix epoch."""
    return (_seconds_since_epoch(time_col) * 1_000_000).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timezone-naive timestamp."""
    return expr(_EPOCH) + seconds * expr("INTERVAL 1 SECOND")


def hour_start(time_col: str = "click_time") -> Column:
    """Truncate the timestamp to the hour, keeping the date."""
    seconds = epoch_seconds(time_col)
    return from_epoch_seconds(seconds - pmod(seconds, lit(3600)))


def parse_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``, returning null for other formats and invalid dates."""
    return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def with_calendar(df: DataFrame, time_col: str = "click_time") -> DataFrame:
    """Add ``hour`` (0 to 23) and ``day`` (of the month)."""
    return df.withColumns({"hour": hour(time_col), "day": dayofmonth(time_col)})


def with_time_fields(df: DataFrame, time_col: str = "click_time") -> DataFrame:
    """Replace the timestamp with the feature inputs ``hour``, ``day`` and ``second`` (epoch seconds)."""
    return (
        with_calendar(df, time_col)
        .withColumn("second", epoch_seconds(time_col))
        .drop(time_col)
    )
