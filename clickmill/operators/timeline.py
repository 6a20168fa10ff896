"""Per-key time-window and burst (session) features, at one-second resolution.

Rows are partitioned by the first key. Hot keys are pre-aggregated to one row per time bucket before any window
is applied, and the result is joined back, so task size does not grow with a key's click count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    when,
    zeroifnull,
)

from clickmill.operators.joins import broadcast_if_small, null_safe_join
from clickmill.operators.skew import apply_with_skew_handling


def add_range_counts(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    ranges: Mapping[str, tuple[int, int]],
) -> DataFrame:
    """Count rows with the same key in each named range of seconds relative to the current row (bounds inclusive).

    Rows with a null timestamp get null counts and are not counted. Each count is the difference of two running
    totals, so the cost is linear; a sliding frame would recount the whole range for every row.
    """
    overlap = max(abs(offset) for bounds in ranges.values() for offset in bounds) + 1

    def build_count_cols(
        click_count: Column, *partition_cols: str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(time_col)

        def count_up_to(offset: int) -> Column:
            return zeroifnull(
                F.sum(click_count).over(
                    window.rangeBetween(Window.unboundedPreceding, offset)
                )
            )

        return {
            name: count_up_to(end) - count_up_to(start - 1)
            for name, (start, end) in ranges.items()
        }

    def get_bucket(offset: int) -> Column:
        return floor((col(time_col) + offset) / (4 * overlap))

    def process_hot_keys(hot_df: DataFrame) -> DataFrame:
        """Replicate per-second counts into overlapping time buckets so each bucket can be counted independently."""
        per_second_df = hot_df.groupBy(*keys, time_col).count()
        buckets_df = per_second_df.withColumn(
            "_tile", explode(sequence(get_bucket(-overlap), get_bucket(overlap)))
        )
        counts_df = buckets_df.withColumns(
            build_count_cols(col("count"), *keys, "_tile")
        ).filter(col("_tile") == get_bucket(0))
        return null_safe_join(
            hot_df,
            broadcast_if_small(counts_df.select(*keys, time_col, *ranges)),
            [*keys, time_col],
        )

    def process_regular_keys(regular_df: DataFrame) -> DataFrame:
        return regular_df.withColumns(build_count_cols(lit(1), *keys))

    timestamped_df = apply_with_skew_handling(
        df.filter(isnotnull(time_col)),
        keys[0],
        df.count(),
        light=process_regular_keys,
        heavy=process_hot_keys,
    )
    return timestamped_df.unionByName(
        df.filter(isnull(time_col)), allowMissingColumns=True
    )


def add_burst_start(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: int
) -> DataFrame:
    """Add ``burst_start``, the first second of the row's burst. A gap of more than ``max_gap`` seconds ends a burst.

    Rows with a null timestamp belong to no burst and are dropped.
    """

    def sessionize(intervals_df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(start_col)
        is_same_burst = col(start_col) - lag(end_col).over(window) <= max_gap
        starts_df = intervals_df.withColumn(
            "burst_start", when(is_same_burst, None).otherwise(col(start_col))
        )
        return starts_df.withColumn("burst_start", F.max("burst_start").over(window))

    def process_hot_keys(hot_df: DataFrame) -> DataFrame:
        """Sessionize time buckets. No gap within a bucket can exceed ``max_gap``, so its clicks share one burst."""
        hot_df = hot_df.withColumn("_cell", floor(col(time_col) / (max_gap + 1)))
        buckets_df = hot_df.groupBy(*keys, "_cell").agg(
            F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
        )
        starts_df = sessionize(buckets_df, "_first", "_last").drop("_first", "_last")
        return null_safe_join(
            hot_df, broadcast_if_small(starts_df), [*keys, "_cell"]
        ).drop("_cell")

    def process_regular_keys(regular_df: DataFrame) -> DataFrame:
        return sessionize(regular_df, time_col, time_col)

    return apply_with_skew_handling(
        df.filter(isnotnull(time_col)),
        keys[0],
        df.count(),
        light=process_regular_keys,
        heavy=process_hot_keys,
    )
