"""Detection and handling of hot keys, which have too many rows for one task."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from clickmill.operators import sizing
from clickmill.operators.joins import build_group_lookup

# Splitting a smaller key costs more in extra stages than it saves.
_MIN_HEAVY_ROWS = 100_000

# Expected number of sampled rows for a key at the threshold, which estimates key sizes to within about 7%.
_PROBE_HITS = 200

# Maximum number of hot keys in an IN predicate, which is pushed down to the scan. Above this, a join is used.
_MOST_NAMED_KEYS = 1000


def hot_key_threshold(spark: SparkSession, row_count: int, weight: int = 1) -> int:
    """Return the row count above which a key is hot: half a task's rows at any table size, subject to a minimum."""
    min_threshold = min(_MIN_HEAVY_ROWS, sizing.limit(spark, sizing.ROWS_PER_TASK))
    return max(
        min_threshold,
        row_count // (2 * sizing.task_count(spark, row_count, weight=weight)),
    )


def mark_hot_keys(
    rows: DataFrame, key: str, row_count: int, weight: int = 1
) -> DataFrame | None:
    """Add a ``_heavy`` flag that is true for keys above ``hot_key_threshold``. Return None if there are no hot keys.

    Key sizes are estimated from a random sample of the key column. They only affect how a key's rows are
    processed, never the result.
    """
    threshold = hot_key_threshold(rows.sparkSession, row_count, weight)
    if row_count <= threshold:
        return None
    fraction = min(1.0, _PROBE_HITS / threshold)
    hot_keys_df = (
        rows.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .count()
        .filter(col("count") > threshold * fraction)
    )
    hot_keys = [row[key] for row in hot_keys_df.take(_MOST_NAMED_KEYS + 1)]
    if not hot_keys:
        return None
    if len(hot_keys) > _MOST_NAMED_KEYS:
        marked_df = build_group_lookup(
            hot_keys_df.withColumn("_heavy", lit(True)), [key], "count"
        )(rows)
        return marked_df.withColumn("_heavy", isnotnull("_heavy"))
    is_hot_key = col(key).isin([value for value in hot_keys if value is not None])
    return rows.withColumn(
        "_heavy", when(isnull(key), None in hot_keys).otherwise(is_hot_key)
    )


def apply_with_skew_handling(
    rows: DataFrame,
    key: str,
    row_count: int,
    light: Callable[[DataFrame], DataFrame],
    heavy: Callable[[DataFrame], DataFrame],
    weight: int = 1,
) -> DataFrame:
    """Apply ``light`` to regular keys, repartitioned once by ``key``, and ``heavy`` to hot keys.

    Both must produce the same columns and values. ``light`` may use windows over a whole key; ``heavy`` must
    distribute a key across many tasks. A row in ``light`` uses the memory of ``weight`` standard rows.
    """
    num_partitions = sizing.task_count(rows.sparkSession, row_count, weight=weight)
    marked_df = mark_hot_keys(rows, key, row_count, weight)
    if marked_df is None:
        return light(rows.repartition(num_partitions, key))
    regular_df, hot_df = (
        marked_df.filter(predicate).drop("_heavy")
        for predicate in ("NOT _heavy", "_heavy")
    )
    return light(regular_df.repartition(num_partitions, key)).unionByName(heavy(hot_df))
