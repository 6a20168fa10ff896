"""Null-safe equi-joins and size-checked broadcasts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from clickmill.operators import sizing
from clickmill.sources.storage import compute_once


def materialize_and_check_broadcast(
    summary: DataFrame, known_row_count: int | None = None
) -> tuple[DataFrame, bool]:
    """Return the materialized summary and whether it is within the broadcast limit.

    Pass ``known_row_count`` only if the summary is already materialized and counted.
    """
    # A checkpoint keeps its source's attribute IDs, which can make columns ambiguous when joined back to the source.
    summary = (compute_once(summary) if known_row_count is None else summary).toDF(
        *summary.columns
    )
    row_count = summary.count() if known_row_count is None else known_row_count
    return summary, row_count <= sizing.limit(
        summary.sparkSession, sizing.MAX_BROADCAST_ROWS
    )


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Materialize a summary and add a broadcast hint if it is within the row limit.

    Larger summaries use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    summary, can_broadcast = materialize_and_check_broadcast(summary)
    return broadcast(summary) if can_broadcast else summary


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, dropping the key columns of ``right``."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def build_group_lookup(
    summary: DataFrame,
    keys: Sequence[str],
    size_col: str,
    known_row_count: int | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Materialize a summary with one row per group and return a function that joins it to a DataFrame.

    A small summary is broadcast in full. Otherwise only the hot keys, identified by ``size_col``, are broadcast.
    Rows with hot keys are salted to avoid skew in the shuffle join that handles the remaining keys.
    """
    summary, can_broadcast = materialize_and_check_broadcast(summary, known_row_count)
    if can_broadcast:
        return lambda df: null_safe_join(df, broadcast(summary.drop(size_col)), keys)
    values = struct(
        *[name for name in summary.columns if name not in (*keys, size_col)]
    )
    # Fewer than n groups can each hold more than 1/n of the rows, which bounds the broadcast size.
    max_hot_keys = sizing.limit(summary.sparkSession, sizing.MAX_BROADCAST_ROWS)
    ((row_count,),) = summary.agg(F.sum(size_col)).collect()
    hot_df = broadcast(
        summary.filter(col(size_col) * float(max_hot_keys) > row_count).select(
            *keys, values.alias("_hot")
        )
    )
    lookup_df = summary.select(*keys, lit(-1).alias("_salt"), values.alias("_values"))

    def join_summary(df: DataFrame) -> DataFrame:
        salt = when(isnull("_hot"), -1).otherwise(spark_partition_id())
        joined = null_safe_join(
            null_safe_join(df, hot_df, keys).withColumn("_salt", salt),
            lookup_df,
            [*keys, "_salt"],
        )
        return joined.withColumn("_values", coalesce("_hot", "_values")).select(
            *df.columns, "_values.*"
        )

    return join_summary
