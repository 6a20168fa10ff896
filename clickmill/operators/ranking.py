"""Exact rank statistics, such as ROC AUC, computed without sorting a whole group in one task.

Rows are first counted per distinct score, so any number of ties reduces to one row. The scores are then
range-partitioned into *bands*, which are ranked independently and combined using their totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    spark_partition_id,
    try_divide,
    zeroifnull,
)

from clickmill.operators import sizing
from clickmill.operators.joins import (
    broadcast_if_small,
    build_group_lookup,
    null_safe_join,
)
from clickmill.sources.storage import checkpoint

BAND_COL = "band"

# Pair counts overflow a bigint long before row counts do.
_PAIR_COUNT_TYPE = "decimal(38, 0)"

# A task that aggregates after the shuffle holds each row in memory twice.
_GROUPED_ROW_WEIGHT = 2


def _sum_before(column: str, window) -> Column:
    return zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _with_band(
    counts: DataFrame, by: Sequence[str], num_bands: int | None = None
) -> DataFrame:
    """Assign bands by range partitioning, which keeps them balanced for any distribution of scores and groups."""
    partitioned = (
        counts.repartitionByRange(num_bands, *by, "score")
        if num_bands
        else counts.repartitionByRange(*by, "score")
    )
    return partitioned.withColumn(BAND_COL, spark_partition_id())


def class_counts(label_col: str) -> list[Column]:
    """Return aggregate expressions counting ``positives`` (label 1) and ``negatives`` (label 0)."""
    return [
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    ]


def score_counts(
    df: DataFrame, by: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct ``score``, excluding null scores."""
    return (
        df.filter(isnotnull(score_col))
        .groupBy(*by, col(score_col).alias("score"))
        .agg(*class_counts(label_col))
    )


def auc_from_bands(bands: DataFrame, by: Sequence[str]) -> DataFrame:
    """Combine bands into ``positives``, ``negatives`` and ``auc`` per group.

    Each input row holds a band's class counts and ``points``: 2 for each positive-negative pair in the band
    where the positive scores higher, and 1 for each tied pair.
    """
    negatives_below = _sum_before(
        "negatives", Window.partitionBy(*by).orderBy(BAND_COL)
    )
    points = (
        col("points").cast(_PAIR_COUNT_TYPE)
        + col("positives").cast(_PAIR_COUNT_TYPE) * negatives_below * 2
    )
    totals = bands.withColumn("points", points).groupBy(*by)
    totals = totals.agg(
        *[F.sum(name).alias(name) for name in ("positives", "negatives", "points")]
    )
    auc = try_divide(
        col("points").cast("double"), lit(2.0) * col("positives") * col("negatives")
    )
    return totals.select(*by, "positives", "negatives", auc.alias("auc"))


def _auc_from_banded_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    negatives_below = _sum_before(
        "negatives", Window.partitionBy(BAND_COL, *by).orderBy("score")
    )
    points = col("positives").cast("double") * (negatives_below * 2 + col("negatives"))
    bands = counts.withColumn("points", points).groupBy(BAND_COL, *by)
    return auc_from_bands(
        bands.agg(
            *[F.sum(name).alias(name) for name in ("positives", "negatives", "points")]
        ),
        by,
    )


def auc_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute AUC per group from ``positives`` and ``negatives`` counts, with one row per distinct ``score``."""
    return _auc_from_banded_counts(_with_band(counts, by), by)


def auc_from_partial_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like ``auc_from_counts``, but for a materialized table of partial counts, which are summed per score.

    The table size determines the number of bands. Each band gets its own task, regardless of the shuffle partition count.
    """
    num_bands = sizing.task_count(
        counts.sparkSession, counts.count(), weight=_GROUPED_ROW_WEIGHT
    )
    grouped = (
        _with_band(counts, by, num_bands)
        .repartitionById(num_bands, BAND_COL)
        .groupBy(BAND_COL, *by, "score")
    )
    return _auc_from_banded_counts(
        grouped.agg(*[F.sum(name).alias(name) for name in ("positives", "negatives")]),
        by,
    )


def roc_auc(
    df: DataFrame, by: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute ROC AUC per group: the probability that a positive scores above a negative, counting ties as half.

    The result has ``positives``, ``negatives`` and ``auc``, which is null if either class is absent.
    """
    return auc_from_counts(score_counts(df, by, score_col, label_col), by)


def with_counts_above(
    counts: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``<column>_above`` and ``<column>_total`` for each count column, given one row per group and ``score``.

    ``<column>_above`` sums the rows with a strictly higher score, and ``<column>_total`` sums the whole group.
    The sort uses ``num_partitions`` partitions, defaulting to the session's shuffle partition count.
    """
    counts = checkpoint(_with_band(counts, by, num_partitions))
    group_window = Window.partitionBy(*by).orderBy(desc(BAND_COL))
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bands = counts.groupBy(*by, BAND_COL).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    bands = bands.select(
        *by,
        BAND_COL,
        *[_sum_before(name, group_window).alias(f"{name}_above") for name in columns],
        *[
            F.sum(name).over(unbounded_window).alias(f"{name}_total")
            for name in columns
        ],
    )
    band_window = Window.partitionBy(BAND_COL, *by).orderBy(desc("score"))
    above_cols = {
        f"{name}_above": col(f"{name}_above") + _sum_before(name, band_window)
        for name in columns
    }
    partitioned = (
        counts.repartitionById(num_partitions, BAND_COL) if num_partitions else counts
    )
    return (
        null_safe_join(partitioned, broadcast_if_small(bands), [*by, BAND_COL])
        .withColumns(above_cols)
        .drop(BAND_COL)
    )


def mean_rank_share(
    scores: DataFrame, by: Sequence[str], ranking_col: str, output_col: str
) -> DataFrame:
    """Aggregate rows that differ only in ``ranking_col`` and ``score``, with their mean percentile rank as ``output_col``.

    A row's percentile rank is the fraction of rows in its ranking and ``by`` group that score lower, counting ties
    (including the row itself) as half. Every ranking must contain the same rows. Ranks are summed as integers, so the
    result does not depend on summation order. ``scores`` should be materialized, since it is counted to size partitions.
    """
    rank_keys = [ranking_col, *by]
    num_partitions = sizing.task_count(
        scores.sparkSession, scores.count(), weight=_GROUPED_ROW_WEIGHT
    )
    tie_counts = scores.groupBy(*rank_keys, "score").agg(count("*").alias("_ties"))
    counts = with_counts_above(tie_counts, rank_keys, ["_ties"], num_partitions)
    rank_x2 = (2 * (col("_ties_total") - col("_ties_above")) - col("_ties")).alias(
        "_halves"
    )
    join_ranks = build_group_lookup(
        counts.select(*rank_keys, "score", "_ties", "_ties_total", rank_x2),
        [*rank_keys, "score"],
        "_ties",
    )
    row_keys = [
        column for column in scores.columns if column not in (ranking_col, "score")
    ]
    # The join spreads a row's scores across partitions, so map-side aggregation would only waste task memory.
    grouped = (
        join_ranks(scores).repartition(num_partitions, *row_keys).groupBy(*row_keys)
    )
    return grouped.agg(
        (F.sum("_halves") / (2 * F.sum("_ties_total"))).alias(output_col)
    )
