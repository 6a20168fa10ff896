"""Approximate aggregations with known error bounds, for logs where exact computation is too expensive."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    hll_sketch_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from clickmill.functions.keys import composite_key, row_hash
from clickmill.operators.joins import broadcast_if_small, null_safe_join
from clickmill.operators.ranking import auc_from_counts, class_counts, score_counts
from clickmill.sources.storage import checkpoint

# HyperLogLog with 2^14 registers: a standard error of 0.8% in at most 16 KiB, and far less for small sets.
_HLL_PRECISION_BITS = 14

# A single task merges the partial sketches of a global aggregation, so their number must be capped.
_MAX_PARTIAL_SKETCHES = 4096


def distinct_sketch(column: str) -> Column:
    """Aggregate the column's distinct non-null values into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(column, _HLL_PRECISION_BITS)


def quantile_edges(
    df: DataFrame, columns: Sequence[str], bins: int, rank_error: float = 0.0005
) -> DataFrame:
    """Return the ``bins - 1`` approximate equal-frequency bin edges and the ``value_count`` for each ``feature``."""
    probabilities = lit([edge / bins for edge in range(1, bins)])
    summary_aggs = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("value_count"),
            percentile_approx(
                col(name).cast("double"), probabilities, round(1 / rank_error)
            ).alias("edges"),
        )
        for name in columns
    ]
    summary_df = (
        df.coalesce(_MAX_PARTIAL_SKETCHES)
        .agg(array(*summary_aggs).alias("all"))
        .select(inline("all"))
    )
    edges_df = summary_df.select(
        "feature", "value_count", posexplode("edges").alias("place", "edge")
    )
    return edges_df.select(
        "feature", (col("place") + 1).alias("edge_no"), "value_count", "edge"
    )


def find_heavy_hitters(
    df: DataFrame, key_sets: Sequence[Sequence[str]], one_in: int
) -> DataFrame:
    """Return ``key_set``, ``group_key`` and ``count`` for groups with at least ``1 / one_in`` of all rows.

    The first scan keeps a fixed number of Misra-Gries counters per key set, with no false negatives in
    any row order. The second scan counts only those candidates, so no other groups are shuffled.
    """
    names = ["_".join(keys) for keys in key_sets]
    hashes_df = df.select(
        *[row_hash(keys).alias(name) for keys, name in zip(key_sets, names)]
    )
    (candidates,) = (
        hashes_df.coalesce(_MAX_PARTIAL_SKETCHES)
        .freqItems(names, 1 / (one_in + 1))
        .collect()
    )

    def select_candidates(
        keys: Sequence[str], name: str, hashes: list[int]
    ) -> DataFrame:
        matched_df = df.withColumn("_hash", row_hash(keys)).filter(
            f"_hash IN ({', '.join(map(str, hashes)) or 'NULL'})"
        )
        return matched_df.select(
            lit(name).alias("key_set"), composite_key(keys).alias("group_key")
        )

    counts_df = (
        reduce(DataFrame.union, map(select_candidates, key_sets, names, candidates))
        .groupBy("key_set", "group_key")
        .count()
    )
    return counts_df.filter(col("count") * one_in >= df.count())


def binned_auc(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    label_col: str,
    tolerance: float,
    bin_width: float = 2**-9,
) -> DataFrame:
    """Approximate ``roc_auc`` within ``tolerance``, using a histogram whose size is independent of the row count.

    Pairs in the same bin count as ties, so the histogram also gives a worst-case error bound. The rare
    groups whose bound exceeds ``tolerance`` are ranked exactly in a second scan.
    """
    histogram = df.filter(isnotnull(score_col)).groupBy(
        *keys, floor(col(score_col) / bin_width).alias("bin")
    )
    histogram = histogram.agg(
        *class_counts(label_col),
        (F.min(score_col) < F.max(score_col)).alias("is_mixed"),
    )
    histogram = checkpoint(histogram.withColumnRenamed("bin", "score"))
    ambiguous_pairs = F.sum(
        when(col("is_mixed"), col("positives").cast("double") * col("negatives"))
    )
    exceeds_tolerance = ambiguous_pairs / 2 > F.sum("positives") * tolerance * F.sum(
        "negatives"
    )
    fallback_keys_df = broadcast_if_small(
        histogram.groupBy(*keys)
        .agg(exceeds_tolerance.alias("too_far"))
        .filter("too_far")
        .select(*keys)
    )
    counts_df = histogram.drop("is_mixed")
    if not fallback_keys_df.isEmpty():
        exact_df = score_counts(
            null_safe_join(df, fallback_keys_df, keys, "left_semi"),
            keys,
            score_col,
            label_col,
        )
        counts_df = null_safe_join(
            counts_df, fallback_keys_df, keys, "left_anti"
        ).unionByName(exact_df)
    return auc_from_counts(counts_df, keys)
