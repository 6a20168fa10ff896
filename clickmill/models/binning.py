"""Feature binning for tree training."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    isnan,
    isnotnull,
    least,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from clickmill.operators.joins import broadcast_if_small
from clickmill.operators.ranking import with_counts_above

# Each categorical predictor reserves one bin for rare values and one for values unseen in training.
_RESERVED_BINS = 2


def _frequency_rank(count_col: str, value_col: str) -> Column:
    """Rank each feature's codes (at most 65,536) from 0, by descending frequency and then ascending value."""
    return (
        row_number().over(
            Window.partitionBy("feature").orderBy(desc(count_col), value_col)
        )
        - 1
    )


def learn_vocabulary(
    df: DataFrame, columns: Sequence[str], is_train: Column, bin_count: int
) -> DataFrame:
    """Assign a ``bin_no`` to each non-null value in ``columns``, based on the rows matching ``is_train``.

    Each frequent value gets its own bin. The last two bins hold rare values and values unseen in training.
    """
    counts = (
        df.unpivot(is_train.alias("trains"), list(columns), "feature", "feature_value")
        .filter(isnotnull("feature_value"))
        .groupBy("feature", "feature_value")
        .agg(
            count_if("trains").alias("train_rows"),
            count_if(~col("trains")).alias("other_rows"),
        )
    )
    seen_bin = least(
        _frequency_rank("train_rows", "feature_value"), lit(bin_count - _RESERVED_BINS)
    )
    return counts.withColumn(
        "bin_no", when(col("train_rows") > 0, seen_bin).otherwise(bin_count - 1)
    )


def apply_vocabulary(
    df: DataFrame, vocabulary: DataFrame, columns: Sequence[str], bin_count: int
) -> DataFrame:
    """Replace values in ``columns`` with bin numbers. Nulls and out-of-vocabulary values map to the unseen bin."""
    pivoted = (
        vocabulary.groupBy("feature_value")
        .pivot("feature", list(columns))
        .max("bin_no")
    )
    lookup = broadcast_if_small(pivoted)
    for name in columns:
        column_lookup = lookup.select(
            col("feature_value").alias(name), col(name).alias("_bin")
        )
        binned = df.join(column_lookup, name, "left").withColumn(
            name, coalesce("_bin", lit(bin_count - 1))
        )
        df = binned.select(*df.columns)
    return df


@dataclass(frozen=True)
class Bins:
    """Bins for one predictor. Bin 0 holds missing values, and the last bin holds values not covered by ``points``.

    Each sorted point is a bin's upper edge or, for a categorical predictor, its only value.
    """

    points: tuple[float, ...]
    categorical: bool

    @property
    def values(self) -> np.ndarray:
        """A representative value for each bin, which any split on these bins routes like the rest of the bin."""
        return np.array([np.nan, *self.points, np.inf])

    @property
    def code_type(self) -> np.dtype:
        """The smallest dtype that can hold every bin number."""
        return np.min_scalar_type(len(self.points) + 1)

    def codes(self, column: np.ndarray) -> np.ndarray:
        """Return the bin number of each value."""
        values = self.values
        codes = values[1:-1].searchsorted(column) + 1
        if self.categorical:
            codes[values[codes] != column] = len(values) - 1
        codes[np.isnan(column)] = 0
        return codes.astype(self.code_type)


def learn_bins(
    df: DataFrame, predictors: Sequence[str], categorical: Sequence[str], max_bins: int
) -> dict[str, Bins]:
    """Fit up to ``max_bins`` bins per predictor: the most frequent categories, or roughly equal-frequency ranges.

    Value counts are exact, with no sampling, and are ranked by range partition rather than in a single task.
    Predictors are keyed by index, since hashing and comparing a name for every value costs more than counting it.
    """
    names = list(dict.fromkeys(predictors))
    values = array(*[col(name).cast("double") for name in names])
    values = df.select(posexplode(values).alias("feature", "value"))
    counts = (
        values.filter(~isnan("value") & isnotnull("value"))
        .groupBy("feature", "value")
        .count()
    )
    is_categorical = col("feature").isin(
        [index for index, name in enumerate(names) if name in categorical]
    )
    value = col("value")
    sort_key = struct(
        when(is_categorical, col("count")),
        when(is_categorical, -value).otherwise(value),
    )
    ranked = with_counts_above(
        counts.withColumns({"score": sort_key, "one": lit(1)}),
        ["feature"],
        ["count", "one"],
    )

    total = col("count_total")
    cumulative = total - col("count_above")
    crosses_quantile = floor(cumulative * max_bins / total) > floor(
        (cumulative - col("count")) * max_bins / total
    )
    is_edge = (cumulative < total) & (crosses_quantile | (col("one_total") <= max_bins))
    is_frequent = col("one_above") < max_bins - _RESERVED_BINS
    points = defaultdict(list)
    for row in (
        ranked.filter(when(is_categorical, is_frequent).otherwise(is_edge))
        .select("feature", "value")
        .collect()
    ):
        points[names[row.feature]].append(row.value)
    return {
        name: Bins(tuple(sorted(points[name])), name in categorical)
        for name in predictors
    }
