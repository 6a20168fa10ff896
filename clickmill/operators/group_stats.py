"""Aggregate features over each row's entire group. Null keys form their own group, and null values are ignored."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    grouping_id,
    isnotnull,
    lit,
    struct,
    try_divide,
    var_samp,
    when,
)

from clickmill.functions.statistics import variance_from_sums, weighted_rate
from clickmill.operators.joins import build_group_lookup
from clickmill.schemas import LABEL
from clickmill.sources.storage import compute_once


@dataclass(frozen=True)
class Feature:
    """An output column ``name`` computed from ``value`` (a column or SQL expression), grouped by ``keys``."""

    name: str
    keys: Sequence[str]
    value: str = "1"


class GroupStat(Feature):
    """A feature built from Spark aggregates, usable both in a ``groupBy`` and over a window."""

    # Whether the aggregates of two sets of rows can be summed to get the aggregates of their union.
    additive: ClassVar[bool] = False

    def aggregates(self, value: Column) -> list[Column]:
        """Return the aggregate expressions this feature requires."""
        raise NotImplementedError

    def finish(self, *aggregates: Column) -> Column:
        """Compute the final feature value from its aggregates."""
        return aggregates[0]

    def column(self) -> Column:
        """Return the aliased feature expression for use in ``agg``."""
        return self.finish(*self.aggregates(expr(self.value))).alias(self.name)


class Count(GroupStat):
    """The group's row count, or its non-null count if ``value`` is given."""

    additive = True

    def aggregates(self, value):
        return [F.count(value)]


@dataclass(frozen=True)
class DistinctCount(GroupStat):
    """The exact number of distinct values. ``value`` must name a column that is not a grouping key."""

    def __post_init__(self):
        if self.value in self.keys:
            raise ValueError(
                f"{self.name} counts {self.value}, which is one of its own keys."
            )

    def aggregates(self, value):
        return [count_distinct(value)]


class Min(GroupStat):
    """The minimum value."""

    def aggregates(self, value):
        return [F.min(value)]


class Mean(GroupStat):
    """The arithmetic mean, or null if there are no values."""

    additive = True

    def aggregates(self, value):
        return [F.sum(value.cast("double")), F.count(value)]

    def finish(self, total, count):
        return try_divide(total, count)


class Variance(GroupStat):
    """The sample variance of any numeric column: null for fewer than two values, and exactly 0 if all are equal."""

    def aggregates(self, value):
        return [var_samp(value), F.min(value), F.max(value)]

    def finish(self, variance, min_value, max_value):
        return when(min_value == max_value, variance * 0).otherwise(variance)


class SmallIntVariance(GroupStat):
    """The sample variance of small integers such as hours, with bitwise-reproducible results."""

    additive = True

    def aggregates(self, value):
        return [F.count(value), F.sum(value), F.sum(value.cast("bigint") * value)]

    def finish(self, count, total, sum_of_squares):
        return variance_from_sums(count, total, sum_of_squares)


class Sum(GroupStat):
    """The sum, or 0 if there are no values."""

    additive = True

    def aggregates(self, value):
        return [F.sum(value)]

    def finish(self, total):
        return coalesce(total, lit(0))


class WeightedRate(GroupStat):
    """The mean of a 0/1 label, shrunk towards 0 for groups with few labels. Null if there are no labels."""

    additive = True

    def aggregates(self, value):
        return [F.sum(value), F.count(value)]

    def finish(self, positives, label_count):
        return weighted_rate(positives, label_count)


def attributed_rate(*keys: str, label: str = LABEL) -> WeightedRate:
    """Create a weighted conversion rate feature named after its keys, e.g. ``ip_app_attributed_rate``."""
    return WeightedRate("_".join([*keys, "attributed_rate"]), keys, label)


def group_features_by_keys(features: Iterable[Feature]) -> dict[tuple[str, ...], list]:
    """Group features by their keys so that they can share an aggregation."""
    features_by_keys = {}
    for feature in features:
        features_by_keys.setdefault(tuple(feature.keys), []).append(feature)
    return features_by_keys


def _aggregate_grouping_sets(
    source: DataFrame, stats_by_keys: Mapping[tuple[str, ...], Sequence[GroupStat]]
) -> DataFrame:
    """Aggregate ``source`` by every key list in a single scan, returning one row per group.

    Each row has the key list index (``_list``), the keys, the group size (``_size``) and the statistics.
    A distinct count uses a finer grouping set with its value column as an extra key, then counts those groups.
    """
    stats = [stat for key_stats in stats_by_keys.values() for stat in key_stats]
    distinct = [stat for stat in stats if isinstance(stat, DistinctCount)]
    all_keys = sorted({key for keys in stats_by_keys for key in keys})
    columns = sorted({*all_keys, *(stat.value for stat in distinct)})

    def is_grouping_set(*names: str) -> Column:
        return col("_set") == sum(
            2**bit for bit, name in enumerate(reversed(columns)) if name not in names
        )

    key_sets = {
        keys: [
            keys,
            *((*keys, stat.value) for stat in distinct if tuple(stat.keys) == keys),
        ]
        for keys in stats_by_keys
    }
    grouping_sets = sorted(
        {tuple(sorted(names)) for sets in key_sets.values() for names in sets}
    )
    agg_df = source.groupingSets(grouping_sets, *columns).agg(
        grouping_id().alias("_set"),
        F.count("*").alias("_size"),
        *[stat.column() for stat in stats if stat not in distinct],
    )

    def tag_group(index: int, keys: tuple[str, ...]) -> Column:
        masked_keys = [when(lit(key in keys), col(key)).alias(key) for key in all_keys]
        group = struct(lit(index).alias("_list"), *masked_keys)
        is_needed = reduce(or_, (is_grouping_set(*names) for names in key_sets[keys]))
        return when(
            is_needed,
            struct(group.alias("group"), is_grouping_set(*keys).alias("is_whole")),
        )

    def finalize_stat(stat: GroupStat) -> Column:
        if stat in distinct:
            return F.count(
                when(is_grouping_set(*stat.keys, stat.value), col(stat.value))
            ).alias(stat.name)
        return F.max(when(col("_use.is_whole"), col(stat.name))).alias(stat.name)

    tagged = agg_df.withColumn(
        "_use", explode(array(*starmap(tag_group, enumerate(stats_by_keys))))
    ).filter(isnotnull("_use"))
    grouped = tagged.groupBy(
        *[col(f"_use.group.{name}").alias(name) for name in ("_list", *all_keys)]
    )
    return grouped.agg(*map(finalize_stat, [Count("_size", ()), *stats]))


def learn_group_stats(
    source: DataFrame, stats: Iterable[GroupStat]
) -> Callable[[DataFrame], DataFrame]:
    """Aggregate ``source`` for all key lists in one scan and return a function that joins the result to a DataFrame.

    Groups are partially aggregated before the shuffle, so group size does not matter. The target DataFrame
    is not shuffled as long as the summaries can be broadcast. Unseen groups get nulls.
    """
    stats_by_keys = group_features_by_keys(stats)
    if not stats_by_keys:
        return lambda df: df
    summaries = compute_once(_aggregate_grouping_sets(source, stats_by_keys))
    row_counts = dict(summaries.groupBy("_list").count().collect())

    def build_lookup(
        index: int, keys: Sequence[str]
    ) -> Callable[[DataFrame], DataFrame]:
        summary = summaries.filter(col("_list") == index).select(
            *keys, "_size", *[stat.name for stat in stats_by_keys[keys]]
        )
        return build_group_lookup(summary, keys, "_size", row_counts.get(index, 0))

    lookups = list(starmap(build_lookup, enumerate(stats_by_keys)))
    return lambda df: reduce(DataFrame.transform, lookups, df)


def add_group_stats(df: DataFrame, stats: Iterable[GroupStat]) -> DataFrame:
    """Add group statistics to each row without dropping or duplicating rows."""
    return learn_group_stats(df, stats)(df)
