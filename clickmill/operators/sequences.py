"""Order-dependent features computed from the preceding or following rows of a group.

A group may be far too large for one task. Each feature is therefore computed within an ordered block
and combined with a *carry*: a few aggregate values that summarise the group's rows in all other blocks.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from clickmill.operators.group_stats import (
    Count,
    Feature,
    GroupStat,
    Min,
    group_features_by_keys,
)
from clickmill.operators.ordering import BLOCK_COL, RowOrder

# Sentinel timestamp, in epoch seconds, used when a key has no next click.
NO_NEXT_CLICK = 3_000_000_000


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class SequenceFeature(Feature):
    """A feature that depends on the order of a group's rows."""

    # Whether the summary requires a sort-based aggregation, as aggregates of structs do.
    sorts_to_summarise: ClassVar[bool] = False

    def summarise(self, value: Column, position: Column) -> list[Column]:
        """Return the aggregate expressions that summarise one group within one block."""
        raise NotImplementedError

    def carry(self, summary: Column, cross_block_window: WindowSpec) -> Column:
        """Compute a block's carry for one summary column, using a window over the group's ordered blocks."""
        raise NotImplementedError

    def over(
        self, value: Column, window: WindowSpec, carry_values: Sequence[Column] = ()
    ) -> Column:
        """Compute the feature over an ordered window, which must span the whole group if ``carry_values`` is empty."""
        raise NotImplementedError


@dataclass(frozen=True)
class Earlier(SequenceFeature):
    """An additive statistic over the group's strictly preceding rows. Defaults to a zero-based running count."""

    statistic: type[GroupStat] = Count

    def __post_init__(self):
        if not self.statistic.additive:
            raise ValueError(
                f"{self.statistic.__name__} cannot be accumulated row by row."
            )

    @property
    def _stat(self) -> GroupStat:
        return self.statistic(self.name, self.keys, self.value)

    def summarise(self, value, position):
        return self._stat.aggregates(value)

    def carry(self, summary, cross_block_window):
        return F.sum(summary).over(_preceding_rows_window(cross_block_window))

    def over(self, value, window, carry_values=()):
        totals = [
            aggregate.over(_preceding_rows_window(window))
            for aggregate in self._stat.aggregates(value)
        ]
        if carry_values:
            totals = [
                zeroifnull(total) + zeroifnull(carry)
                for total, carry in zip(totals, carry_values)
            ]
        return self._stat.finish(*totals)


class PrecedingMax(SequenceFeature):
    """The maximum value over the group's strictly preceding rows."""

    def summarise(self, value, position):
        return [F.max(value)]

    def carry(self, summary, cross_block_window):
        return F.max(summary).over(_preceding_rows_window(cross_block_window))

    def over(self, value, window, carry_values=()):
        running_max = F.max(value).over(_preceding_rows_window(window))
        return greatest(running_max, *carry_values) if carry_values else running_max


class NextRow(SequenceFeature):
    """A struct holding the ``value`` of the group's next row. The struct is null if there is no next row."""

    step = 1
    sorts_to_summarise = True

    @staticmethod
    def _boxed(value: Column) -> Column:
        return struct(value.alias("value"))

    def summarise(self, value, position):
        boundary_agg = min_by if self.step > 0 else max_by
        return [boundary_agg(self._boxed(value), position)]

    def carry(self, summary, cross_block_window):
        return lead(summary, self.step).over(cross_block_window)

    def over(self, value, window, carry_values=()):
        value_struct = (
            when(col("_is_row"), self._boxed(value))
            if carry_values
            else self._boxed(value)
        )
        return coalesce(lead(value_struct, self.step).over(window), *carry_values)


class PreviousRow(NextRow):
    """Like ``NextRow``, but for the group's previous row."""

    step = -1


@dataclass(frozen=True)
class NextGap(NextRow):
    """The next row's integer value minus the current row's; null if either is null.

    ``stand_in`` is the default next value for a group's last row. If it is None, that row's gap is null.
    """

    stand_in: int | None = NO_NEXT_CLICK

    def over(self, value, window, carry_values=()):
        if not carry_values:
            return lead(value.cast("bigint"), 1, self.stand_in).over(window) - value
        default_struct = self._boxed(lit(self.stand_in).cast("bigint"))
        return (
            coalesce(super().over(value, window, carry_values), default_struct)["value"]
            - value
        )


def preceding_distinct_features(
    name: str, keys: Sequence[str], value: str, order_cols: Sequence[str]
) -> list[Feature]:
    """Build the features that count distinct values in preceding rows, as a running count of first occurrences.

    The position of each value's first occurrence remains in the column ``<name>_first``.
    """
    position = f"struct({', '.join(order_cols)})"
    return [
        Min(f"{name}_first", (*keys, value), position),
        Earlier(name, keys, f"CASE WHEN {position} = {name}_first THEN {value} END"),
    ]


def add_sequence_features(
    df: DataFrame,
    features: Iterable[SequenceFeature],
    order: RowOrder,
    source_df: DataFrame | None = None,
    start_position: int = 0,
) -> DataFrame:
    """Add sequence features with a single shuffle of ``df``, regardless of skew or the number of key sets.

    Carries are unioned with the input as extra records that sort first in their group, which avoids joins
    and broadcasts. They are computed from ``source_df``, a cheaper DataFrame with the same rows, if provided.
    Blocks that end before ``start_position`` are excluded and contribute only through the carries.
    """
    features_by_keys = group_features_by_keys(features)
    if not features_by_keys:
        return df
    source_df = order.with_block(df if source_df is None else source_df)
    first_block, row_filter = (
        order.blocks_from(start_position) if start_position else (0, lit(True))
    )
    combined_df = order.with_block(df.filter(row_filter)).withColumn(
        "_is_row", lit(True)
    )
    feature_cols = {}
    for keys, key_features in features_by_keys.items():
        cross_block_window = Window.partitionBy(*keys).orderBy(BLOCK_COL)
        row_window = Window.partitionBy(*keys, BLOCK_COL).orderBy(
            "_is_row", *order.columns
        )
        summary_aggs, carry_cols = [], {}
        for feature in key_features:
            value = expr(feature.value)
            aggs = feature.summarise(value, order.position)
            names = [f"_carry_{feature.name}_{index}" for index in range(len(aggs))]
            summary_aggs += [agg.alias(name) for agg, name in zip(aggs, names)]
            carry_cols |= {
                name: feature.carry(col(name), cross_block_window) for name in names
            }
            carry_values = [
                first(name, ignorenulls=True).over(_preceding_rows_window(row_window))
                for name in names
            ]
            feature_cols[feature.name] = feature.over(
                when(col("_is_row"), value), row_window, carry_values
            )
        # Partition by block to bound the aggregation's sort; a file split can hold many millions of narrow rows.
        sort_by_block = not first_block and any(
            feature.sorts_to_summarise for feature in key_features
        )
        summary_input_df = order.by_block(source_df) if sort_by_block else source_df
        carry_df = (
            summary_input_df.groupBy(*keys, BLOCK_COL)
            .agg(*summary_aggs)
            .withColumns(carry_cols)
        )
        if first_block:
            carry_df = carry_df.filter(col(BLOCK_COL) >= first_block)
        combined_df = combined_df.unionByName(carry_df, allowMissingColumns=True)
    return (
        order.by_block(combined_df)
        .withColumns(feature_cols)
        .filter("_is_row")
        .select(*df.columns, *feature_cols)
    )
