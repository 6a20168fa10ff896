"""Cumulative (point-in-time) group statistics over weighted rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, zeroifnull

from clickmill.operators.features import add_features
from clickmill.operators.group_stats import (
    Count,
    DistinctCount,
    Feature,
    GroupStat,
    Min,
    Mean,
    SmallIntVariance,
    Sum,
)
from clickmill.operators.ordering import RowOrder
from clickmill.operators.sequences import Earlier


def _aggregate_terms_sql(stat: GroupStat, weight_col: str, sort_key: str) -> list[str]:
    """Return SQL expressions for a row's contribution to each of the statistic's aggregates."""
    count = f"IF({stat.value} IS NULL, 0, {weight_col})"
    total = f"{weight_col} * ({stat.value})"
    terms = {
        Count: [count],
        Mean: [total, count],
        SmallIntVariance: [count, total, f"{total} * ({stat.value})"],
        DistinctCount: [
            f"IF({stat.value} IS NOT NULL AND {sort_key} = _{stat.name}_first, 1, 0)"
        ],
    }
    if type(stat) not in terms:
        raise ValueError(f"{type(stat).__name__} has no running form.")
    return terms[type(stat)]


def add_cumulative_features(
    df: DataFrame,
    features: Sequence[Feature],
    order: RowOrder,
    weight_col: str,
    shard_key: str | None = None,
    since: int = 0,
) -> DataFrame:
    """Like ``add_features``, but group statistics cover only the current and preceding rows.

    Statistics and running counts use the integer column ``weight_col`` as a frequency weight. Historical data can
    therefore be pre-aggregated to one row per combination of the keys and values in use.
    """
    sort_key = f"struct({', '.join(order.columns)})"
    base_features = []
    output_cols = {}
    for feature in features:
        stat = (
            feature.statistic(feature.name, feature.keys, feature.value)
            if isinstance(feature, Earlier)
            else feature
        )
        if not isinstance(stat, GroupStat):
            base_features.append(feature)
            continue
        if isinstance(stat, DistinctCount):
            base_features.append(
                Min(f"_{stat.name}_first", (*stat.keys, stat.value), sort_key)
            )
        running_totals = []
        for index, term in enumerate(_aggregate_terms_sql(stat, weight_col, sort_key)):
            base_features.append(Earlier(f"_{stat.name}_{index}", stat.keys, term, Sum))
            current_term = 0 if isinstance(feature, Earlier) else zeroifnull(expr(term))
            running_totals.append(col(base_features[-1].name) + current_term)
        output_cols[stat.name] = stat.finish(*running_totals)
    enriched = add_features(df, base_features, order, shard_key, since).withColumns(
        output_cols
    )
    return enriched.select(*df.columns, *[feature.name for feature in features])
