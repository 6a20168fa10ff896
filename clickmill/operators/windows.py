"""Features computed with plain window functions, for groups that are known to fit in one task."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count, expr, when

from clickmill.operators.group_stats import DistinctCount, Feature
from clickmill.operators.sequences import SequenceFeature

KeySet = frozenset[str]


def _distinct_marker_keys(feature: Feature) -> KeySet | None:
    """Return the window keys a distinct count uses to mark one row per value, which avoids collecting a set."""
    return (
        frozenset([*feature.keys, feature.value])
        if isinstance(feature, DistinctCount)
        else None
    )


def _needs_order(features: Sequence[Feature], keys: KeySet) -> bool:
    return any(
        isinstance(feature, SequenceFeature) and frozenset(feature.keys) == keys
        for feature in features
    )


def _nested_key_sets(features: Sequence[Feature]) -> Iterator[list[KeySet]]:
    """Yield chains of nested key sets, largest first, that can share one sort.

    Windows that compute distinct markers come before the windows that count them.
    """
    key_sets = [
        keys
        for feature in features
        for keys in (frozenset(feature.keys), _distinct_marker_keys(feature))
        if keys
    ]
    pending = sorted(dict.fromkeys(key_sets), key=len, reverse=True)
    while pending:
        chain = [pending.pop(0)]
        for keys in list(pending):
            has_pending_markers = any(
                frozenset(feature.keys) == keys
                and _distinct_marker_keys(feature) in pending
                for feature in features
            )
            if (
                keys < chain[-1]
                and not has_pending_markers
                and not _needs_order(features, keys)
            ):
                pending.remove(keys)
                chain.append(keys)
        yield chain


def _window_feature_columns(
    features: Sequence[Feature], keys: KeySet, window: WindowSpec
) -> Iterator[tuple[str, Column]]:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    for feature in features:
        if keys not in (frozenset(feature.keys), _distinct_marker_keys(feature)):
            continue
        value = expr(feature.value)
        if keys == _distinct_marker_keys(feature):
            yield feature.name, when(
                count(value).over(window.rowsBetween(Window.unboundedPreceding, 0))
                == 1,
                True,
            )
        elif isinstance(feature, SequenceFeature):
            yield feature.name, feature.over(value, window)
        elif isinstance(feature, DistinctCount):
            yield feature.name, count(feature.name).over(unbounded_window)
        else:
            yield feature.name, feature.finish(
                *[agg.over(unbounded_window) for agg in feature.aggregates(value)]
            )


def add_features_by_window(
    df: DataFrame,
    features: Sequence[Feature],
    shard_key: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add features that all group by ``shard_key`` to a DataFrame partitioned by it, using one window per key set."""
    shard_col = "_shard"
    df = df.withColumn(shard_col, col(shard_key))
    for chain in _nested_key_sets(features):
        sort_keys = list(
            dict.fromkeys(
                key for keys in reversed(chain) for key in sorted(keys - {shard_key})
            )
        )
        for keys in chain:
            # Rename the column per window; otherwise Catalyst moves smaller key sets first and re-sorts for each.
            df = df.withColumnRenamed(shard_col, f"{shard_col}_")
            shard_col = f"{shard_col}_"
            window = Window.partitionBy(shard_col, *sort_keys[: len(keys) - 1])
            if _needs_order(features, keys):
                window = window.orderBy(*order_cols)
            df = df.withColumns(dict(_window_feature_columns(features, keys, window)))
    return df.drop(shard_col)
