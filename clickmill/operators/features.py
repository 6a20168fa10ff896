"""Add per-group features to a table with as few shuffles as their grouping keys allow."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickmill.operators.group_stats import Feature, GroupStat, learn_group_stats
from clickmill.operators.ordering import RowOrder
from clickmill.operators.sequences import SequenceFeature, add_sequence_features
from clickmill.operators.skew import apply_with_skew_handling
from clickmill.operators.windows import add_features_by_window
from clickmill.sources.storage import materialize

# Window features widen a row and add sorts that each copy it. This many features use the memory of one input row.
_FEATURES_PER_ROW = 4


def add_features(
    df: DataFrame,
    features: Sequence[Feature],
    order: RowOrder,
    shard_key: str | None = None,
    since: int = 0,
) -> DataFrame:
    """Add group statistics and sequence features, with one output row per input row.

    ``shard_key`` is a high-cardinality column that several features group by, such as the IP address.
    Those features share one shuffle on it and use window functions, except for hot keys too large for one task.
    Hot keys and features without the shard key are computed without moving a whole group to one partition.

    A sequence feature may reference a statistic from the same call whose keys include all of its own.
    Rows before position ``since`` contribute to the features of later rows but may be omitted from the result.
    """
    sharded = [feature for feature in features if shard_key in feature.keys]
    unsharded = [feature for feature in features if shard_key not in feature.keys]
    enriched = df
    if sharded:
        enriched = apply_with_skew_handling(
            df,
            shard_key,
            order.row_count,
            light=lambda light_df: add_features_by_window(
                light_df, sharded, shard_key, order.columns
            ),
            heavy=lambda heavy_df: add_features_by_aggregation(
                materialize(heavy_df, "heavy-keys"), sharded, order, since=since
            ),
            weight=math.ceil(len(sharded) / _FEATURES_PER_ROW),
        )
    return add_features_by_aggregation(
        enriched, unsharded, order, source=df, since=since
    )


def add_features_by_aggregation(
    df: DataFrame,
    features: Sequence[Feature],
    order: RowOrder,
    source: DataFrame | None = None,
    since: int = 0,
) -> DataFrame:
    """Add features for groups of any size: aggregate and join statistics, and compute sequence features per block."""
    source = df if source is None else source
    join_stats = learn_group_stats(
        source, [feature for feature in features if isinstance(feature, GroupStat)]
    )
    sequence_features = [
        feature for feature in features if isinstance(feature, SequenceFeature)
    ]
    return add_sequence_features(
        join_stats(df), sequence_features, order, join_stats(source), since
    )
