"""Feature selection reports that do not require training a model."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from clickmill.functions.statistics import count_where
from clickmill.operators.correlation import pairwise_correlations
from clickmill.operators.ranking import (
    auc_from_counts,
    auc_from_partial_counts,
    class_counts,
)
from clickmill.operators.skew import apply_with_skew_handling
from clickmill.plans import catalogue
from clickmill.plans.feature_table import add_click_features, split_features
from clickmill.schemas import CODE_COLUMNS, KEY_COLUMNS, LABEL
from clickmill.sources.storage import checkpoint, materialize
from clickmill.sources.tables import ClickTables, create_local_df


def _non_empty_subsets(columns: Sequence[str]) -> list[tuple[str, ...]]:
    return [
        keys
        for size in range(1, len(columns) + 1)
        for keys in combinations(columns, size)
    ]


def _key_set_id(keys: Sequence[str]) -> int:
    return sum(2 ** KEY_COLUMNS.index(key) for key in keys)


def _aggregate_by_key_sets(
    clicks: DataFrame, key_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Return one row per key set and group, with the key set ``id``, group size (``score``) and class counts.

    Keys common to all sets are left unmasked, so input already partitioned by them is not shuffled again.
    """
    columns = max(key_sets, key=len)

    def mask_key(key: str) -> Column:
        if all(key in keys for keys in key_sets):
            return col(key)
        return when(col("id").bitwiseAND(_key_set_id([key])) != 0, col(key)).alias(key)

    base_counts = clicks.groupBy(*columns).agg(
        count("*").alias("score"), *class_counts(LABEL)
    )
    base_counts = base_counts.withColumn(
        "id", explode(lit([_key_set_id(keys) for keys in key_sets]))
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("score", "positives", "negatives")
    ]
    return (
        base_counts.groupBy("id", *map(mask_key, columns))
        .agg(*sum_exprs)
        .drop(*columns)
    )


def _group_size_histogram(clicks: DataFrame) -> DataFrame:
    """Return the number of ``groups`` and their class counts per key set ``id`` and group size (``score``)."""
    clicks = clicks.select(*KEY_COLUMNS, LABEL)
    ip_key_sets = [keys for keys in _non_empty_subsets(KEY_COLUMNS) if "ip" in keys]
    roll_up = partial(_aggregate_by_key_sets, key_sets=ip_key_sets)
    groups = apply_with_skew_handling(
        clicks,
        "ip",
        clicks.count(),
        light=roll_up,
        heavy=roll_up,
        weight=len(ip_key_sets),
    )
    # Aggregate key sets without ip separately, since they roll up from far fewer pre-aggregated rows.
    groups = groups.unionByName(
        _aggregate_by_key_sets(clicks, _non_empty_subsets(CODE_COLUMNS))
    )
    class_sums = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    return groups.groupBy("id", "score").agg(count("*").alias("groups"), *class_sums)


def grouping_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of a count feature for each of the 31 combinations of the five key columns."""
    histogram = checkpoint(_group_size_histogram(ClickTables(spark, data_dir).clicks()))
    key_sets = _non_empty_subsets(KEY_COLUMNS)
    key_set_rows = [("_".join(keys), _key_set_id(keys)) for keys in key_sets]
    named_histogram = create_local_df(
        spark, key_set_rows, {"key_set": "string", "id": "int"}
    ).join(histogram, "id", "left")
    group_stats = named_histogram.groupBy("key_set", "id").agg(
        zeroifnull(F.sum("groups")).alias("group_count"),
        count_where(col("score") == 1, "groups").alias("single_groups"),
        F.max("score").alias("largest_group"),
    )
    auc = auc_from_counts(histogram, ["id"]).select("id", "auc")
    return group_stats.join(auc, "id", "left").drop("id")


def predictor_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each engineered feature per split.

    An AUC near 0.5 indicates no signal; one far above the rest indicates target leakage.
    """
    group_keys = ["number", "trains"]
    feature_names = [
        *catalogue.NUMERIC_PREDICTORS,
        *(rate.name for rate in catalogue.ATTRIBUTED_RATES),
    ]
    features, _ = split_features(
        ClickTables(spark, data_dir).clicks(), "train", "valid", rates=True
    )
    # Cast to single precision so that rounding errors do not break ties.
    indexed_scores = posexplode(
        array(*[col(name).cast("float") for name in feature_names])
    ).alias("number", "score")
    # Names would take more space in each grouping key than the value itself, so add them after aggregating.
    features = features.filter(isnotnull(LABEL)).withColumn(
        "trains", col("split") == "train"
    )
    grouped_scores = features.select("trains", LABEL, indexed_scores).groupBy(
        *group_keys, "score"
    )
    value_counts = materialize(
        grouped_scores.agg(count("*").alias("size"), *class_counts(LABEL)),
        "value-counts",
    )
    row_counts = value_counts.groupBy(*group_keys).agg(
        count_where(isnull("score"), "size").alias("null_rows"),
        count_where(isnotnull("score"), "size").alias("used_rows"),
    )
    auc = auc_from_partial_counts(
        value_counts.filter(isnotnull("score")), group_keys
    ).select(*group_keys, "auc")
    return row_counts.join(auc, group_keys, "left").select(
        lit(feature_names)[col("number")].alias("feature"),
        when(col("trains"), "train").otherwise("valid").alias("split"),
        *("null_rows", "used_rows", "auc"),
    )


def predictor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric predictors over all clicks to identify redundant features."""
    return pairwise_correlations(
        add_click_features(ClickTables(spark, data_dir).clicks()),
        catalogue.NUMERIC_PREDICTORS,
    )
