"""The full feature table and its derived tables for training and storage."""

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from clickmill.functions.narrowing import narrow, type_limit
from clickmill.functions.packing import pack_low_bits, unpack_low_bits
from clickmill.functions.statistics import class_weight
from clickmill.functions.times import epoch_seconds, with_calendar, with_time_fields
from clickmill.models.binning import learn_vocabulary
from clickmill.operators.features import add_features
from clickmill.operators.group_stats import learn_group_stats
from clickmill.operators.ordering import RowOrder
from clickmill.operators.sizing import spread
from clickmill.operators.splits import combine_with_split, tail_split, training_size
from clickmill.plans import catalogue
from clickmill.schemas import FILE_ORDER, KEY_COLUMNS, LABEL
from clickmill.session import run_concurrently
from clickmill.sources.cache import digest, fingerprint
from clickmill.sources.storage import (
    is_complete,
    resolve_output_dir,
    write_json,
    write_output,
    write_table,
)
from clickmill.sources.tables import ClickTables

_COUNTS_AND_MOMENTS = (
    *sorted(
        [*catalogue.DISTINCT_COUNTS, *catalogue.RUNNING_COUNTS],
        key=lambda feature: feature.name,
    ),
    *catalogue.ROW_COUNTS,
    *catalogue.MOMENTS,
)
COUNT_AND_MOMENT_COLUMNS = tuple(feature.name for feature in _COUNTS_AND_MOMENTS)

FEATURE_TABLE_COLUMNS = (
    *("row_id", "is_test", "click_id", *KEY_COLUMNS, LABEL, "hour", "day"),
    *COUNT_AND_MOMENT_COLUMNS,
    *(rate.name for rate in catalogue.ATTRIBUTED_RATES),
    *catalogue.GAP_COLUMNS,
)

# Memory footprint of a row with all features, relative to a raw click row.
FEATURE_ROW_WEIGHT = 4


def add_click_features(
    clicks: DataFrame,
    rates: bool = False,
    next_clicks: DataFrame | None = None,
    span: range | None = None,
) -> DataFrame:
    """Add ``row_id``, the 24 predictors and optionally the five conversion ``rates`` to a combined log.

    Aggregates cover both logs, so a click's features also reflect later clicks. Rows are shuffled twice: by
    IP for the features grouped by it, and by file position for ``row_id`` and ``nextclick_shift``.

    ``next_clicks`` supplies cached ``nextclick`` values keyed by file position, merged in during the second shuffle.
    ``span`` limits the result to a ``row_id`` range; features are still computed over all clicks.
    """
    clicks = with_time_fields(clicks)
    order = RowOrder(clicks, FILE_ORDER, FEATURE_ROW_WEIGHT)
    features = [*_COUNTS_AND_MOMENTS, *(catalogue.ATTRIBUTED_RATES if rates else ())]
    if next_clicks is None:
        features.append(catalogue.NEXT_CLICK)
    jobs = [
        lambda: add_features(
            clicks,
            [feature for feature in features if "ip" in feature.keys],
            order,
            "ip",
        ),
        lambda: learn_group_stats(
            spread(clicks),
            [feature for feature in features if "ip" not in feature.keys],
        ),
        order.measure,
    ]
    ip_features, add_non_ip_stats, _ = run_concurrently(
        clicks.sparkSession, lambda job: job(), jobs
    )
    ip_features = ip_features.drop("second")
    lags = {"nextclick_shift": "nextclick"}
    small_int_columns = catalogue.SMALL_INT_PREDICTORS
    indexed_df = order.number(
        pack_low_bits(ip_features, small_int_columns),
        lags=lags,
        span=span,
        attach=next_clicks,
    )
    indexed_df = unpack_low_bits(indexed_df, small_int_columns)
    return add_non_ip_stats(
        indexed_df.select(*dict.fromkeys([*ip_features.columns, *indexed_df.columns]))
    )


def with_compact_types(features: DataFrame) -> DataFrame:
    """Downcast the numeric predictors to compact types and add a ``wrapped`` flag for rows where a count overflowed."""
    dtypes = catalogue.COMPACT_TYPES
    overflow_conditions = [
        col(name) > type_limit(dtype)
        for name, dtype in dtypes.items()
        if type_limit(dtype)
    ]
    downcast_columns = {
        name: narrow(col(name), dtype) for name, dtype in dtypes.items()
    }
    return features.withColumn("wrapped", reduce(or_, overflow_conditions)).withColumns(
        downcast_columns
    )


@dataclass(frozen=True)
class Holdout:
    """The ``row_id`` ranges of the 'train', 'valid' and 'test' splits of the combined log."""

    train: range
    valid: range
    test: range

    @classmethod
    def of(cls, clicks: DataFrame, valid_rows: int | None = None) -> "Holdout":
        """Hold out the last ``valid_rows`` clicks of the labelled log for validation (10% by default)."""
        ((total_rows, labelled_rows),) = clicks.agg(
            count("*"), count_if(~col("is_test"))
        ).collect()
        train_rows = training_size(labelled_rows, valid_rows)
        return cls(
            range(train_rows),
            range(train_rows, labelled_rows),
            range(labelled_rows, total_rows),
        )

    def span(self, *splits: str) -> range:
        """Return the ``row_id`` range covering one or more contiguous splits."""
        return range(getattr(self, splits[0]).start, getattr(self, splits[-1]).stop)

    @property
    def split(self) -> Column:
        """Column expression that maps ``row_id`` to its split name."""
        row_id = col("row_id")
        return (
            when(row_id < self.train.stop, "train")
            .when(row_id < self.valid.stop, "valid")
            .otherwise("test")
        )

    def rows(self, features: DataFrame, *splits: str) -> DataFrame:
        """Filter to contiguous splits and add ``split``, using a ``row_id`` range to allow predicate pushdown."""
        row_range = self.span(*splits)
        return features.filter(
            col("row_id").between(row_range.start, row_range.stop - 1)
        ).withColumn("split", self.split)

    @property
    def sizes(self) -> dict[str, int]:
        """Row count per split."""
        return {
            "train": len(self.train),
            "valid": len(self.valid),
            "test": len(self.test),
        }


def split_features(
    clicks: DataFrame, *splits: str, rates: bool = False
) -> tuple[DataFrame, int]:
    """Return the features for the given contiguous splits, with a ``split`` column, and their row count."""
    holdout = Holdout.of(clicks)
    row_range = holdout.span(*splits)
    return add_click_features(clicks, rates, span=row_range).withColumn(
        "split", holdout.split
    ), len(row_range)


class NextClickCache:
    """Cache of ``nextclick`` values for one input and row range, in a directory that can be shared across runs.

    The cache key includes a content hash of the columns that the feature depends on. Modified clicks or a
    different row range cause a cache miss, while label corrections do not invalidate the entry.
    """

    def __init__(
        self,
        cache_dir: str,
        clicks: DataFrame,
        start: int = 0,
        length: int | None = None,
    ):
        self.folder = cache_dir
        self.clicks = clicks.select(*FILE_ORDER, *catalogue.CLICK_KEY, "click_time")
        self.row_range = (start, length)

    @cached_property
    def path(self) -> str:
        """Path of the cache entry, which may not exist yet."""
        return f"{self.folder}/nextclick-{digest(fingerprint(self.clicks), self.row_range, catalogue.NEXT_CLICK)}"

    def load(self) -> DataFrame | None:
        """Return the cached values keyed by file position, or None if the entry is missing or incomplete."""
        spark = self.clicks.sparkSession
        return spark.read.parquet(self.path) if is_complete(spark, self.path) else None

    def save(self, df: DataFrame) -> DataFrame:
        """Write the ``nextclick`` column of ``df`` to the cache and return the cached values."""
        return write_table(df.select(*FILE_ORDER, "nextclick"), self.path)


def add_cached_next_click(
    clicks: DataFrame, cache_dir: str, start: int = 0, length: int | None = None
) -> DataFrame:
    """Add ``row_id``, ``nextclick`` and a ``from_cache`` flag, computing and caching ``nextclick`` on a cache miss."""
    cache = NextClickCache(cache_dir, clicks, start, length)
    order = RowOrder(clicks, FILE_ORDER)
    next_clicks = cache.load()
    from_cache = next_clicks is not None
    if not from_cache:
        next_clicks = cache.save(
            add_features(
                with_time_fields(cache.clicks), [catalogue.NEXT_CLICK], order, "ip"
            )
        )
    return order.number(clicks, attach=next_clicks).withColumn(
        "from_cache", lit(from_cache)
    )


def combined_click_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the union of both logs, mapping each ``row_id`` to its click, timestamp and split."""
    clicks = ClickTables(spark, data_dir).clicks()
    combined = with_calendar(RowOrder(clicks, FILE_ORDER).number(clicks)).select(
        "row_id",
        Holdout.of(clicks).split.alias("split"),
        *(*FILE_ORDER, "click_id", *KEY_COLUMNS, "click_time", LABEL, "hour", "day"),
        epoch_seconds().alias("epoch_second"),
    )
    return write_output(combined, output_dir, "combined_click_log")


def click_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every click in both logs with its calendar, group, rate and next-click features."""
    features = add_click_features(ClickTables(spark, data_dir).clicks(), rates=True)
    return write_output(
        features.select(*FEATURE_TABLE_COLUMNS), output_dir, "click_features"
    )


def compact_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the features downcast to compact types. ``wrapped`` flags rows where a count overflowed."""
    compact_features = with_compact_types(
        add_click_features(ClickTables(spark, data_dir).clicks())
    )
    return write_output(
        compact_features.select("row_id", *catalogue.COMPACT_TYPES, "wrapped"),
        output_dir,
        "compact_features",
    )


def feature_overflow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the maximum of each count, mean and variance feature and how many rows overflow its compact type."""
    clicks = with_time_fields(ClickTables(spark, data_dir).clicks())
    features = add_features(
        clicks,
        _COUNTS_AND_MOMENTS,
        RowOrder(clicks, FILE_ORDER, FEATURE_ROW_WEIGHT),
        "ip",
    )

    def build_overflow_stats(name: str) -> Column:
        limit = lit(type_limit(catalogue.COMPACT_TYPES[name])).cast("bigint")
        return struct(
            lit(name).alias("feature"),
            F.max(name).cast("double").alias("max_value"),
            limit.alias("type_limit"),
            count_if(col(name) > limit).alias("overflow_rows"),
        )

    return features.agg(
        array(*map(build_overflow_stats, COUNT_AND_MOMENT_COLUMNS)).alias("all")
    ).select(inline("all"))


def next_click_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Populate the next-click cache for the labelled and combined logs, then read back the combined log's entry."""
    clicks = ClickTables(spark, data_dir).clicks()
    cache_dir = resolve_output_dir(spark, output_dir)
    add_cached_next_click(clicks.filter("NOT is_test"), cache_dir)
    add_cached_next_click(clicks, cache_dir)
    return add_cached_next_click(clicks, cache_dir).select(
        "row_id", *catalogue.CLICK_KEY, "nextclick", "from_cache"
    )


def training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the 24 predictors as doubles with the label and class weight, partitioned by split."""
    clicks = ClickTables(spark, data_dir).clicks()
    target_dir = resolve_output_dir(spark, output_dir)
    matrix = add_click_features(clicks).select(
        "row_id",
        Holdout.of(clicks).split.alias("split"),
        col(LABEL).alias("label"),
        class_weight(col(LABEL), catalogue.POSITIVE_WEIGHT).alias("weight"),
        *[col(name).cast("double") for name in catalogue.PREDICTORS],
    )
    metadata = {
        "predictors": catalogue.PREDICTORS,
        "categorical": catalogue.CATEGORICAL_PREDICTORS,
    }
    write_json(spark, metadata, f"{target_dir}/training_matrix.json")
    return write_table(matrix, f"{target_dir}/training_matrix", partition_by=["split"])


def category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, bins: int = 100
) -> DataFrame:
    """Write and return the value-to-bin mapping of each categorical predictor, fitted on the training split only."""
    tables = ClickTables(spark, data_dir)
    clicks = with_time_fields(
        combine_with_split(tables.train_log(), tables.test_log(), tail_split)
    )
    vocabulary = learn_vocabulary(
        clicks, catalogue.CATEGORICAL_PREDICTORS, col("split") == "train", bins
    )
    return write_output(vocabulary, output_dir, "category_vocabulary")
