"""Incrementally update running counts and next-click gaps as new batches of clicks arrive.

The only state a batch needs is each key's cumulative click count and its *pending* (open) click: the latest one,
which has no next click yet.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    raise_error,
    when,
)

from clickmill.functions.times import epoch_seconds
from clickmill.operators.features import add_features
from clickmill.operators.group_stats import Sum
from clickmill.operators.ordering import RowOrder
from clickmill.operators.sequences import NO_NEXT_CLICK, Earlier, PrecedingMax, NextRow
from clickmill.plans.catalogue import CLICK_KEY, GAP_COLUMNS, RUNNING_COUNTS
from clickmill.schemas import CLICK_SCHEMA
from clickmill.sources.cache import register_input, fingerprint
from clickmill.sources.keyed_table import KeyedTable
from clickmill.sources.storage import materialize, resolve_output_dir, temporary_scratch
from clickmill.sources.tables import ClickTables

_RUNNING_COUNT_COLUMNS = tuple(feature.name for feature in RUNNING_COUNTS)


class PendingClickStore:
    """State store for each key's pending click. ``order_col`` is the column that orders clicks across batches."""

    def __init__(self, spark: SparkSession, path: str, order_col: str):
        schema = {key: CLICK_SCHEMA[key] for key in CLICK_KEY}
        schema |= dict.fromkeys(
            [order_col, "second", "clicks", *_RUNNING_COUNT_COLUMNS], "bigint"
        )
        self.table = KeyedTable(spark, path, schema, CLICK_KEY)
        self.position = order_col

    def changes(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        """Compute features for the batch's clicks and for the pending clicks it resolves.

        Pending clicks for the batch's IPs are prepended to it, each weighted by its key's cumulative click count.
        A click ordered before a pending click of the same IP raises an error, as it would invalidate stored counts.
        """
        df = batch_df.select(
            self.position,
            *CLICK_KEY,
            epoch_seconds().alias("second"),
            lit(1).alias("clicks"),
        )
        pending_df = self.table.read(before=batch_no, among=batch_df.select("ip"))
        df = materialize(
            pending_df.unionByName(df, allowMissingColumns=True), "sequence-input"
        )
        df = df.withColumn("is_new", isnull(_RUNNING_COUNT_COLUMNS[0]))
        features = [
            *(
                Earlier(f"{feature.name}_now", feature.keys, "clicks", Sum)
                for feature in RUNNING_COUNTS
            ),
            Earlier("clicks_before", CLICK_KEY, "clicks", Sum),
            NextRow("following", CLICK_KEY, "second"),
            PrecedingMax("follows_new", ("ip",), "is_new"),
        ]
        df = add_features(df, features, RowOrder(df, [self.position]), shard_key="ip")
        is_pending = isnull("following")
        out_of_order_error = raise_error(
            f"Batch {batch_no} has a click that lies before a stored one of its address."
        )
        changes_df = df.filter(
            when(col("is_new"), True)
            .when(col("follows_new"), out_of_order_error)
            .otherwise(~is_pending)
        )
        changes_df = changes_df.select(
            self.position,
            *CLICK_KEY,
            "second",
            (col("clicks_before") + col("clicks")).alias("clicks"),
            *[
                coalesce(name, f"{name}_now").alias(name)
                for name in _RUNNING_COUNT_COLUMNS
            ],
            (
                when(is_pending, NO_NEXT_CLICK).otherwise(col("following.value"))
                - col("second")
            ).alias("nextclick"),
            is_pending.alias("is_open"),
        )
        return materialize(changes_df, "sequence-changes")

    def advance(self, changes_df: DataFrame, batch_no: int) -> None:
        """Commit the batch's pending clicks. Call this last, because it marks the batch as processed."""
        self.table.commit(batch_no, changes_df.filter("is_open"))

    def has_seen(self, batch_no: int) -> bool:
        """Return whether the batch has already been processed."""
        return batch_no < self.table.next_version


class SequenceStore:
    """Incremental feature store for ``x1``, ``x7``, ``nextclick`` and ``nextclick_shift``, keyed by ``row_id``."""

    def __init__(self, spark: SparkSession, store_dir: str):
        schema = dict.fromkeys(
            ["row_id", *_RUNNING_COUNT_COLUMNS, *GAP_COLUMNS], "bigint"
        )
        self.folder = store_dir
        self.features = KeyedTable(spark, f"{store_dir}/features", schema, ["row_id"])
        self.open_clicks = PendingClickStore(
            spark, f"{store_dir}/open_clicks", "row_id"
        )

    def append(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        """Append a batch in ``seq`` order and return the inserted and updated rows.

        Batch numbers must increase. Appends are idempotent: replaying a batch changes nothing and returns the
        same rows. Reusing a batch number for different clicks raises an error.
        """
        spark = batch_df.sparkSession
        register_input(
            spark,
            self.folder,
            f"batch-{batch_no}",
            fingerprint(batch_df.select("seq", *CLICK_KEY, "click_time")),
        )
        first_id, last_gap = self._end_before(batch_no)
        if not self.open_clicks.has_seen(batch_no):
            with temporary_scratch(spark):
                order = RowOrder(batch_df, ["seq"])
                numbered_df = order.number(batch_df).withColumn(
                    "row_id", col("row_id") + first_id
                )
                changes_df = self.open_clicks.changes(numbered_df, batch_no)
                new_ids = range(first_id, first_id + order.row_count)
                self.features.commit(
                    batch_no, self._with_shifts(changes_df, batch_no, new_ids, last_gap)
                )
                self.open_clicks.advance(changes_df, batch_no)
        outcome = when(col("row_id") >= first_id, "inserted").otherwise("updated")
        return self.features.upserted(batch_no).select(
            "row_id", outcome.alias("outcome"), *_RUNNING_COUNT_COLUMNS, *GAP_COLUMNS
        )

    def _end_before(self, batch_no: int) -> tuple[int, int | None]:
        """Return the row count and last gap before a batch, using the last non-empty batch's final pending click."""
        table = self.open_clicks.table
        for version in reversed(
            [version for version in table.versions if version < batch_no]
        ):
            for last_row in table.upserted(version).orderBy(desc("row_id")).take(1):
                return last_row.row_id + 1, (
                    None if last_row.second is None else NO_NEXT_CLICK - last_row.second
                )
        return 0, None

    def _with_shifts(
        self, changes_df: DataFrame, batch_no: int, new_ids: range, last_gap: int | None
    ) -> DataFrame:
        """Propagate each new gap to the next row's ``nextclick_shift`` and return only new or changed rows.

        A single aggregation merges each row's new values, its predecessor's new gap and its stored values.
        """
        row_id = col("row_id")
        affected_ids_df = changes_df.filter(row_id < new_ids.start).select(
            explode(array(row_id, row_id + 1)).alias("row_id")
        )
        stored_df = self.features.read(before=batch_no, among=affected_ids_df)
        merge_inputs = [
            changes_df.selectExpr(
                "row_id",
                *_RUNNING_COUNT_COLUMNS,
                "nextclick AS new_gap",
                "true AS has_new_gap",
            ),
            changes_df.selectExpr(
                "row_id + 1 AS row_id",
                "nextclick AS new_shift",
                "true AS has_new_shift",
            ),
            stored_df.withColumnsRenamed(
                {"nextclick": "old_gap", "nextclick_shift": "old_shift"}
            ),
        ]
        merge_inputs = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), merge_inputs
        )
        merged_df = merge_inputs.groupBy("row_id").agg(
            *[
                F.max(name).alias(name)
                for name in merge_inputs.columns
                if name != "row_id"
            ]
        )

        fallback_shift = when(row_id == new_ids.start, lit(last_gap)).otherwise(
            col("old_shift")
        )
        gap = when(col("has_new_gap"), col("new_gap")).otherwise(col("old_gap"))
        shift = when(col("has_new_shift"), col("new_shift")).otherwise(fallback_shift)
        is_unchanged = (
            (row_id < new_ids.start)
            & gap.eqNullSafe(col("old_gap"))
            & shift.eqNullSafe(col("old_shift"))
        )
        return merged_df.filter((row_id < new_ids.stop) & ~is_unchanged).withColumns(
            {"nextclick": gap, "nextclick_shift": shift}
        )


def append_next_click(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the training log's sequence features, then append the test log and return the rows it upserts."""
    tables = ClickTables(spark, data_dir)
    store = SequenceStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/sequence_store"
    )
    store.append(tables.train_log(), batch_no=0)
    return store.append(tables.test_log(), batch_no=1)
