"""Streaming scoring with all 24 predictors, each computed point-in-time as of the click being scored."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, raise_error, struct, when
from pyspark.sql.streaming import DataStreamWriter

from clickmill.functions.times import with_time_fields
from clickmill.models.scoring import score
from clickmill.models.store import bind_scores_to_models
from clickmill.models.trees import Model
from clickmill.operators.ordering import RowOrder
from clickmill.operators.running import add_cumulative_features
from clickmill.operators.sequences import NO_NEXT_CLICK, PreviousRow
from clickmill.operators.sizing import spread, task_count
from clickmill.plans.catalogue import (
    CLICK_KEY,
    NEXT_CLICK,
    PREDICTOR_FEATURES,
    PREDICTORS,
)
from clickmill.plans.saved_scoring import load_saved_models
from clickmill.schemas import CLICK_SCHEMA, FILE_ORDER, KEY_COLUMNS, MODEL_SCORES_SCHEMA
from clickmill.session import run_concurrently
from clickmill.sources.cache import register_input, digest, fingerprint
from clickmill.sources.keyed_table import KeyedTable
from clickmill.sources.storage import (
    is_complete,
    materialize,
    resolve_output_dir,
    write_table,
)
from clickmill.sources.tables import ClickTables, read_table_or_empty
from clickmill.streaming.replay import for_each_batch, assign_batches_by_range, replay

# A cell is an aggregated state row: the latest click for a grouping key, plus that key's count in ``clicks``.
_CELL_SCHEMA = {
    **{key: CLICK_SCHEMA[key] for key in KEY_COLUMNS},
    "day": "int",
    "hour": "int",
}
_CELL_SCHEMA |= {
    "is_test": "boolean",
    "seq": "bigint",
    "second": "bigint",
    "clicks": "bigint",
}

# An IP cell counts clicks from a single batch. Its key includes its file position, so the table is append-only.
_IP_CELL_SCHEMA = {
    name: data_type for name, data_type in _CELL_SCHEMA.items() if name != "second"
}
_IP_CELL_KEYS = (*KEY_COLUMNS, "day", "hour")

# Memory usage of a row with all running totals, as a multiple of a plain row.
_RUNNING_ROW_WEIGHT = 8

_IP_FEATURES = [
    feature
    for feature in PREDICTOR_FEATURES
    if "ip" in feature.keys and feature != NEXT_CLICK
]
_NON_IP_FEATURES = [
    feature for feature in PREDICTOR_FEATURES if "ip" not in feature.keys
]
_CLICK_KEY_STRUCT = f"struct({', '.join(CLICK_KEY)})"
_PREVIOUS_CLICK = PreviousRow(
    "previous", (), f"struct({_CLICK_KEY_STRUCT} AS key, second, is_new)"
)


def _as_cells(clicks: DataFrame, is_test: bool) -> DataFrame:
    return with_time_fields(clicks).withColumns(
        {"is_test": lit(is_test), "clicks": lit(1).cast("bigint")}
    )


def _upsert_cells(cells: KeyedTable, clicks: DataFrame, version: int) -> None:
    if version < cells.next_version:
        return
    combined_df = cells.read(
        before=version, among=clicks.select(*cells.keys)
    ).unionByName(clicks.select(*_CELL_SCHEMA))
    click_struct = struct(
        *FILE_ORDER,
        *[
            name
            for name in _CELL_SCHEMA
            if name not in (*cells.keys, *FILE_ORDER, "clicks")
        ],
    )
    totals_df = combined_df.groupBy(*cells.keys).agg(
        F.sum("clicks").alias("clicks"), F.max(click_struct).alias("latest")
    )
    cells.commit(version, totals_df.select(*cells.keys, "clicks", "latest.*"))


def _append_cells(cells: KeyedTable, clicks: DataFrame, version: int) -> None:
    if version < cells.next_version:
        return
    clicks = clicks.repartition(
        task_count(cells.spark, clicks.count(), weight=_RUNNING_ROW_WEIGHT),
        *_IP_CELL_KEYS,
    )
    aggs = F.max("seq").alias("seq"), count("*").alias("clicks")
    cells.commit(version, clicks.groupBy(*_IP_CELL_KEYS, "is_test").agg(*aggs))


def _union_with_history(history_df: DataFrame, clicks: DataFrame) -> DataFrame:
    return history_df.withColumn("is_new", lit(False)).unionByName(
        clicks, allowMissingColumns=True
    )


class LiveFullScores:
    """Appends full-feature model scores for each click, based on ``history_df`` and the clicks streamed so far.

    Micro-batches must arrive in ``seq`` order; an out-of-order batch raises an error. State is stored as aggregated
    rows (cells) in two tables: one per batch, IP, code columns, day and hour, and one per app and channel. A batch
    reads only its own IPs from the first table and all of the second. Using tables instead of a per-key state
    function lets a hot IP be distributed across tasks.
    """

    def __init__(self, history_df: DataFrame, models: Sequence[Model], folder: str):
        spark = history_df.sparkSession
        history_df = history_df.select("seq", *CLICK_SCHEMA)
        register_input(
            spark, folder, "history", digest(fingerprint(history_df), _IP_CELL_SCHEMA)
        )
        bind_scores_to_models(spark, folder, models)
        self.spark = spark
        self.models = models
        self.folder = folder
        self.addresses = KeyedTable(
            spark,
            f"{folder}/address_cells",
            _IP_CELL_SCHEMA,
            [*_IP_CELL_KEYS, *FILE_ORDER],
        )
        self.adverts = KeyedTable(
            spark, f"{folder}/advert_cells", _CELL_SCHEMA, ["app", "channel"]
        )
        self._remember(_as_cells(history_df, is_test=False), version=0)

    def _remember(self, clicks: DataFrame, version: int) -> None:
        writers = [
            partial(_upsert_cells, self.adverts),
            partial(_append_cells, self.addresses),
        ]
        run_concurrently(self.spark, lambda write: write(clicks, version), writers)

    def predictors(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return ``seq``, ``click_id`` and the predictors for a micro-batch, using state from earlier batches."""
        clicks = _as_cells(batch_df, is_test=True).withColumn("is_new", lit(True))
        df = materialize(
            _union_with_history(self.adverts.read(before=batch_id + 1), clicks),
            "clicks-so-far",
        )
        df = add_cumulative_features(
            df, [*_NON_IP_FEATURES, _PREVIOUS_CLICK], RowOrder(df, FILE_ORDER), "clicks"
        )
        previous = col("previous.value")
        second = col("second")
        out_of_order_error = raise_error(
            f"Batch {batch_id} has a click that lies before one of an earlier batch."
        )
        df = df.filter(
            when(col("is_new"), True)
            .when(previous["is_new"], out_of_order_error)
            .otherwise(False)
        )
        # The previous row's next click is only known if the current click has the same key.
        next_click_time = when(
            previous["key"] == expr(_CLICK_KEY_STRUCT), second
        ).otherwise(NO_NEXT_CLICK)
        time_deltas = {
            "nextclick": NO_NEXT_CLICK - second,
            "nextclick_shift": next_click_time - previous["second"],
        }
        ip_history_df = self.addresses.read_appended(
            before=batch_id + 1, among=batch_df.select("ip")
        )
        clicks = materialize(
            df.withColumns(time_deltas).drop("previous", "second"), "new-clicks"
        )
        df = _union_with_history(ip_history_df, clicks)
        order = RowOrder(df, FILE_ORDER, _RUNNING_ROW_WEIGHT)
        df = add_cumulative_features(
            df,
            _IP_FEATURES,
            order,
            "clicks",
            "ip",
            since=order.row_count - clicks.count(),
        )
        return df.filter("is_new").select("seq", "click_id", *PREDICTORS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score a micro-batch and update the state tables. Retries are idempotent, even after a partial failure."""
        path = f"{self.folder}/scores/batch={batch_id}"
        if not is_complete(self.spark, path):
            scores_df = score(
                self.predictors(batch_df, batch_id), self.models, ["seq", "click_id"]
            )
            write_table(scores_df.select(*MODEL_SCORES_SCHEMA), path)
        self._remember(_as_cells(batch_df, is_test=True), batch_id + 1)

    def writer(self, clicks: DataFrame) -> DataStreamWriter:
        """Build the stream writer for unlabelled clicks."""
        return for_each_batch(clicks, self.process, self.folder)

    def read(self) -> DataFrame:
        """Read the scores of all micro-batches processed so far."""
        return read_table_or_empty(
            self.spark, f"{self.folder}/scores", MODEL_SCORES_SCHEMA
        )


def stream_full_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the test log through the full-feature models, with the labelled log as history, and return the scores."""
    tables = ClickTables(spark, data_dir)
    folder = f"{resolve_output_dir(spark, output_dir)}/live_full_scores"
    job = LiveFullScores(
        spread(tables.train_log()), load_saved_models(tables, "full"), folder
    )
    test_df = tables.test_log()
    replay(
        test_df, assign_batches_by_range(test_df, "seq"), f"{folder}/replay", job.writer
    )
    return job.read()
