"""Conversion rates per app, device, OS and channel, updated incrementally from a stream of corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from clickmill.functions.statistics import weighted_rate
from clickmill.operators.totals import compute_updated_totals
from clickmill.plans.log_updates import signed_counts, store_log, upsert_updates
from clickmill.schemas import CODE_COLUMNS
from clickmill.sources.keyed_table import KeyedTable
from clickmill.sources.storage import resolve_output_dir
from clickmill.sources.tables import ClickTables
from clickmill.streaming.replay import (
    BATCH_BYTES,
    for_each_batch,
    assign_batches_by_hash,
    replay,
)

_KEY_SCHEMA = {"key_name": "string", "key_value": "int"}
_COUNTS_SCHEMA = dict.fromkeys(["clicks", "labelled", "positives"], "bigint")
RATES_SCHEMA = {**_KEY_SCHEMA, **_COUNTS_SCHEMA, "rate": "double"}


class LiveRates:
    """Upserts each micro-batch into a stored copy of the log and updates the rates from its change feed."""

    def __init__(self, train: DataFrame, job_dir: str):
        self.folder = job_dir
        self.log = store_log(train, f"{job_dir}/log")
        self.table = KeyedTable(
            train.sparkSession, f"{job_dir}/table", RATES_SCHEMA, list(_KEY_SCHEMA)
        )
        self._follow_log()

    def process(self, updates_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Idempotent, including when retried after a partial failure."""
        upsert_updates(self.log, updates_df, version=batch_id + 1)
        self._follow_log()

    def writer(self, updates_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of late-arriving and corrected rows."""
        return for_each_batch(updates_df, self.process, self.folder)

    def _follow_log(self) -> None:
        for version in range(self.table.next_version, self.log.next_version):
            deltas_df = signed_counts(self.log.change_feed(version)).unpivot(
                list(_COUNTS_SCHEMA), list(CODE_COLUMNS), *_KEY_SCHEMA
            )
            rate = weighted_rate(col("positives"), col("labelled"))
            totals_df = compute_updated_totals(self.table, deltas_df).withColumn(
                "rate", rate
            )
            self.table.commit(version, totals_df, deleted=col("clicks") == 0)


def stream_attributed_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the updates to the labelled log as an out-of-order stream and return the final conversion rates."""
    tables = ClickTables(spark, data_dir)
    job = LiveRates(
        tables.train_log(), f"{resolve_output_dir(spark, output_dir)}/live_rates"
    )
    replay(
        tables.train_updates(),
        assign_batches_by_hash("update_no"),
        f"{job.folder}/replay",
        job.writer,
        BATCH_BYTES,
    )
    return job.table.read()
