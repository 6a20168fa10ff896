"""Running counts and next-click gaps for clicks streamed in file order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clickmill.plans.sequence_store import PendingClickStore
from clickmill.sources.keyed_table import KeyedTable
from clickmill.sources.storage import resolve_output_dir
from clickmill.sources.tables import ClickTables
from clickmill.streaming.replay import for_each_batch, assign_batches_by_range, replay


class SequenceFeatures:
    """Writes each click immediately with its counts and a placeholder gap, then updates the gap when the next click arrives.

    Micro-batches must arrive in ``seq`` order. State is stored in a table because a per-key stateful
    operator would send all clicks for a hot IP address through a single task.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        schema = dict.fromkeys(["seq", "x1", "x7", "nextclick"], "bigint")
        self.folder = job_dir
        self.table = KeyedTable(spark, f"{job_dir}/table", schema, ["seq"])
        self.open_clicks = PendingClickStore(spark, f"{job_dir}/open_clicks", "seq")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Idempotent, including when retried after a partial failure."""
        if not self.open_clicks.has_seen(batch_id):
            changes_df = self.open_clicks.changes(batch_df, batch_id)
            self.table.commit(batch_id, changes_df)
            self.open_clicks.advance(changes_df, batch_id)

    def writer(self, clicks_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of clicks."""
        return for_each_batch(clicks_df, self.process, self.folder)


def stream_sequence_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the labelled log in file order and return each click's running counts and final next-click gap."""
    train_df = ClickTables(spark, data_dir).train_log()
    job = SequenceFeatures(
        spark, f"{resolve_output_dir(spark, output_dir)}/sequence_features"
    )
    replay(
        train_df,
        assign_batches_by_range(train_df, "seq"),
        f"{job.folder}/replay",
        job.writer,
    )
    return job.table.read()
