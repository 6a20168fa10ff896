"""Stateless scoring of streaming clicks, using models whose features depend only on the current click."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clickmill.functions.times import with_calendar
from clickmill.models.scoring import score
from clickmill.models.store import bind_scores_to_models
from clickmill.models.trees import Model
from clickmill.plans.saved_scoring import load_saved_models
from clickmill.sources.storage import resolve_output_dir
from clickmill.sources.tables import ClickTables, read_table_or_empty
from clickmill.streaming.replay import BATCH_BYTES, assign_batches_by_hash, replay

SCORES_SCHEMA = {"model_name": "string", "click_id": "bigint", "score": "double"}


class LiveScores:
    """Appends each click's scores to a Parquet table. The file sink's metadata log provides exactly-once semantics."""

    def __init__(self, spark: SparkSession, models: Sequence[Model], job_dir: str):
        self.spark = spark
        self.models = models
        self.folder = job_dir

    def writer(self, clicks_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of unlabelled clicks."""
        scores_df = score(with_calendar(clicks_df), self.models, ["click_id"]).select(
            *SCORES_SCHEMA
        )
        sink_options = {
            "path": f"{self.folder}/table",
            "checkpointLocation": f"{self.folder}/checkpoint",
        }
        return scores_df.writeStream.format("parquet").options(**sink_options)

    def read(self) -> DataFrame:
        """Return the scores from all committed micro-batches."""
        return read_table_or_empty(self.spark, f"{self.folder}/table", SCORES_SCHEMA)


def stream_click_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the test log through the ``plain`` models and return the final score table."""
    tables = ClickTables(spark, data_dir)
    job = LiveScores(
        spark,
        load_saved_models(tables, "plain"),
        f"{resolve_output_dir(spark, output_dir)}/live_scores",
    )
    bind_scores_to_models(spark, job.folder, job.models)
    replay(
        tables.test_log(),
        assign_batches_by_hash("click_id"),
        f"{job.folder}/replay",
        job.writer,
        BATCH_BYTES,
    )
    return job.read()
