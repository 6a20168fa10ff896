"""Exactly-once streaming ingestion of labelled CSV files, with a ledger of per-file statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from clickmill.schemas import LABEL, LABELLED_CLICK_SCHEMA
from clickmill.session import run_concurrently
from clickmill.sources.csv_lines import number_lines, scan_text
from clickmill.sources.csv_logs import parse_log
from clickmill.sources.storage import is_complete, resolve_output_dir, write_table
from clickmill.sources.tables import ClickTables, read_table_or_empty
from clickmill.streaming.replay import for_each_batch, assign_batches_by_hash, replay

_LINE_KEY_SCHEMA = {"file_name": "string", "line_no": "bigint"}
TABLE_SCHEMAS = {
    "clicks": {**_LINE_KEY_SCHEMA, **LABELLED_CLICK_SCHEMA},
    "quarantine": {**_LINE_KEY_SCHEMA, "reason": "string", "line_text": "string"},
    "ledger": {
        "file_name": "string",
        **dict.fromkeys(["accepted", "rejected", "empty_lines", "positives"], "bigint"),
        **dict.fromkeys(["min_time", "max_time"], "timestamp_ntz"),
    },
}


class CsvIngest:
    """Writes one partition per micro-batch to each table in ``TABLE_SCHEMAS``.

    The ledger partition is written last and marks the batch as committed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def process(self, lines_df: DataFrame, batch_id: int) -> None:
        """Ingest the numbered lines of complete files. Idempotent: retrying a batch does not duplicate rows."""
        paths = {
            table: f"{self.folder}/{table}/batch={batch_id}" for table in TABLE_SCHEMAS
        }
        if is_complete(self.spark, paths["ledger"]):
            return
        parsed = parse_log(lines_df, LABELLED_CLICK_SCHEMA)
        outputs = {"clicks": parsed.accepted, "quarantine": parsed.rejected}
        clicks, quarantine_df = run_concurrently(
            self.spark, lambda table: write_table(outputs[table], paths[table]), outputs
        )

        header_or_empty_df = lines_df.filter("line_no = 1 OR line_text = ''")
        entries_df = header_or_empty_df.select(
            "file_name", (col("line_no") > 1).alias("is_empty")
        )
        for output_df in (
            clicks.select("file_name", LABEL, "click_time"),
            quarantine_df.select("file_name", "reason"),
        ):
            entries_df = entries_df.unionByName(output_df, allowMissingColumns=True)
        ledger_df = entries_df.groupBy("file_name").agg(
            count(LABEL).alias("accepted"),
            count("reason").alias("rejected"),
            count_if("is_empty").alias("empty_lines"),
            count_if(col(LABEL) == 1).alias("positives"),
            F.min("click_time").alias("min_time"),
            F.max("click_time").alias("max_time"),
        )
        write_table(ledger_df, paths["ledger"])

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer for numbered lines. A file must not span multiple micro-batches."""
        return for_each_batch(lines_df, self.process, self.folder)

    def folder_writer(self, csv_dir: str) -> DataStreamWriter:
        """Build the stream writer for fully written CSV files moved into ``csv_dir`` or its subfolders."""

        def process_files(text_df: DataFrame, batch_id: int) -> None:
            self.process(number_lines(text_df, csv_dir), batch_id)

        return for_each_batch(
            scan_text(self.spark.readStream, csv_dir), process_files, self.folder
        )

    def read(self, table: str) -> DataFrame:
        """Read the 'clicks', 'quarantine' or 'ledger' table."""
        return read_table_or_empty(
            self.spark, f"{self.folder}/{table}", TABLE_SCHEMAS[table]
        )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the labelled CSV files into a typed table and a quarantine table, and return the per-file ledger."""
    job = CsvIngest(spark, f"{resolve_output_dir(spark, output_dir)}/csv_ingest")
    replay(
        ClickTables(spark, data_dir).train_csv(),
        assign_batches_by_hash("file_name"),
        f"{job.folder}/replay",
        job.writer,
    )
    return job.read("ledger")
