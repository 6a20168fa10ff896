"""Helpers for reading a landing directory as a stream and replaying a stored table through a streaming job.

Each streaming job is a function that takes a stream and returns a writer that is ready to start. A live deployment
starts it with its own trigger. A replay uses the same function to backfill the job's tables from historical data.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from clickmill.schemas import Schema, to_ddl
from clickmill.sources.cache import register_input, fingerprint
from clickmill.sources.storage import (
    exists,
    is_complete,
    list_names,
    publish,
    temporary_scratch,
    write_table,
)

# Number of batches a table is split into for a replay.
REPLAY_BATCHES = 3

# Maximum input bytes per micro-batch, for jobs whose results do not depend on batch boundaries.
BATCH_BYTES = 64 << 30


def read_parquet_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: Schema,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read the Parquet files in ``landing_dir`` and its subdirectories as a stream.

    ``batch_bytes`` limits the micro-batch size. It can split an input batch anywhere, so use it only for order-independent jobs.
    """
    reader = spark.readStream.schema(to_ddl(schema)).option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(landing_dir)


def for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None], job_dir: str
) -> DataStreamWriter:
    """Build a writer that checkpoints under ``job_dir`` and cleans up scratch tables after each micro-batch."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the job's last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def assign_batches_by_hash(
    key_column: str, num_batches: int = REPLAY_BATCHES
) -> Column:
    """Assign replay batch numbers by hashing ``key_column``, so rows with the same key share a batch."""
    return pmod(xxhash64(key_column), lit(num_batches))


def assign_batches_by_range(
    df: DataFrame, column: str, num_batches: int = REPLAY_BATCHES
) -> Column:
    """Assign replay batch numbers by splitting an integer column into ascending, equal-width ranges."""
    ((min_value, max_value),) = df.agg(
        zeroifnull(F.min(column)), zeroifnull(F.max(column))
    ).collect()
    boundaries = [
        min_value + (max_value - min_value) * batch_number // num_batches
        for batch_number in range(1, num_batches)
    ]
    return sum(
        ((col(column) > boundary).cast("int") for boundary in boundaries), lit(0)
    )


def replay(
    df: DataFrame,
    batch_expr: Column,
    replay_dir: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    batch_bytes: int | None = None,
) -> None:
    """Publish ``df`` under ``replay_dir`` one batch at a time, running the job from its checkpoint after each.

    An interrupted replay resumes where it left off. Reusing the directory with different input raises an error.
    ``batch_bytes`` is passed to ``read_parquet_stream``.
    """
    spark = df.sparkSession
    staging_dir = f"{replay_dir}/waiting"
    landing_dir = f"{replay_dir}/landed"

    def process_available_files() -> None:
        run_available_now(
            build_writer(
                read_parquet_stream(spark, landing_dir, dict(df.dtypes), batch_bytes)
            )
        )

    register_input(spark, replay_dir, "table", fingerprint(df))
    if not is_complete(spark, staging_dir):
        write_table(
            df.withColumn("delivery", batch_expr),
            staging_dir,
            partition_by=["delivery"],
        )
    if exists(spark, landing_dir):
        process_available_files()
    prefix = "delivery="
    for batch_number in sorted(
        int(name.removeprefix(prefix))
        for name in list_names(spark, staging_dir)
        if prefix in name
    ):
        publish(
            spark,
            f"{staging_dir}/{prefix}{batch_number}",
            f"{landing_dir}/{batch_number}",
        )
        process_available_files()
