"""Running statistics per IP, kept in Spark's state store and upserted into a table as they change.

There is no watermark, because late clicks must always be counted. State grows with the number of groups,
not their size: each task pre-aggregates its clicks before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    hour,
    isnotnull,
    size,
)
from pyspark.sql.streaming import DataStreamWriter

from clickmill.functions.times import hour_start
from clickmill.operators.group_stats import Mean, SmallIntVariance
from clickmill.schemas import LABEL
from clickmill.sources.keyed_table import KeyedTable
from clickmill.sources.storage import resolve_output_dir
from clickmill.sources.tables import ClickTables
from clickmill.streaming.replay import (
    BATCH_BYTES,
    for_each_batch,
    assign_batches_by_range,
    replay,
)


class _AggregateJob:
    """Streaming aggregation that upserts updated groups into ``table``, with one commit per micro-batch."""

    schema: dict[str, str]
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = KeyedTable(spark, f"{folder}/table", self.schema, self.keys)

    def aggregate(self, clicks: DataFrame) -> DataFrame:
        """Aggregate batch or streaming clicks into rows of the output table."""
        raise NotImplementedError

    def writer(self, clicks: DataFrame) -> DataStreamWriter:
        """Build the stream writer for labelled clicks."""
        return for_each_batch(
            self.aggregate(clicks), self._upsert, self.folder
        ).outputMode("update")

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        if batch_id < self.table.next_version:
            # The state store only advances when a batch is consumed, so write already committed batches to a noop sink.
            updates_df.write.format("noop").mode("append").save()
        else:
            self.table.commit(batch_id, updates_df)


class HourlyCounts(_AggregateJob):
    """Hourly counts of clicks, clicks with a non-null channel, and conversions per IP."""

    keys = ("ip", "hour_start")
    schema = {
        "ip": "bigint",
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(["clicks", "n_channels", "positives"], "bigint"),
    }

    def aggregate(self, clicks):
        by_ip_hour = clicks.filter(isnotnull("click_time")).groupBy(
            "ip", hour_start().alias("hour_start")
        )
        return by_ip_hour.agg(
            count("*").alias("clicks"),
            count("channel").alias("n_channels"),
            count_if(col(LABEL) == 1).alias("positives"),
        )


class AddressProfiles(_AggregateJob):
    """Exact distinct counts and hour statistics per IP. The collected sets are bounded because codes are 16-bit."""

    keys = ("ip",)
    schema = {
        **dict.fromkeys(["ip", "clicks", "channels", "apps", "devices"], "bigint"),
        **dict.fromkeys(["hour_mean", "hour_var"], "double"),
        "last_time": "timestamp_ntz",
    }

    def aggregate(self, clicks):
        by_ip = clicks.withColumn("hour", hour("click_time")).groupBy("ip")
        return by_ip.agg(
            count("*").alias("clicks"),
            *[
                size(collect_set(column)).alias(f"{column}s")
                for column in ("channel", "app", "device")
            ],
            Mean("hour_mean", self.keys, "hour").column(),
            SmallIntVariance("hour_var", self.keys, "hour").column(),
            F.max("click_time").alias("last_time"),
        )


def _replay_log(job: _AggregateJob, train_df: DataFrame) -> DataFrame:
    replay(
        train_df,
        assign_batches_by_range(train_df, "seq"),
        f"{job.folder}/replay",
        job.writer,
        BATCH_BYTES,
    )
    return job.table.read()


def stream_hourly_ip_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the labelled log and return the final hourly counts per IP."""
    job = HourlyCounts(spark, f"{resolve_output_dir(spark, output_dir)}/hourly_counts")
    return _replay_log(job, ClickTables(spark, data_dir).train_log())


def stream_ip_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the labelled log and return the final distinct counts and hour statistics per IP."""
    job = AddressProfiles(
        spark, f"{resolve_output_dir(spark, output_dir)}/address_profiles"
    )
    return _replay_log(job, ClickTables(spark, data_dir).train_log())
