"""Text file readers that add line numbers to preserve file order in a parallel scan."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from clickmill.operators.joins import broadcast_if_small
from clickmill.sources.storage import folder_depth, materialize

_FILE_SPLIT_COLUMNS = ["file_path", "split_start"]


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read ``file_path``, ``split_start`` and ``line_text`` from a file, a glob or a folder (recursively)."""
    return reader.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def _relative_path(depth: int) -> Column:
    """Decode the ``file_path`` URL into a path with its first ``depth`` folders removed."""
    encoded_path = regexp_replace(
        "file_path", f"^[^:/]+:(//[^/]*)?+/([^/]+/){{{depth}}}", ""
    )
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def number_lines(text_df: DataFrame, path: str) -> DataFrame:
    """Add 1-based line numbers per file to the output of ``scan_text``, without shuffling the lines.

    Each file split is read sequentially, so offsets follow from the splits' cumulative line counts. The query fails
    if a split's row IDs are not contiguous. The lines are materialized first because splits can differ between scans.
    """
    text_df = materialize(
        text_df.withColumn("read_at", monotonically_increasing_id()), "lines"
    )
    splits_df = text_df.groupBy(*_FILE_SPLIT_COLUMNS).agg(
        count("*").alias("lines"),
        F.min("read_at").alias("start"),
        F.max("read_at").alias("end"),
    )
    last_line = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    count_error = raise_error(
        format_string("The lines of %s were not read once and in order.", "file_path")
    )
    offset = when(
        col("end") - col("start") + 1 == col("lines"), last_line - col("end")
    ).otherwise(count_error)
    file_name = _relative_path(folder_depth(text_df.sparkSession, path))
    joined_df = text_df.join(
        broadcast_if_small(
            splits_df.withColumns({"shift": offset, "file_name": file_name})
        ),
        _FILE_SPLIT_COLUMNS,
    )
    return joined_df.select(
        "file_name", (col("read_at") + col("shift")).alias("line_no"), "line_text"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line_text`` from a file, a glob or a folder (recursively).

    ``file_name`` is relative to the folder or to the glob's base folder, e.g. ``day=1/clicks.csv``.
    """
    return number_lines(scan_text(spark.read, path), path)
