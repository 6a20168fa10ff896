"""Caching of expensive results across runs, with input fingerprints to prevent stale cache hits."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, shiftright

from clickmill.functions.keys import row_hash
from clickmill.sources.storage import is_complete, read_json, write_json, write_table


def digest(*parts: object) -> str:
    """Return a truncated SHA-256 hash of the ``repr`` of the arguments."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]


def content_fingerprint_aggs(columns: Sequence[str]) -> list[Column]:
    """Return aggregates that fingerprint the columns regardless of row order. The first is the row count."""
    hash_col = row_hash(columns)
    # The sum detects duplicate pairs that cancel out in the XOR. It uses 16 bits of each hash to avoid overflow.
    return [count("*"), bit_xor(hash_col), F.sum(shiftright(hash_col, 48))]


def fingerprint(df: DataFrame) -> str:
    """Hash the schema and content, regardless of file layout and row order. Scans once without shuffling rows."""
    (totals,) = df.agg(*content_fingerprint_aggs(df.columns)).collect()
    return digest(df.dtypes, tuple(totals))


def register_input(
    spark: SparkSession, folder: str, input_name: str, input_id: str
) -> None:
    """Record the ID of an input used to build a folder's state, or raise if a different ID is already recorded."""
    path = f"{folder}/_inputs/{input_name}.json"
    recorded_id = read_json(spark, path)
    if recorded_id is None:
        write_json(spark, input_id, path)
    elif recorded_id != input_id:
        raise ValueError(
            f"{folder} was built from another {input_name}. Give this input a folder of its own."
        )


def load_or_compute(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> tuple[DataFrame, bool]:
    """Return ``(table, cache_hit)`` for ``path``, computing and writing the table if it is missing or incomplete."""
    if is_complete(spark, path):
        return spark.read.parquet(path), True
    return write_table(compute(), path), False
