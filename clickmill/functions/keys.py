"""Composite keys and stable hashes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, pmod, xxhash64

KEY_BUCKETS = 2**26


def composite_key(columns: Sequence[str]) -> Column:
    """Concatenate the columns with ``_``. Nulls become empty fields, preserving positions to avoid key collisions."""
    return concat_ws(
        "_", *[coalesce(col(name).cast("string"), lit("")) for name in columns]
    )


def hash_bucket(key: Column, num_buckets: int = KEY_BUCKETS) -> Column:
    """Hash the key to a bucket from 0 to ``num_buckets - 1``, deterministically across runs and machines."""
    return pmod(xxhash64(key), lit(num_buckets))


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Unlike plain ``xxhash64``, it distinguishes (null, 1) from (1, null)."""
    return xxhash64(*columns, *[isnull(name) for name in columns])
