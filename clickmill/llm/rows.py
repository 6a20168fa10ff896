"""Helpers for row keys, row hashes and joins that handle duplicate or skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)

# Maximum size of the array that is exploded to replicate a row.
_COPY_BATCH_SIZE = 65_536


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names, name = {name.lower() for name in df.columns}, f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null composite key from the document id and a hash of its text."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def row_digest(df: DataFrame) -> Column:
    """Hash all columns of a row. Maps and variants are serialized to JSON because Spark cannot hash them."""
    hash_inputs = []
    for name, data_type in df.dtypes:
        column = col(f"`{name.replace('`', '``')}`")
        hash_inputs += [
            isnull(column),
            (
                to_json(column)
                if "map<" in data_type or "variant" in data_type
                else column
            ),
        ]
    return xxhash64(*hash_inputs)


def nulls_last(value: Column) -> Column:
    """Build a struct sort key that orders by its ``value`` field, with nulls last."""
    return struct(isnull(value).alias("is_null"), value.alias("value"))


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Add the columns returned by ``derive(value)``, evaluating the expensive ``value`` only once per row.

    The value is wrapped in ``explode`` because the optimizer would inline a plain projection into every later filter.
    """
    temp_col = unused_column_name(df, "value")
    return (
        df.withColumn(temp_col, explode(array(value)))
        .withColumns(dict(derive(col(temp_col))))
        .drop(temp_col)
    )


def with_lookup_columns(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup``, which must be unique on ``key``, and add the columns returned by ``derive(lookup_row)``.

    ``lookup_row`` is the matching row as a struct, or null if there is no match.
    """
    temp_col = unused_column_name(df, "note")
    lookup_row = col(temp_col)
    joined = df.join(
        lookup.select(struct("*").alias(temp_col)), key == lookup_row["key"], "left"
    )
    return joined.withColumns(dict(derive(lookup_row))).drop(temp_col)


def cast_join_key(key: Column, other_df: DataFrame, other_col: str) -> Column:
    """Cast a struct join key to the other side's exact type, since an implicit cast would cause an extra shuffle."""
    return key.cast(other_df.schema[other_col].dataType)


def replicate_rows_by_key(df: DataFrame, key: Column, counts: DataFrame) -> DataFrame:
    """For each ``key`` in ``counts``, select one matching row of ``df`` and replicate it ``copies`` times.

    ``df`` is shuffled once. Rows that share a key are also deduplicated map-side, before the shuffle.
    """
    key_col, rank_col, copies_col = (
        unused_column_name(df, base_name) for base_name in ("key", "rank", "copies")
    )
    ranked = df.withColumn(key_col, cast_join_key(key, counts, "key")).withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(row_digest(df)))
    )
    counts = counts.filter(col("copies") > 0).select(
        col("key").alias(key_col), col("copies").alias(copies_col)
    )
    selected = ranked.filter(col(rank_col) == 1).join(counts, key_col)
    batched = selected.withColumn(
        copies_col, explode(sequence(copies_col, lit(1), lit(-_COPY_BATCH_SIZE)))
    )
    copy_index = explode(sequence(lit(1), least(copies_col, lit(_COPY_BATCH_SIZE))))
    return batched.withColumn(rank_col, copy_index).drop(key_col, rank_col, copies_col)


def _with_salt(df: DataFrame, salt_by: Sequence[str]) -> tuple[DataFrame, str]:
    salt_col = unused_column_name(df, "salt")
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(salt_col, pmod(xxhash64(*salt_by), lit(num_salts))), salt_col


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: Sequence[str]
) -> DataFrame:
    """Left join a lookup table with one row per ``key``, using salting to spread skewed keys across tasks.

    The salt is a hash of the ``salt_by`` columns, and each lookup row is replicated only for the salts its key uses.
    ``df`` is read twice.
    """
    salted, salt_col = _with_salt(df, salt_by)
    salted_lookup = (
        salted.select(key, salt_col).distinct().join(lookup.hint("shuffle_hash"), key)
    )
    return salted.join(salted_lookup, [key, salt_col], "left").drop(salt_col)


def with_group_minimum(
    df: DataFrame, key: str, value: Column, output_col: str, salt_by: Sequence[str]
) -> DataFrame:
    """Add the minimum ``value`` per ``key`` as ``output_col``, using the same salting as ``salted_join``."""
    salted, salt_col = _with_salt(df, salt_by)
    min_values = salted.groupBy(key, salt_col).agg(F.min(value).alias(output_col))
    min_values = min_values.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(key))
    )
    return salted.join(min_values, [key, salt_col]).drop(salt_col)
