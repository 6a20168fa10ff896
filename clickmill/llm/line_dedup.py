"""Line-level deduplication: remove lines that already appear in an earlier document.

Only line hashes are sorted. They are range-partitioned by hash, document and position to avoid skew, so a line
that appears in a third of all documents is spread over a third of the tasks. The result is a small bitmap per document.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bitwise_not,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    flatten,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    posexplode_outer,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from clickmill.llm.rows import with_lookup_columns, document_key
from clickmill.llm.text import WHITESPACE, ascii_lower, let, split_lines
from clickmill.sources.storage import checkpoint, materialize

_HASH_COLUMNS = ("high", "low")
_SORT_COLUMNS = (*_HASH_COLUMNS, "has_no_id", "id", "position")


def _line_hash(line: Column, min_length: int) -> Column:
    """Return the 128-bit hash of the normalized line, or null if it is shorter than ``min_length``."""

    def hash_key(key: Column) -> Column:
        return struct(*[xxhash64(lit(name), key).alias(name) for name in _HASH_COLUMNS])

    stripped = btrim(line, lit(WHITESPACE))
    return let(
        stripped,
        lambda key: when(length(key) >= min_length, let(ascii_lower(key), hash_key)),
    )


def _partition_boundary_rows(sorted_df: DataFrame) -> pa.Table:
    """Collect the first row of each partition's last hash, the only hash that can continue into later partitions."""
    hash_desc_order = struct(
        *[bitwise_not(name).alias(name) for name in _HASH_COLUMNS],
        *_SORT_COLUMNS[len(_HASH_COLUMNS) :]
    )
    boundary_df = sorted_df.groupBy(spark_partition_id()).agg(
        min_by(struct(*sorted_df.columns), hash_desc_order).alias("owner")
    )
    return (
        boundary_df.select("owner.*")
        .toArrow()
        .sort_by([(name, "ascending") for name in _SORT_COLUMNS])
    )


def _find_duplicate_occurrences(hashes: DataFrame) -> DataFrame:
    """Return rows whose hash also occurs with a smaller id, using one streaming pass over the sorted rows."""
    sorted_df = checkpoint(
        hashes.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(*_SORT_COLUMNS)
    )
    boundary_rows = _partition_boundary_rows(sorted_df)

    def find_partition_duplicates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = None
        for batch in batches:
            if carryover is None:
                hash_matches = [
                    boundary_rows[name].to_numpy() == batch[name][0].as_py()
                    for name in _HASH_COLUMNS
                ]
                carryover = (
                    boundary_rows.filter(np.all(hash_matches, axis=0))
                    .slice(0, 1)
                    .cast(batch.schema)
                    .to_batches()
                )
            rows = pa.concat_batches([*carryover, batch])
            is_first = np.append(
                True,
                np.any(
                    [np.diff(rows[name].to_numpy()) != 0 for name in _HASH_COLUMNS],
                    axis=0,
                ),
            )
            first_indices = np.flatnonzero(is_first)[is_first.cumsum() - 1]
            ids = (
                rows["id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            yield rows.filter(ids != ids[first_indices])
            carryover = [rows.take(first_indices[-1:])]

    return sorted_df.mapInArrow(find_partition_duplicates, sorted_df.schema)


def _runs_between_stops(stops: Column) -> Column:
    """Return the non-empty runs of positions between the sorted ``stops``. The last stop marks the document's end."""

    def build_run(stop: Column, index: Column) -> Column:
        start = coalesce(get(stops, index - 1) + 1, lit(0))
        return struct(start.alias("start"), (stop - start).alias("length"))

    return F.filter(transform(stops, build_run), lambda run: run["length"] > 0)


def build_keep_bitmaps(
    docs: DataFrame,
    min_length: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute the lines to keep, as ``n_lines``, ``n_dropped`` and ``keep`` per document ``key``, without the text.

    ``keep`` is a run-length encoded bitmap: the zero-based ``start`` and the ``length`` of each run of kept lines.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A normalized line of at least
    ``min_length`` characters is kept only for the smallest id that contains it, where all its occurrences are kept.
    Rows with the same id, including null, are not deduplicated against each other. A null or empty text counts as
    one empty line.
    """
    # Append a sentinel entry after the last line to mark the end of the document.
    hashes = transform(
        split_lines(col(text_col)), lambda line: _line_hash(line, min_length)
    )
    doc_hashes = docs.select(
        document_key(id_col, text_col).alias("key"), hashes.alias("hashes")
    )
    doc_hashes = doc_hashes.select(
        "key", size("hashes").alias("end"), array_append("hashes", None).alias("hashes")
    )
    lines = doc_hashes.select(
        "key", "end", posexplode_outer("hashes").alias("position", "hash")
    )
    lines = lines.filter(isnotnull("hash") | (col("position") == col("end")))
    lines = materialize(
        lines.select(
            "hash.*", isnull("key.id").alias("has_no_id"), "key.*", "position"
        ),
        "lines",
    )

    stops = _find_duplicate_occurrences(lines.filter(isnotnull("high"))).unionByName(
        lines.filter(isnull("high"))
    )
    stops = stops.groupBy("id", "text_hash").agg(
        sort_array(collect_set("position")).alias("stops")
    )
    return stops.select(
        struct("id", "text_hash").alias("key"),
        element_at("stops", -1).cast("long").alias("n_lines"),
        (size("stops") - 1).cast("long").alias("n_dropped"),
        let(col("stops"), _runs_between_stops).alias("keep"),
    )


def apply_keep_bitmaps(
    docs: DataFrame,
    bitmaps: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counts: bool = True,
) -> DataFrame:
    """Filter each text to its kept lines, adding ``n_lines`` and ``n_dropped`` if ``counts`` is true.

    Rows are preserved even if all their lines are dropped. Null texts and texts without a bitmap are unchanged.
    """
    text = col(text_col)

    def apply_bitmap(bitmap: Column) -> Mapping[str, Column]:
        def select_kept_lines(lines: Column) -> Column:
            return flatten(
                transform(
                    bitmap["keep"],
                    lambda run: F.slice(lines, run["start"] + 1, run["length"]),
                )
            )

        deduped_text = when(
            bitmap["n_dropped"] > 0,
            concat_ws("\n", let(split_lines(text), select_kept_lines)),
        ).otherwise(text)
        return {text_col: deduped_text} | {
            name: bitmap[name] for name in ("n_lines", "n_dropped") if counts
        }

    return with_lookup_columns(
        docs, document_key(id_col, text_col), bitmaps, apply_bitmap
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    counts: bool = True,
) -> DataFrame:
    """Deduplicate lines across documents by running ``build_keep_bitmaps`` and then ``apply_keep_bitmaps``."""
    return apply_keep_bitmaps(
        docs,
        build_keep_bitmaps(docs, min_length, id_col, text_col),
        id_col,
        text_col,
        counts,
    )
