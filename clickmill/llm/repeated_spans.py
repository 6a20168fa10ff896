"""Exact substring deduplication using a depth-limited radix sort over the suffixes of all documents.

Suffixes are only sorted on their first ``window`` bytes: any that still tie at that depth are duplicate windows.

The leading radix digit, which partitions suffixes across the cluster, is a content-defined substring of the window
starting at its *anchor* (a minimizer), rather than a prefix. Identical windows always share this partition key. So do
about a hundred adjacent suffixes, which are therefore shuffled together as one *run*. Runs are first counted per bucket
without their text, and only those that share a bucket are joined to it. Tasks then sort each bucket on the raw bytes.

A bucket too large for one task is salted into *cells*. One representative of each distinct window in a cell moves on
to another pass with a wider partition key, which eventually covers the whole window. Hashes are only used for
partitioning, so a collision can never cause a false match.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from clickmill.llm.rows import with_lookup_columns, document_key, salted_join
from clickmill.llm.suffix_sort import (
    DIGIT_BYTES,
    find_anchors,
    find_duplicates,
    runs,
    sort_to_depth,
)
from clickmill.llm.text import concat_bytes, let, utf8
from clickmill.llm.word_blocks import flat_bytes
from clickmill.session import freeing_shuffles
from clickmill.sources.storage import materialize

WINDOW_BYTES = 400

# Limit on the number of runs from one bucket that are sorted together.
RUNS_PER_CELL = 2048

# Batch sizes for the anchor search (in suffixes) and the sort (in runs), small enough to fit in the CPU cache.
_SCAN_BYTES = 1 << 16
_SORT_RUNS = 512

# Each additional pass shortens runs by this factor, which widens the substring shared by their windows.
_FAN_OUT = 16

_TIED_RUN_COLUMNS = ("start", "count", "lead", "bucket", "cells")


def _build_run_batch(
    keys: pa.Array, starts, counts, anchor_offsets=None, buckets=None, pieces=None
) -> pa.RecordBatch:
    """Build a batch of runs, each with ``count`` suffixes from ``start``. A null ``bucket`` marks a known duplicate.

    For all other runs, ``lead`` is the anchor's byte offset from ``start``, and ``piece`` holds the text once joined.
    """

    def to_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            pa.nulls(len(keys), data_type)
            if values is None
            else pa.array(values, data_type)
        )

    int_columns = {"start": starts, "count": counts, "lead": anchor_offsets}
    return pa.record_batch(
        {"key": keys}
        | {name: to_array(values, pa.int32()) for name, values in int_columns.items()}
        | {
            "bucket": to_array(buckets, pa.int64()),
            "piece": to_array(pieces, pa.binary()),
        }
    )


def _run_schema(df: DataFrame) -> str:
    key_type = df.schema["key"].dataType.simpleString()
    return f"key {key_type}, start int, count int, lead int, bucket long, piece binary"


def _anchor_search_width(window: int) -> int:
    """Return the number of candidate anchor positions in a window. The remaining bytes set the partition key length."""
    return 1 << (2 * window // 3).bit_length() - 1


def _slices(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> Iterator[bytes]:
    return (
        data[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    )


def _hashes(pieces: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64).view(np.int64)


def _anchor_runs(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Group suffixes of at least ``window`` bytes into runs by anchor, deduplicating candidates within each chunk."""
    search_width = _anchor_search_width(window)
    for batch in batches:
        content, offsets = flat_bytes(batch["text"])
        run_batches = []
        for base in range(0, offsets[-1] - window + 1, _SCAN_BYTES):
            size = min(_SCAN_BYTES, offsets[-1] - window + 1 - base)
            data = content.slice(base, size + window - 1).to_pybytes()
            low, high = offsets.searchsorted([base, base + size - 1], "right")
            doc_idx = np.repeat(
                np.arange(low - 1, high),
                np.diff(offsets[low - 1 : high + 1].clip(base, base + size)),
            )
            anchors = find_anchors(data, search_width)[:size]
            starts, counts = runs(
                np.arange(base + window, base + window + size) <= offsets[doc_idx + 1],
                anchors,
            )
            is_first, is_duplicate = find_duplicates(
                _slices(data, starts, counts + window - 1)
            )
            keys = batch["key"].take(doc_idx[starts])
            positions = base + starts - offsets[doc_idx[starts]]
            buckets = _hashes(_slices(data, anchors[starts], window - search_width + 1))
            run_batches.append(
                _build_run_batch(
                    keys, positions, counts, anchors[starts] - starts, buckets
                ).filter(is_first)
            )
            run_batches.append(
                _build_run_batch(keys, positions, counts).filter(is_duplicate)
            )
        if run_batches:
            yield pa.concat_batches(run_batches)


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield sorted runs in small batches, splitting only between cells or in a bucket that gets another pass anyway."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        can_split = (np.diff(combined["cell"].to_numpy()) != 0) | (
            combined["cells"].to_numpy()[1:] > 1
        )
        split_points = np.flatnonzero(can_split) + 1
        offset = 0
        while (index := split_points.searchsorted(offset + _SORT_RUNS)) < len(
            split_points
        ):
            yield combined.slice(offset, split_points[index] - offset)
            offset = split_points[index]
        remainder = [combined.slice(offset)]
    yield from remainder


def _sort_cells(
    batches: Iterable[pa.RecordBatch], window: int, next_stride: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate suffixes in each cell, plus next-pass candidates that may still match in another cell."""
    for batch in _rebatch_by_cell(batches):
        pieces = batch["piece"].to_pylist()
        is_first, is_duplicate = find_duplicates(pieces)
        yield _build_run_batch(batch["key"], batch["start"], batch["count"]).filter(
            is_duplicate
        )

        batch, data = batch.filter(is_first), b"".join(dict.fromkeys(pieces))
        start, count, lead, bucket, cells = (
            batch[name].to_numpy() for name in _TIED_RUN_COLUMNS
        )
        run_idx = np.repeat(np.arange(len(batch)), count)
        offset = np.arange(len(run_idx)) - (count.cumsum() - count)[run_idx]
        positions = np.arange(len(run_idx)) + run_idx * (window - 1)
        anchor_offsets = lead[run_idx] - offset
        # Identical windows also have the same anchor offset.
        buckets = (
            np.unique(bucket, return_inverse=True)[1][run_idx] * window + anchor_offsets
        )
        tied_idx, is_group_start = sort_to_depth(data, positions, buckets, window)

        is_repeated = np.zeros(len(run_idx), bool)
        is_repeated[tied_idx] = True
        heads, counts = runs(is_repeated, run_idx)
        yield _build_run_batch(
            batch["key"].take(run_idx[heads]),
            start[run_idx[heads]] + offset[heads],
            counts,
        )

        needs_next_pass = cells[run_idx] > 1
        needs_next_pass[tied_idx[~is_group_start]] = False
        heads, counts = runs(needs_next_pass, run_idx, anchor_offsets // next_stride)
        partition_keys = _slices(
            data,
            positions[heads] + anchor_offsets[heads] % next_stride,
            window - next_stride + 1,
        )
        next_cols = (
            anchor_offsets[heads],
            _hashes(partition_keys),
            _slices(data, positions[heads], counts + window - 1),
        )
        yield _build_run_batch(
            batch["key"].take(run_idx[heads]),
            start[run_idx[heads]] + offset[heads],
            counts,
            *next_cols,
        )


def _tied_runs(all_runs: DataFrame, cell_runs: int) -> DataFrame:
    """Return runs that share a bucket with another run, adding the number of ``cells`` to split that bucket into."""
    candidates = all_runs.filter(isnotnull("bucket"))
    sizes = (
        candidates.groupBy("bucket").agg(F.count("*").alias("runs")).filter("runs > 1")
    )
    cell_counts = materialize(
        sizes.select("bucket", ceil(col("runs") / cell_runs).alias("cells")),
        "tied-buckets",
    )
    return salted_join(candidates, cell_counts, "bucket", ["key", "start"]).filter(
        isnotnull("cells")
    )


def _with_pieces(tied: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    doc_runs = materialize(
        tied.groupBy("key").agg(collect_set(struct(*_TIED_RUN_COLUMNS)).alias("runs")),
        "tied-runs",
    )

    def with_piece(text: Column, run: Column) -> Column:
        return run.withField(
            "piece", substring(text, run["start"] + 1, run["count"] + window - 1)
        )

    pieces = let(
        col("text"), lambda text: transform("runs", lambda run: with_piece(text, run))
    )
    return texts.join(doc_runs, "key").select("key", inline(pieces))


def _repeated_runs(texts: DataFrame, window: int, cell_runs: int) -> DataFrame:
    schema = _run_schema(texts)
    stride = _anchor_search_width(window)
    results = materialize(
        texts.mapInArrow(partial(_anchor_runs, window=window), schema), "suffix-runs"
    )
    tied = _with_pieces(_tied_runs(results, cell_runs), texts, window)
    while True:
        stride = max(1, stride // _FAN_OUT)
        salted = tied.withColumn(
            "cell", xxhash64("bucket", pmod(xxhash64("key", "start"), "cells"))
        )
        salted = salted.repartition("cell").sortWithinPartitions("cell")
        sort_partition = partial(_sort_cells, window=window, next_stride=stride)
        pass_results = materialize(
            salted.mapInArrow(sort_partition, schema), "sorted-runs"
        )
        results = results.union(pass_results)
        if pass_results.filter(isnotnull("bucket")).isEmpty():
            return results.filter(isnull("bucket"))
        tied = _tied_runs(pass_results, cell_runs)


def find_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    cell_runs: int = RUNS_PER_CELL,
) -> DataFrame:
    """Return the merged, sorted byte ``spans`` covered by duplicate windows, for each document ``key`` that has any.

    ``cell_runs`` limits the memory used by each sort and does not affect the result.
    """
    if window < 2 * DIGIT_BYTES or cell_runs < 4:
        raise ValueError(
            f"The window must be at least {2 * DIGIT_BYTES} bytes, and a cell at least 4 runs."
        )
    texts = docs.select(
        document_key(id_col, text_col).alias("key"), utf8(col(text_col)).alias("text")
    )
    with freeing_shuffles(docs.sparkSession):
        intervals = _repeated_runs(
            texts.filter(length("text") >= window), window, cell_runs
        )
    intervals = intervals.select(
        "key", "start", (col("start") + col("count") + window - 1).alias("end")
    ).distinct()

    window_spec = Window.partitionBy("key").orderBy("start", "end")
    is_new_span = col("start") > F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn("follows_gap", is_new_span)
    numbered = flagged.withColumn("span", count_if("follows_gap").over(window_spec))
    spans = numbered.groupBy("key", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def remove_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    cell_runs: int = RUNS_PER_CELL,
) -> DataFrame:
    """Add ``removed_spans`` (end-exclusive byte offsets) and ``kept_bytes`` to every row.

    A byte is removed if it falls within ``window`` bytes of UTF-8 that also occur at another position in any document,
    including overlapping positions in the same one. All occurrences are removed, including the first, and windows
    never cross documents. A span boundary may split a multi-byte character, so the remainder is returned as bytes.

    Null text is treated as empty, and text shorter than the window is unchanged. Rows that share an id are separate
    documents, so duplicate rows match each other and both have their text removed.
    """
    spans = find_repeated_spans(docs, window, id_col, text_col, cell_runs)

    def remove_spans(lookup_row: Column) -> Mapping[str, Column]:
        removed = coalesce(lookup_row["spans"], array())

        def slice_between_spans(text: Column) -> Column:
            starts = array_prepend(removed["end"], 0)
            ends = array_append(removed["start"], length(text))
            return zip_with(
                starts, ends, lambda start, end: substring(text, start + 1, end - start)
            )

        return {
            "removed_spans": removed,
            "kept_bytes": concat_bytes(let(utf8(col(text_col)), slice_between_spans)),
        }

    return with_lookup_columns(
        docs, document_key(id_col, text_col), spans, remove_spans
    )
