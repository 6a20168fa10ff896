"""Helpers for tasks that process Arrow batches with NumPy."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Large enough to amortize NumPy's per-call overhead, small enough to keep task memory usage low.
CHUNK_ROWS = 131_072


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Concatenate a partition's batches, in order, into non-empty chunks of about ``chunk_size`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= chunk_size:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_batches(buffer)


def as_floats(column: pa.Array) -> np.ndarray:
    """Convert a numeric column to a float64 array, with nulls as NaN."""
    return column.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
