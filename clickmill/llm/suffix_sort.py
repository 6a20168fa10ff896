"""In-memory suffix operations that run within a task: anchor selection and depth-limited radix sort."""

from collections.abc import Iterable

import numpy as np

DIGIT_BYTES = 8

# Fibonacci hashing multiplier: the golden ratio in 64-bit fixed point.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(2**32 - 1)


def radix_digits(data: bytes) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian integer, which preserves lexicographic order."""
    return np.ndarray(len(data) - DIGIT_BYTES + 1, ">u8", data, strides=(1,)).astype(
        np.uint64
    )


def find_anchors(data: bytes, search_width: int) -> np.ndarray:
    """Return each suffix's minimizer: the position with the smallest digit hash among its first ``search_width``.

    Ties resolve to the leftmost position. ``search_width`` must be a power of two.
    """
    minimizers = radix_digits(data) * _HASH_MULTIPLIER
    minimizers &= ~_LOW_32_MASK
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    for step in (2**power for power in range(search_width.bit_length() - 1)):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    return (minimizers & _LOW_32_MASK).view(np.int64)


def runs(mask: np.ndarray, *labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each maximal run where ``mask`` is true and all labels are constant."""
    continues_run = mask[1:] & mask[:-1]
    for label in labels:
        continues_run &= label[1:] == label[:-1]
    starts = np.flatnonzero(mask & np.append(True, ~continues_run))
    return starts, np.flatnonzero(mask & np.append(~continues_run, True)) - starts + 1


def find_duplicates(values: Iterable) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: the first occurrence of each value, and all values that occur more than once."""
    seen = {}
    first_idx = np.array(
        [seen.setdefault(value, index) for index, value in enumerate(values)], np.int64
    )
    return first_idx == np.arange(len(first_idx)), np.bincount(first_idx)[first_idx] > 1


def sort_to_depth(
    data: bytes, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by bucket, then by their first ``depth`` bytes using an MSD radix sort.

    Singleton groups are dropped after each pass. Returns the remaining suffixes in order, as indexes into ``starts``,
    and a mask marking the start of each group. Each group holds exactly the occurrences of one duplicate window.
    """
    digits = radix_digits(data)
    order = np.argsort(buckets, kind="stable")
    is_group_start = np.append(True, np.diff(buckets[order]) != 0)
    positions = starts[order]
    for offset in (*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES):
        digit = digits[offset:][positions]
        splits = np.flatnonzero((digit[1:] != digit[:-1]) & ~is_group_start[1:])
        if len(splits):
            group_ids = is_group_start.cumsum()
            dst_idx = np.flatnonzero(
                np.isin(group_ids, group_ids[splits], kind="table")
            )
            src_idx = dst_idx[np.lexsort((digit[dst_idx], group_ids[dst_idx]))]
            order[dst_idx], positions[dst_idx], digit[dst_idx] = (
                order[src_idx],
                positions[src_idx],
                digit[src_idx],
            )
            is_group_start[1:] |= digit[1:] != digit[:-1]
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        if not is_tied.all():
            order = order[is_tied]
            positions = positions[is_tied]
            is_group_start = is_group_start[is_tied]
    return order, is_group_start
