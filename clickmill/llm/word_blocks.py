"""Arrow helpers for text batches: zero-copy byte access, rebatching and pre-tokenization into words."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Letters and digits added after Unicode 16. tiktoken splits using that version, so it treats them as symbols.
_NEWER_THAN_TOKENIZERS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3\U00016ff4-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    "\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)

# One placeholder symbol for each multi-byte UTF-8 length.
_PLACEHOLDERS_BY_BYTE_LENGTH = {
    2: "\N{SECTION SIGN}",
    3: "\N{EURO SIGN}",
    4: "\N{MUSICAL SYMBOL G CLEF}",
}

_ArrowTask = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def flat_bytes(texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return content.slice(offsets[0], offsets[-1] - offsets[0]), offsets - offsets[0]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by ``text`` size, ending each batch with the row that brings it to ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        while len(batch):
            # Add a fixed per-row overhead so that batches of empty texts are also bounded.
            cumulative_bytes = (pc.binary_length(batch["text"]).to_numpy() + 64).cumsum(
                dtype=np.int64
            )
            row_count = min(
                len(batch), cumulative_bytes.searchsorted(remaining_bytes) + 1
            )
            buffered.append(batch.slice(0, row_count))
            batch = batch.slice(row_count)
            remaining_bytes = remaining_bytes - cumulative_bytes[row_count - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def with_memory_release(task: _ArrowTask) -> _ArrowTask:
    """Wrap a task to release unused Arrow memory on exit, so idle workers don't hold it through later stages."""

    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return wrapper


class SplitTexts(NamedTuple):
    """Dictionary-encoded texts. For text i, ``indexes[starts[i]:starts[i + 1]]`` points into the distinct ``words``."""

    words: pa.Array
    indexes: np.ndarray
    starts: np.ndarray


def _split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of spaces that follow a visible character."""
    # Printable ASCII and the two-byte characters from U+00C0 onward contain no whitespace.
    follows_visible = ((data[1:-1] > 0x20) & (data[1:-1] < 0x7F)) | (
        (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = follows_visible & (data[2:] == 0x20)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _mask_unsupported_letters(segments: pa.Array) -> pa.Array:
    """Replace letters and digits added after Unicode 16 with placeholder symbols of the same byte length."""
    needs_mask = pc.match_substring_regex(segments, _NEWER_THAN_TOKENIZERS)
    if not needs_mask.true_count:
        return segments
    mask = partial(
        regex.compile(_NEWER_THAN_TOKENIZERS).sub,
        lambda match: _PLACEHOLDERS_BY_BYTE_LENGTH[len(match[0].encode())],
    )
    masked = pa.array(map(mask, segments.filter(needs_mask).to_pylist()), segments.type)
    return pc.replace_with_mask(segments, needs_mask, masked)


def _matches(segments: pa.Array, inner_count: int, pattern: str) -> pa.ListArray:
    """Return the regex matches in each segment.

    The first ``inner_count`` segments were split at a space on both sides, so they are searched as a single string.
    """
    masked = _mask_unsupported_letters(segments)
    (content, offsets), (masked_content, _) = flat_bytes(segments), flat_bytes(masked)
    find_all = partial(regex.compile(pattern).findall, concurrent=False)
    search_texts = [
        str(masked_content[: offsets[inner_count]], "utf-8"),
        *masked[inner_count:].to_pylist(),
    ]
    _, match_offsets = flat_bytes(
        pa.array(
            itertools.chain.from_iterable(map(find_all, search_texts)), pa.binary()
        )
    )
    if match_offsets[-1] != offsets[-1]:
        raise ValueError("The split pattern must match every character of a text.")
    matches = pa.Array.from_buffers(
        pa.large_binary(),
        len(match_offsets) - 1,
        [None, pa.py_buffer(match_offsets), content],
    )
    return pa.ListArray.from_arrays(
        match_offsets.searchsorted(offsets), matches.cast(pa.binary())
    )


def split_texts(texts: pa.Array, pattern: str) -> SplitTexts:
    """Split texts into matches of ``pattern``, which must start a match at every space after a visible character.

    Regex matching is slow, so texts are first split at those spaces and the resulting segments are deduplicated.
    """
    content, offsets = flat_bytes(texts)
    bounds = _split_offsets(np.frombuffer(content, np.uint8), offsets)
    segments = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), content
    ).dictionary_encode()
    segment_ids = segments.indices.to_numpy()
    starts = bounds.searchsorted(offsets)
    is_outer = np.zeros(len(segments.dictionary), bool)
    is_outer[segment_ids[starts[starts < len(segment_ids)]]] = is_outer[
        segment_ids[starts[starts > 0] - 1]
    ] = True
    inner_first = is_outer.argsort(kind="stable")

    matches = _matches(
        segments.dictionary.take(inner_first), np.count_nonzero(~is_outer), pattern
    )
    words = matches.values.dictionary_encode()
    word_ids = pa.ListArray.from_arrays(matches.offsets, words.indices).take(
        inner_first.argsort()[segment_ids]
    )
    return SplitTexts(
        words.dictionary,
        word_ids.values.to_numpy(),
        word_ids.offsets.to_numpy()[starts],
    )
