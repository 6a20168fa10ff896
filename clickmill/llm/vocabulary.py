"""A byte-level BPE vocabulary and the ranked merges derived from it."""

import base64
import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

# Pre-tokenization regex: contractions, runs of letters, digits or symbols with an optional leading space, whitespace.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_BITS = 20
NO_TOKEN = 2**ID_BITS - 1


def merge_with_heap(
    word: bytes, ranks: Mapping[bytes, int], min_tokens: int = 1
) -> list[int]:
    """Apply BPE merges to a word in rank order, leftmost first, and return the token ids. Runs in O(n log n)."""
    ends = list(range(1, len(word) + 2))
    starts = list(range(-1, len(word)))
    heap = []
    num_tokens = len(word)

    def push_pair(start: int, middle: int, end: int) -> None:
        if start >= 0 and end <= len(word) and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, middle, end))

    for start in range(len(word)):
        push_pair(start, start + 1, start + 2)
    while heap and num_tokens > min_tokens:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], starts[end], num_tokens = (
                end,
                None,
                start,
                num_tokens - 1,
            )
            push_pair(starts[start], start, end)
            push_pair(start, end, ends[end])
    return [ranks[word[start:end]] for start, end in enumerate(ends[:-1]) if end]


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which are also the token ids, and a pre-tokenization regex whose matches are encoded separately.

    As with all common patterns, the regex must cover every character, and a space that follows a non-whitespace
    character must start a new match.
    """

    ranks: Mapping[bytes, int]
    pattern: str = WORD_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a piece for each of the 256 bytes."
            )
        if not all(0 <= rank < NO_TOKEN for rank in self.ranks.values()):
            raise ValueError(f"Ranks must lie between 0 and {NO_TOKEN - 1}.")

    @classmethod
    def load(cls, path: str | Path, pattern: str = WORD_PATTERN) -> "Vocabulary":
        """Load a local rank file with a base64-encoded token and its rank per line. Executors do not need the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """Mapping from each mergeable pair of token ids to its rank.

        Wherever a token is formed, its bytes merge as they would in isolation, so one pair per token is enough.
        """
        last_pairs = {
            rank: tuple(merge_with_heap(token, self.ranks, 2))
            for token, rank in self.ranks.items()
        }
        return {pair: rank for rank, pair in last_pairs.items() if len(pair) == 2}

    @cached_property
    def whole_word_pieces(self) -> frozenset[bytes]:
        """Multi-byte tokens that no merge produces. They are only used when they match an entire word."""
        merged_ranks = set(self.merges.values())
        return frozenset(
            token
            for token, rank in self.ranks.items()
            if len(token) > 1 and rank not in merged_ranks
        )
