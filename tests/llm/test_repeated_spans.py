"""Suffix-sort deduplication removes exactly the bytes that a brute-force window count marks as repeated."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickmill.llm.repeated_spans import remove_repeated_spans
from clickmill.llm.suffix_sort import sort_to_depth
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)


def reference_span_removal(rows, window: int) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[pos : pos + window]
        for _, data in texts
        for pos in range(len(data) - window + 1)
    )
    results = Counter()
    for doc_id, data in texts:
        removed = np.zeros(len(data), bool)
        for pos in range(len(data) - window + 1):
            if counts[data[pos : pos + window]] > 1:
                removed[pos : pos + window] = True
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        results[
            doc_id,
            tuple(itertools.batched(boundaries, 2)),
            np.frombuffer(data, np.uint8)[~removed].tobytes(),
        ] += 1
    return results


def run_span_removal(docs_df, window: int, **options) -> Counter:
    result_df = remove_repeated_spans(docs_df, window, **options).select(
        "doc_id", "removed_spans", "kept_bytes"
    )
    return Counter(
        (doc_id, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in result_df.collect()
    )


@given(st.text("ab", min_size=40, max_size=300), st.integers(8, 21))
def test_suffix_sort_groups_repeated_windows_in_order(text, depth):
    starts = np.arange(len(text) - depth + 1)
    tied_positions, group_starts = sort_to_depth(
        text.encode(), starts, np.zeros_like(starts), depth
    )
    windows = [text[pos : pos + depth] for pos in starts]
    repeated = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[pos] for pos in tied_positions] == repeated
    assert [windows[pos] for pos in tied_positions[group_starts]] == sorted(
        set(repeated)
    )


def test_matches_reference_on_edge_cases_and_window_boundaries(spark):
    passage = generate_text(1, 200)
    digits = "".join(random.Random(0).choices("0123456789", k=1200))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(10, f"<{digits[:400]}>"), (11, f"[{digits[:400]}]"), (12, digits[:400])],
        *[(13, f"<{digits[400:799]}>"), (14, f"[{digits[400:799]}]")],
        *[(15, digits[800:1000]), (16, digits[1000:]), (17, digits[800:])],
        *[
            (20, f"{generate_text(2, 90)} {passage} {generate_text(3, 90)} {passage}"),
            (21, "x" * 400),
            (22, "y" * 401),
        ],
        *[(30, generate_text(4, 100))] * 2,
        *[
            (31, generate_text(5, 100)),
            (31, generate_text(6, 100)),
            (None, generate_text(7, 100) + passage),
            (None, generate_text(8, 100)),
        ],
        (
            40,
            generate_text(9, 30_000)
            + passage
            + "ab" * 100_000
            + generate_text(10, 100),
        ),
    ]
    actual = run_span_removal(documents(spark, rows), 400)
    assert actual == reference_span_removal(rows, 400)
    assert {doc_id for doc_id, spans, _ in actual if spans} == {
        10,
        11,
        12,
        20,
        22,
        30,
        None,
        40,
    }


@pytest.mark.parametrize("window", [17, 400])
def test_finds_all_matches_in_oversized_buckets(spark, window):
    rng = random.Random(window)
    passage = generate_text(1, window // 7)
    affixes = (
        "".join(rng.choices("ab", k=12)).center(window // 3, "-")
        for _ in itertools.count()
    )
    contexts = [(next(affixes), next(affixes)) for _ in range(40)]
    rows = [
        (doc_id, rng.choice(contexts)[0] + passage + rng.choice(contexts)[1])
        for doc_id in range(60)
    ]
    assert run_span_removal(
        documents(spark, rows, 8), window, cell_runs=8
    ) == reference_span_removal(rows, window)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = documents(spark, [(1, "short")])
    assert_extra_columns_preserved(remove_repeated_spans(docs_df), docs_df)
    assert remove_repeated_spans(documents(spark, [])).isEmpty()
