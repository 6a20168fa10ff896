"""SimHash fingerprints match a reference implementation, and groups match an all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from clickmill.llm.components import connected_components
from clickmill.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from clickmill.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    lower,
    generate_text,
    collect_row_counts,
    words,
)


def fingerprint(text: str | None) -> int:
    tokens = words(lower(text or ""))
    shingles = (
        [" ".join(tokens[pos : pos + 3]) for pos in range(max(1, len(tokens) - 2))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def expected_component_ids(
    fingerprints: list[int], labels: list[int], max_distance: int = 3
) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    labels = np.array(labels)
    is_adjacent = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while not np.array_equal(
        labels, min_labels := np.where(is_adjacent, labels, labels.max()).min(axis=1)
    ):
        labels = min_labels
    return labels.tolist()


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS,
        "A tie of 2",
        "a b c " * 3,
        pytest.param(generate_text(1, 70_000), id="long"),
    ],
)
def test_simhash_matches_reference(text):
    assert simhash((text or "").encode()) == fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "group_limit"), [(3, 1024), (3, 6), (1, 1024), (4, 1024)]
)
def test_components_match_all_pairs_comparison(spark, distance, group_limit):
    rng = random.Random(distance)

    def flip_random_bits(centre: int, bits: range) -> int:
        return centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    bit_ranges = range(64), range(32), range(40, 64), range(24, 40)
    fingerprints = sorted(
        {
            flip_random_bits(centre, bits)
            for centre in centres
            for bits in bit_ranges
            for _ in range(60)
        }
    )
    fingerprints_df = create_local_df(
        spark, [(signed(value),) for value in fingerprints], {"fingerprint": "bigint"}
    )
    roots = dict(
        connected_components(
            find_near_duplicate_edges(fingerprints_df, distance, group_limit)
        ).collect()
    )
    nodes = [signed(value) for value in fingerprints]
    assert [roots.get(node, node) for node in nodes] == expected_component_ids(
        fingerprints, nodes, distance
    )


def test_connected_components_of_long_chain_and_large_star(spark):
    edges = (
        [(node, node + 1) for node in range(40)]
        + [(999, node) for node in range(100, 400)]
        + [(7, 7), (500, 500)]
    )
    roots_df = connected_components(
        create_local_df(spark, edges, {"a": "bigint", "b": "bigint"})
    )
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 41), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_deduplication_keeps_one_row_per_group_on_edge_cases(spark):
    text = generate_text(1, 3000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (12, text),
        (11, text.replace("a", "A")),
        (13, f"{text} more"),
        (None, text),
    ]
    rows += [
        (20, generate_text(2, 50), "en"),
        (20, generate_text(2, 50), "de"),
        (20, generate_text(3, 50)),
        *[(None, generate_text(4, 50))] * 2,
    ]
    docs_df = documents(spark, rows)
    fingerprints = [fingerprint(row[1]) for row in rows]
    group_ids = expected_component_ids(
        fingerprints, [99 if row[0] is None else row[0] for row in rows]
    )
    expected = zip(
        (row[0] for row in rows),
        map(signed, fingerprints),
        (None if group_id == 99 else group_id for group_id in group_ids),
    )
    assert collect_row_counts(near_duplicate_groups(docs_df), "*") == Counter(expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (0, 3, 4, 5, 7, 11, 20, 20, None)
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_extra_columns_preserved(deduplicated_df, docs_df)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
