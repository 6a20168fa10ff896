"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment differs by at most one
bit. Fingerprints are therefore grouped by segment value, and each value is joined with its single-wildcard variants.
A wildcard is encoded as 0, so the variants are the value itself and the value with one set bit cleared. Candidate
groups are verified by exact Hamming distance, and emit only the edges needed to preserve connectivity.

Groups too large for pairwise comparison are searched recursively, using the bits outside their segment.
"""

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    isnull,
    lit,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from clickmill.llm.components import connected_components
from clickmill.llm.rows import (
    document_key,
    nulls_last,
    salted_join,
    replicate_rows_by_key,
    with_group_minimum,
)
from clickmill.llm.text import utf8
from clickmill.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# Maximum number of fingerprints sharing a segment value that are compared pairwise.
GROUP_LIMIT = 1024

_SHINGLE_BATCH_SIZE = 65_536


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned SimHash of UTF-8 text: a bit is set if over half of the shingles' XXH64 hashes set it.

    ASCII letters are lowercased first. Text with too few words is a single shingle, and text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.uint64).item()


def _fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = np.fromiter(
                (simhash(text.as_py(), shingle_words) for text in batch["text"]),
                np.uint64,
            )
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": fingerprints.view(np.int64)}
            )

    texts = docs.select(
        document_key(id_col, text_col).alias("key"), utf8(col(text_col)).alias("text")
    )
    return texts.mapInArrow(
        compute_fingerprints, texts.select("key").schema.add("fingerprint", "long")
    )


def _explode_segments(entries: DataFrame, num_segments: int, width: int) -> DataFrame:
    """Explode the unmatched ``bits`` into one row per segment, with its ``group`` key and the remaining bits."""

    def extract_bits(index: int) -> Column:
        mask = shiftrightunsigned(lit(-1).cast("long"), 64 - width)
        return shiftrightunsigned("bits", index * width).bitwiseAND(mask)

    def build_segment(index: int) -> Column:
        other_segments = (
            extract_bits(other_index)
            for other_index in range(num_segments)
            if other_index != index
        )
        shifted_segments = (
            shiftleft(bits, width * position)
            for position, bits in enumerate(other_segments)
        )
        group = struct(
            xxhash64("scope", lit(index)).alias("segment"),
            extract_bits(index).alias("value"),
        )
        return struct(
            group.alias("group"),
            sum(shifted_segments, lit(0).cast("long")).alias("bits"),
        )

    return entries.select(
        "fingerprint", inline(array(*map(build_segment, range(num_segments))))
    )


def _matching_groups(segments: DataFrame, width: int, limit: float) -> DataFrame:
    """Join each ``group`` to every ``partner`` group that equals one of its variants.

    Groups larger than ``limit`` get an empty member list.
    """
    oversized = segments.groupBy("group").count().filter(col("count") > limit)
    members = collect_list(when(isnull("count"), col("fingerprint")))
    groups = (
        salted_join(segments, oversized, "group", ["fingerprint"])
        .groupBy("group")
        .agg(members.alias("members"))
    )
    groups = materialize(groups, "segment-groups")

    value = col("group.value")
    wildcards = array(
        lit(0).cast("long"),
        *[shiftleft(lit(1).cast("long"), bit) for bit in range(width)],
    )
    variants = groups.withColumn("wildcard", explode(wildcards))
    variants = variants.filter(
        when(col("wildcard") == 0, size("members") != 1).otherwise(
            value.bitwiseAND(col("wildcard")) != 0
        )
    )
    partners = groups.toDF("partner", "partner_members").hint("shuffle_hash")
    join_on = [
        col("group.segment") == col("partner.segment"),
        value - col("wildcard") == col("partner.value"),
    ]
    return variants.join(partners, join_on).drop("wildcard")


def _spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x N edge array with the same connected components as all pairs within ``max_distance``.

    At most one edge is emitted per input fingerprint.
    """
    is_match = np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
    no_label = len(left)
    labels = np.arange(no_label, dtype=np.int32)
    while True:
        right_labels = np.where(is_match, labels[:, None], no_label).min(axis=0)
        new_labels = np.minimum(
            labels, np.where(is_match, right_labels, no_label).min(axis=1)
        )
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels[new_labels]
    nodes = np.append(left, right)
    labels = np.append(labels, right_labels)
    edges = np.stack([nodes[labels != no_label], left[labels[labels != no_label]]])
    return edges[:, edges[0] != edges[1]]


def _verify_candidate_edges(candidates: DataFrame, max_distance: int) -> DataFrame:
    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = (
                [members.values.to_numpy() for members in pair]
                for pair in zip(*batch.columns)
            )
            edges = np.unique(
                np.hstack([_spanning_edges(*pair, max_distance) for pair in pairs]),
                axis=1,
            )
            yield pa.record_batch({"one": edges[0], "other": edges[1]})

    return candidates.select("members", "partner_members").mapInArrow(
        verify, "one long, other long"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Return ``fingerprint`` edges with the same connected components as all pairs within ``max_distance``.

    ``group_limit`` caps the cost of each pairwise group comparison and does not affect connectivity.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(
            "max_distance must lie between 0 and 7; beyond that, segments are too short to tell apart."
        )
    num_segments = max_distance // 2 + 1
    unmatched_bits = 64
    edges = None
    entries = fingerprints.select(
        "fingerprint", col("fingerprint").alias("bits"), lit(0).alias("scope")
    ).distinct()
    while True:
        width = math.ceil(unmatched_bits / num_segments)
        remaining_bits = (num_segments - 1) * width
        # Drop the limit once another pass would barely reduce the bit count: so few bits already bound the group size.
        limit = group_limit if remaining_bits < unmatched_bits - 1 else math.inf
        segments = materialize(
            _explode_segments(entries, num_segments, width), "segments"
        )
        candidates = materialize(
            _matching_groups(segments, width, limit), "matching-groups"
        )
        within_limit = (size("members") > 0) & (size("partner_members") > 0)
        verified = _verify_candidate_edges(
            candidates.filter(within_limit), max_distance
        )
        edges = verified if edges is None else edges.union(verified)
        if candidates.filter(~within_limit).isEmpty():
            return edges
        both_groups = explode(array_distinct(array("group", "partner"))).alias("group")
        scopes = candidates.filter(~within_limit).select(
            xxhash64("group", "partner").alias("scope"), both_groups
        )
        scopes = scopes.groupBy("group").agg(collect_list("scope").alias("scopes"))
        entries = salted_join(segments, scopes, "group", ["fingerprint"]).withColumn(
            "scope", explode("scopes")
        )
        unmatched_bits = remaining_bits


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, plus the key of its group's canonical document (``leader``)."""
    hashed = materialize(
        _fingerprints(docs, shingle_words, id_col, text_col), "fingerprints"
    )
    roots = connected_components(
        find_near_duplicate_edges(hashed, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labeled = salted_join(hashed, roots, "fingerprint", ["key"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )
    sort_key = struct(nulls_last(col("key.id")), "key")
    with_leader = with_group_minimum(
        materialize(labeled, "rooted"), "root", sort_key, "leader", ["key"]
    )
    return with_leader.select("key", "fingerprint", col("leader.key").alias("leader"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` (as a signed long) and ``component_id`` of every row.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits, and each component is identified
    by its smallest id. Null, empty and blank texts have fingerprint 0 and are matched like any other. Rows that share
    an id are still separate documents, and duplicate rows are preserved.
    """
    groups = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return groups.select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``near_duplicate_groups``. On ties, only one is kept."""
    groups = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    canonical_keys = groups.filter(col("key") == col("leader")).select("key").distinct()
    return replicate_rows_by_key(
        docs,
        document_key(id_col, text_col),
        canonical_keys.withColumn("copies", lit(1)),
    )
