"""Tests that tree-based nearest-neighbour search meets its recall target against brute force, with exact scores and tie-breaking."""

import math

import numpy as np
import pytest

from clickmill.llm.neighbours import IndexSettings, NeighbourIndex
from clickmill.sources.tables import create_local_df
from tests.llm.corpora import with_conflicting_columns


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, {"vec_id": "bigint", "embedding": "array<double>"})
    )


def compute_recall(results, vectors: np.ndarray, query_stride: int) -> float:
    """Return recall@5, asserting that each query has five ranked neighbours with the correct cosine similarities."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids, results = range(0, len(vectors), query_stride), sorted(results)
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert results == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert [row.score for row in results] == pytest.approx(
        [unit_vectors[row[0]] @ unit_vectors[row[2]] for row in results], abs=1e-14
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


@pytest.mark.parametrize(("noise", "most_visited"), [(0.3, 0.2), (100, 0.9)])
def test_search_width_adapts_to_meet_recall_target(spark, noise, most_visited):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 16))[
        rng.integers(30, size=4000)
    ] + noise * rng.normal(size=(4000, 16))
    embeddings_df = create_embeddings_df(spark, list(enumerate(vectors.tolist())))
    settings = IndexSettings(
        branching=6,
        leaf_rows=60,
        sample_rows=2000,
        calibration_queries=100,
        tile_rows=128,
    )
    index = NeighbourIndex.build(embeddings_df, settings)
    assert index.rows.count() == 4000
    assert (
        compute_recall(
            index.search(embeddings_df.filter("vec_id % 20 = 0")).collect(), vectors, 20
        )
        >= 0.9
    )
    calibration = index.calibrate(index.rows.filter("id % 20 = 0"), 5, 0.95)
    assert calibration.recall >= 0.95
    assert (
        calibration.leaf_visits
        < most_visited * index.rows.select("leaf").distinct().count()
    )


def test_ties_are_broken_by_id_across_tiles(spark):
    embeddings_df = create_embeddings_df(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(200)]
    )
    result_df = NeighbourIndex.build(embeddings_df, IndexSettings(tile_rows=32)).search(
        embeddings_df.filter("vec_id < 40"), count=3
    )
    expected = [
        (query_id, vec_id)
        for query_id in range(40)
        for vec_id in [n for n in range(4) if n != query_id][:3]
    ]
    assert [
        (row.query_id, row.vec_id) for row in sorted(result_df.collect())
    ] == expected


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [1e-300]),
        *[(3, [0.0, -2.0])] * 2,
    ]
    embeddings_df = create_embeddings_df(spark, rows)
    actual = [
        (*row[:3], round(row.score, 4))
        for row in sorted(
            NeighbourIndex.build(embeddings_df).search(embeddings_df).collect()
        )
    ]
    assert actual == [
        *[(1, 1, 2, 0.7071), (1, 2, 3, -0.7071), (1, 3, 3, -0.7071)],
        *[(2, 1, 1, 0.7071), (2, 2, 3, 0.0), (2, 3, 3, 0.0)],
        *[(3, 1, 2, 0.0), (3, 2, 1, -0.7071)],
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_no_candidates(spark, rows):
    embeddings_df = create_embeddings_df(spark, rows)
    assert NeighbourIndex.build(embeddings_df).search(embeddings_df).isEmpty()
