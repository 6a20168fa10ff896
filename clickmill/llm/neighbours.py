"""Approximate nearest neighbour search by cosine similarity, using a k-means tree calibrated to a target recall.

The tree is fitted on a bounded sample, but every row is assigned to a leaf. Each query is routed to the leaves it
probes and scored exactly against their rows. Leaves and their queries are tiled, so neither has to fit in one task.

A row is excluded, both as a candidate and as a query, if its id is null or its vector is null, empty, all zeros or
has a null or non-finite component. Shorter vectors are zero-padded.
"""

import itertools
import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from clickmill.llm.kmeans_tree import KMeansTree
from clickmill.sources.storage import materialize

log = logging.getLogger(__name__)

_MATCH_SCHEMA = "query_id long, id long, score double, leaf int"

# Upper bound on the floating-point difference between a matrix product and sequential summation.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and calibrating an index.

    Attributes:
        branching: Maximum number of children per node.
        leaf_rows: Target number of rows per leaf, as far as the sample size allows.
        sample_rows: Maximum number of rows used to fit the tree. Also bounds the tree, which is sent to every task.
        calibration_queries: Maximum number of queries also answered by brute force to measure recall.
        tile_rows: Number of candidates, and of queries, scored against each other in one tile.
        seed: Random seed for sampling and k-means.
    """

    branching: int = 32
    leaf_rows: int = 256
    sample_rows: int = 65_536
    calibration_queries: int = 512
    tile_rows: int = 1024
    seed: int = 0


class Calibration(NamedTuple):
    """The number of leaves to probe per query and the resulting recall on the calibration queries."""

    leaf_visits: int
    recall: float


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    return df.filter(
        isnotnull("id") & is_finite & exists("vector", lambda component: component != 0)
    )


def _sample(df: DataFrame, row_count: int, max_rows: int, seed: int) -> pa.Table:
    """Collect a deterministic sample of at most ``max_rows`` rows, selected by content hash."""
    row_hash = pmod(xxhash64(lit(seed), "id", "vector"), lit(2**53))
    return (
        df.filter(row_hash < 2**53 * min(1.0, 2 * max_rows / max(row_count, 1)))
        .orderBy(row_hash)
        .limit(max_rows)
        .toArrow()
    )


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch, min_dim: int = 0) -> np.ndarray:
    """Stack the vectors, zero-padded to at least ``min_dim``. Scale each by a power of two so no square overflows."""
    vectors = pa.chunked_array(rows["vector"]).combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def _l2_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(column * column for column in matrix.T))


def _unit_vectors(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    matrix = _to_scaled_matrix(rows, dim)
    return matrix[:, :dim] / _l2_norms(matrix)[:, None]


def _find_nearest_in_tile(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, count: int, dim: int
) -> pa.Table:
    """Return each query's ``count`` nearest candidates within one tile.

    A matrix product selects a shortlist, which is rescored by summing in component order so that equal vectors tie
    exactly, even across tiles.
    """
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    left = _to_scaled_matrix(queries, dim)
    right = _to_scaled_matrix(candidates, dim)
    norm_products = np.outer(_l2_norms(left), _l2_norms(right))
    approx_scores = np.where(
        query_ids[:, None] == candidate_ids,
        -np.inf,
        left[:, :dim] @ right.T / norm_products,
    )
    threshold = (
        np.partition(approx_scores, -count, axis=1)[:, [-count]]
        if len(candidate_ids) > count
        else -np.inf
    )
    query_idx, candidate_idx = np.nonzero(
        approx_scores > threshold - _ROUNDING_TOLERANCE
    )
    scores = (
        sum(left[query_idx, axis] * right[candidate_idx, axis] for axis in range(dim))
        / norm_products[query_idx, candidate_idx]
    )
    order = np.lexsort((candidate_ids[candidate_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < count]
    columns = (
        query_ids[query_idx[top_k]],
        candidate_ids[candidate_idx[top_k]],
        scores[top_k],
        candidates["leaf"].to_numpy()[candidate_idx[top_k]],
    )
    return pa.table(columns, ["query_id", "id", "score", "leaf"])


def _top_k_matches(matches: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= count)


@dataclass(frozen=True)
class NeighbourIndex:
    """A k-means tree and a materialized table of each valid row's ``id``, ``vector`` and ``leaf``."""

    tree: KMeansTree
    rows: DataFrame
    settings: IndexSettings

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        settings: IndexSettings = IndexSettings(),
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> "NeighbourIndex":
        """Fit the tree and assign every row to a leaf, without a shuffle."""
        valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
        ((row_count, dim),) = valid_df.agg(
            F.count("*"), coalesce(F.max(size("vector")), lit(1))
        ).collect()
        points = _unit_vectors(
            _sample(valid_df, row_count, settings.sample_rows, settings.seed), dim
        )
        n_leaves = max(
            1, min(math.ceil(row_count / settings.leaf_rows), len(points) // 4)
        )
        tree = KMeansTree.fit(points, n_leaves, settings.branching, settings.seed)

        def assign_leaves(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "leaf", pa.array(tree.leaves_of(_unit_vectors(batch, dim)))
                )

        schema = valid_df.withColumn("leaf", lit(None).cast("int")).schema
        return cls(
            tree,
            materialize(valid_df.mapInArrow(assign_leaves, schema), "vector-index"),
            settings,
        )

    def calibrate(self, queries: DataFrame, count: int, recall: float) -> Calibration:
        """Probe one more leaf at a time until mean recall on a query sample, minus two standard errors, meets ``recall``.

        Computing the ground truth takes one scan of the index. ``queries`` must have a valid ``id`` and ``vector``.
        """
        settings, dim = self.settings, self.tree.width
        sample = _sample(
            queries, queries.count(), settings.calibration_queries, settings.seed + 1
        )

        def search_brute_force(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset in range(0, len(batch), settings.tile_rows):
                    yield from _find_nearest_in_tile(
                        sample, batch.slice(offset, settings.tile_rows), count, dim
                    ).to_batches()

        ground_truth = _top_k_matches(
            self.rows.mapInArrow(search_brute_force, _MATCH_SCHEMA), count
        )
        true_leaves = dict(
            ground_truth.groupBy("query_id").agg(collect_list("leaf")).collect()
        )
        searches = [
            (self.tree.best_bins(point), true_leaves[query_id])
            for query_id, point in zip(
                sample["id"].to_pylist(), _unit_vectors(sample, dim)
            )
            if query_id in true_leaves
        ]
        n_probes = 0
        recalls = np.zeros(len(searches)) if searches else np.ones(1)
        while (
            recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
            < recall - _ROUNDING_TOLERANCE
        ):
            recalls += [
                expected_leaves.count(next(leaves)) / len(expected_leaves)
                for leaves, expected_leaves in searches
            ]
            n_probes += 1
        return Calibration(n_probes, float(recalls.mean()))

    def _visits(self, queries: DataFrame, n_probes: int, count: int) -> DataFrame:
        """Return one row per query and probed ``leaf``. Extra leaves are probed until there are enough distinct ids."""
        tree = self.tree
        leaf_sizes = dict(self.rows.groupBy("leaf").agg(count_distinct("id")).collect())

        def select_leaves(point: np.ndarray) -> Iterator[int]:
            n_candidates = 0
            for n_selected, leaf in enumerate(tree.best_bins(point), 1):
                yield leaf
                n_candidates += leaf_sizes.get(leaf, 0)
                if n_selected >= n_probes and n_candidates > count:
                    return

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in itertools.chain.from_iterable(
                pa.table(batch).to_batches(256) for batch in batches
            ):
                leaves = [
                    np.fromiter(select_leaves(point), np.int32)
                    for point in _unit_vectors(batch, tree.width)
                ]
                yield batch.append_column(
                    "leaves", pa.array(leaves, pa.list_(pa.int32()))
                )

        schema = queries.withColumn("leaves", lit(None).cast("array<int>")).schema
        routed = materialize(queries.mapInArrow(route_queries, schema), "leaf-visits")
        return routed.select("id", "vector", explode("leaves").alias("leaf"))

    def _score_tiles(self, probes: DataFrame, count: int) -> DataFrame:
        """Score each leaf's query blocks against its row blocks. The tree size bounds the broadcast block counts."""
        dim = self.tree.width
        sides = {"query_part": probes, "row_part": self.rows}
        query_block_counts, row_block_counts = (
            side.groupBy("leaf").agg(
                ceil(F.count("*") / self.settings.tile_rows).alias(f"{name}s")
            )
            for name, side in sides.items()
        )
        block_counts = broadcast(
            materialize(query_block_counts.join(row_block_counts, "leaf"), "tiles")
        )

        def group_by_tile(block_col: str, other_block_col: str) -> GroupedData:
            block_id = pmod(xxhash64("id"), col(f"{block_col}s")).alias(block_col)
            other_block_ids = explode(
                sequence(lit(0), col(f"{other_block_col}s") - 1)
            ).alias(other_block_col)
            side = (
                sides[block_col]
                .join(block_counts, "leaf")
                .select("id", "vector", "leaf", block_id, other_block_ids)
            )
            return side.groupBy("leaf", *sides)

        tiles = group_by_tile("query_part", "row_part").cogroup(
            group_by_tile("row_part", "query_part")
        )
        return tiles.applyInArrow(
            lambda queries, rows: _find_nearest_in_tile(queries, rows, count, dim),
            _MATCH_SCHEMA,
        )

    def search(
        self,
        queries: DataFrame,
        count: int = 5,
        recall: float = 0.95,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return ``rank``, id and ``score`` of the ``count`` nearest rows found per ``query_id``, or of all if fewer.

        The score is the double-precision cosine similarity, with ties broken by the smaller id. Rows with the query's
        own id are excluded. Duplicate candidates can be returned more than once. Queries are deduplicated by id,
        keeping the lexicographically smallest vector.
        """
        if count < 1 or not 0 < recall <= 1:
            raise ValueError(
                "count must be at least 1, and recall above 0 and at most 1."
            )
        queries = (
            _filter_valid_vectors(queries, id_col, vector_col)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        queries = materialize(queries, "queries")
        calibration = self.calibrate(queries, count, recall)
        log.info("Visiting %d leaves per query gave a recall of %.3f", *calibration)
        nearest = _top_k_matches(
            self._score_tiles(
                self._visits(queries, calibration.leaf_visits, count), count
            ),
            count,
        )
        return nearest.select("query_id", "rank", col("id").alias(id_col), "score")
