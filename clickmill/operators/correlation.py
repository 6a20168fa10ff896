"""Single-pass Pearson correlations across many columns, using pairwise-complete observations."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, try_divide, when, zeroifnull

from clickmill.operators.batches import as_floats, chunks
from clickmill.sources.tables import create_local_df

_SIDE_MOMENTS = ("mean", "squares", "min", "max")
_MOMENTS = (
    "products",
    *(f"{moment}_{side}" for side in "ab" for moment in _SIDE_MOMENTS),
)
_PAIR_COLUMNS = ("feature_a", "feature_b")


class _Moments(NamedTuple):
    """Moments of a set of columns over rows with no missing values. ``products`` sums mean-centered cross products."""

    rows: int
    means: np.ndarray
    products: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def of(cls, columns: np.ndarray) -> "_Moments":
        means = columns.mean(axis=1)
        centered = columns - means[:, None]
        return cls(
            columns.shape[1],
            means,
            centered @ centered.T,
            columns.min(axis=1),
            columns.max(axis=1),
        )

    def merge(self, other: "_Moments") -> "_Moments":
        count = self.rows + other.rows
        delta = other.means - self.means
        products = (
            self.products
            + other.products
            + np.outer(delta, delta) * (self.rows * other.rows / count)
        )
        extrema = np.minimum(self.least, other.least), np.maximum(
            self.greatest, other.greatest
        )
        return _Moments(
            count, self.means + delta * (other.rows / count), products, *extrema
        )


def _group_by_null_pattern(
    chunk: pa.RecordBatch,
) -> Iterator[tuple[tuple[str, ...], np.ndarray]]:
    """Group the chunk's rows by null pattern and yield the names and values of each group's non-null columns."""
    values = np.stack([as_floats(column) for column in chunk.columns])
    not_null = ~np.isnan(values)
    packed = np.ascontiguousarray(np.packbits(not_null, axis=0).T)
    _, first_rows, pattern_ids = np.unique(
        packed.view(f"S{packed.shape[1]}"), return_index=True, return_inverse=True
    )
    for pattern_id, first_row in enumerate(first_rows):
        col_mask = not_null[:, first_row]
        yield tuple(compress(chunk.schema.names, col_mask)), values[
            np.ix_(col_mask, pattern_ids.ravel() == pattern_id)
        ]


def _pair_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's moments for each column pair, one batch per null pattern."""
    totals = {}
    for chunk in chunks(batches):
        for names, columns in _group_by_null_pattern(chunk):
            moments = _Moments.of(columns)
            totals[names] = totals[names].merge(moments) if names in totals else moments
    for names, (count, means, products, mins, maxes) in totals.items():
        a, b = np.triu_indices(len(names), 1)
        pair = [pa.array(names, pa.string()).take(side) for side in (a, b)]
        stats = [
            moment[side]
            for side in (a, b)
            for moment in (means, products.diagonal(), mins, maxes)
        ]
        yield pa.record_batch(
            [*pair, np.full(len(a), count), products[a, b], *stats],
            [*_PAIR_COLUMNS, "rows", *_MOMENTS],
        )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``pair_rows`` and ``correlation`` for every column pair, with ``feature_a`` sorting before ``feature_b``.

    The correlation is null if either column is constant over the pair's rows. Tasks compute partial moments
    with a matrix product, which is far cheaper than one aggregate per pair. Spark then merges the moments.
    """
    columns = sorted(columns)
    schema = ", ".join(
        [
            "feature_a string, feature_b string, rows bigint",
            *(f"{name} double" for name in _MOMENTS),
        ]
    )
    moments = df.select(*columns).mapInArrow(_pair_moments, schema)
    window = Window.partitionBy(*_PAIR_COLUMNS)
    weight = col("rows")
    for mean in ("mean_a", "mean_b"):
        moments = moments.withColumn(
            mean,
            col(mean)
            - F.sum(weight * col(mean)).over(window) / F.sum(weight).over(window),
        )

    def pool_products(product_col: str, left_mean_col: str, right_mean_col: str):
        return F.sum(
            col(product_col) + weight * col(left_mean_col) * col(right_mean_col)
        )

    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    denominator = sqrt(
        pool_products("squares_a", "mean_a", "mean_a")
        * pool_products("squares_b", "mean_b", "mean_b")
    )
    correlation = try_divide(pool_products("products", "mean_a", "mean_b"), denominator)
    all_pairs = create_local_df(
        df.sparkSession,
        list(combinations(columns, 2)),
        dict.fromkeys(_PAIR_COLUMNS, "string"),
    )
    return (
        moments.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            zeroifnull(F.sum(weight)).alias("pair_rows"),
            when(
                both_vary, F.greatest(lit(-1.0), F.least(lit(1.0), correlation))
            ).alias("correlation"),
        )
    )
