"""Model scoring for batch and streaming DataFrames.

Trees are traversed with NumPy on Arrow chunks. A SQL ``CASE`` expression runs at half that speed with even a few
dozen trees, and its query plan grows with every node.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit
from pyspark.sql.types import StructType

from clickmill.functions.statistics import logistic
from clickmill.models.trees import ABSENT_NODE, Coded, Model, traverse_tree
from clickmill.operators.batches import as_floats, chunks


def model_inputs(models: Iterable[Model]) -> list[str]:
    """Return the columns that any of the models splits on, so Spark can prune the rest."""
    return sorted({name for model in models for name in model.inputs()})


def encode(chunk: pa.RecordBatch, columns: Iterable[str]) -> dict[str, Coded]:
    """Encode the given columns of a chunk for tree traversal."""
    return {name: Coded.from_arrow(chunk[name]) for name in columns}


def _output_schema(
    df: DataFrame, keep_cols: Sequence[str], extra_ddl: str
) -> StructType:
    return StructType([*df.select(*keep_cols).schema, *StructType.fromDDL(extra_ddl)])


def score(
    df: DataFrame, models: Sequence[Model], keep_cols: Sequence[str]
) -> DataFrame:
    """Score each row with each model, returning ``keep_cols``, ``model_name``, ``margin`` and ``score``."""
    models = [model.in_use() for model in models]
    input_cols = model_inputs(models)
    schema = _output_schema(df, keep_cols, "model_name string, margin double")

    def add_margins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            predictors = encode(chunk, input_cols)
            passthrough = [chunk[name] for name in keep_cols]
            for model in models:
                margins = model.margins(predictors, len(chunk))
                yield pa.record_batch(
                    [*passthrough, pa.repeat(model.name, len(chunk)), margins],
                    schema.names,
                )

    margins_df = df.select(*dict.fromkeys([*keep_cols, *input_cols])).mapInArrow(
        add_margins, schema
    )
    return margins_df.withColumn("score", logistic(col("margin")))


def margin_tallies(
    df: DataFrame, models: Sequence[Model], group_cols: Sequence[str], label: str
) -> DataFrame:
    """Count ``positives`` and ``negatives`` within each chunk, by ``group_cols``, ``model_name`` and ``margin``."""
    models = [model.in_use() for model in models]
    input_cols = model_inputs(models)
    schema = _output_schema(
        df,
        group_cols,
        "margin double, positives bigint, negatives bigint, model_name string",
    )

    def count_labels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            predictors = encode(chunk, input_cols)
            labels = as_floats(chunk[label])
            columns = {name: chunk[name] for name in group_cols}
            columns |= {
                "positives": (labels == 1).view(np.int8),
                "negatives": (labels == 0).view(np.int8),
            }
            for model in models:
                scored = pa.table(
                    columns | {"margin": model.margins(predictors, len(chunk))}
                )
                groups = scored.group_by([*group_cols, "margin"], use_threads=False)
                sums = groups.aggregate([("positives", "sum"), ("negatives", "sum")])
                arrays = sums.select(
                    [*group_cols, "margin", "positives_sum", "negatives_sum"]
                ).columns
                yield from pa.table(
                    [*arrays, pa.repeat(model.name, len(sums))], schema.names
                ).to_batches()

    return df.select(*dict.fromkeys([*group_cols, label, *input_cols])).mapInArrow(
        count_labels, schema
    )


def _group_row_indices(
    chunk: pa.RecordBatch, columns: Sequence[str]
) -> list[np.ndarray]:
    """Group rows by ``columns``, treating nulls as equal, and return each group's row indices."""
    if not columns:
        return [np.arange(len(chunk))]
    indexed = pa.table(chunk.select(columns)).append_column(
        "_row", pa.array(np.arange(len(chunk)))
    )
    groups = indexed.group_by(list(columns), use_threads=False).aggregate(
        [("_row", "list")]
    )
    return [row_indices.values.to_numpy() for row_indices in groups["_row_list"]]


def staged_scores(
    df: DataFrame,
    models: Sequence[Model],
    keep_cols: Sequence[str],
    first_iteration: float = -math.inf,
) -> DataFrame:
    """Like ``score``, but return a row for each stored ``iteration`` from ``first_iteration`` onward.

    Aggregate the result before any shuffle. Margins are sent to the JVM as one array per iteration and distinct
    value of ``keep_cols``, so those columns should have low cardinality.
    """
    input_cols = model_inputs(models)
    schema = _output_schema(
        df, keep_cols, "model_name string, iteration int, margin array<double>"
    )

    def add_margins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            groups = _group_row_indices(chunk, keep_cols)
            chunk, offsets = chunk.take(np.concatenate(groups)), np.cumsum(
                [0, *map(len, groups)], dtype=np.int32
            )
            predictors = encode(chunk, input_cols)
            group_keys = [chunk[name].take(offsets[:-1]) for name in keep_cols]
            for model in models:
                model_names = pa.repeat(model.name, len(groups))
                for iteration, margins in model.staged_margins(
                    predictors, len(chunk), first_iteration
                ):
                    iterations = np.full(len(groups), iteration, np.int32)
                    packed = pa.ListArray.from_arrays(offsets, margins)
                    yield pa.record_batch(
                        [*group_keys, model_names, iterations, packed], schema.names
                    )

    margins_df = df.select(*dict.fromkeys([*keep_cols, *input_cols])).mapInArrow(
        add_margins, schema
    )
    return margins_df.withColumn("margin", explode("margin")).withColumn(
        "score", logistic(col("margin"))
    )


def _contributions(
    model: Model, predictors: dict[str, Coded], row_count: int
) -> Iterator[tuple]:
    """Yield each feature on a decision path with its row count and its signed and absolute contribution sums."""
    row_contribs = defaultdict(lambda: np.zeros(row_count))
    visited = defaultdict(lambda: np.zeros(row_count, bool))
    for tree in model.trees.values():
        leaves, leaf_indices = traverse_tree(tree, model.own(predictors), row_count)
        path_contribs = defaultdict(lambda: np.zeros(len(leaves)))
        on_path = defaultdict(lambda: np.zeros(len(leaves), bool))
        for index, node_no in enumerate(leaves):
            while node_no > 1:
                parent = tree[node_no // 2]
                path_contribs[parent.feature][index] += (
                    tree.get(node_no, ABSENT_NODE).value - parent.value
                )
                on_path[parent.feature][index] = True
                node_no //= 2
        for feature in on_path:
            row_contribs[feature] += path_contribs[feature].take(leaf_indices)
            visited[feature] |= on_path[feature].take(leaf_indices)
    for feature in visited:
        if visited[feature].any():
            yield feature, visited[feature].sum(), row_contribs[feature].sum(), np.abs(
                row_contribs[feature]
            ).sum()


def mean_contributions(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute each feature's mean and mean absolute contribution to the margin.

    The change in value from a node to its child is attributed to the node's split feature. Means are taken
    over all rows, so a model's mean contributions and root values sum to its mean margin.
    """
    models = [model.in_use() for model in models]
    input_cols = model_inputs(models)
    schema = StructType.fromDDL(
        "model_name string, feature string, reached bigint, total double, size double"
    )

    def sum_contributions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            predictors = encode(chunk, input_cols)
            for model in models:
                row_count_record = (None, len(chunk), 0.0, 0.0)
                features, *sums = zip(
                    row_count_record, *_contributions(model, predictors, len(chunk))
                )
                key_columns = [
                    pa.repeat(model.name, len(features)),
                    pa.array(features, pa.string()),
                ]
                yield pa.record_batch(
                    [*key_columns, *map(pa.array, sums)], schema.names
                )

    sums = (
        df.select(lit(True).alias("_row"), *input_cols)
        .mapInArrow(sum_contributions, schema)
        .groupBy("model_name", "feature")
    )
    sums = sums.agg(*[F.sum(name).alias(name) for name in ("reached", "total", "size")])
    row_count = F.max("reached").over(Window.partitionBy("model_name"))
    means = sums.select(
        "model_name",
        "feature",
        col("reached").alias("clicks_reached"),
        (col("total") / row_count).alias("mean_contribution"),
        (col("size") / row_count).alias("mean_abs_contribution"),
    )
    return means.filter(isnotnull("feature"))
