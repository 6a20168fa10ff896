"""Refit the leaf values of boosted trees on new data, keeping the splits fixed.

A tree's values depend on all earlier trees, so each boosting step needs one aggregation, shared across models. Trees
are traversed only once for these aggregations, a batch of trees per pass, and rows that reach the same leaves are
pre-aggregated. With many trees nearly every row has a unique path, so paths are packed map-side and never shuffled.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from clickmill.models.curves import with_updated_margins
from clickmill.models.scoring import encode, model_inputs
from clickmill.models.trees import Model, Tree, traverse_tree
from clickmill.operators.batches import chunks
from clickmill.schemas import to_ddl
from clickmill.sources.storage import (
    LARGE_ROWS,
    RollingCheckpoint,
    materialize,
    temporary_scratch,
)

# Number of trees per model whose leaf assignments are materialized together in one pass.
STRETCH_LENGTH = 32

# (model name, tree number, node number)
Leaf = tuple[str, int, int]

_PATH_TYPES = {"margin": np.float64, "positives": np.uint32, "negatives": np.uint32}
_LEAF_SUMS = {
    "slot": "int",
    "size": "bigint",
    "residual": "double",
    "curvature": "double",
}


def _tree_at(model: Model, step: int) -> tuple[int | None, Tree]:
    return next(itertools.islice(model.trees.items(), step, None), (None, {}))


def _assign_leaf_slots(models: Sequence[Model], step: int) -> dict[Leaf, int]:
    """Assign slots, starting at 1, to the leaves of every model's tree at ``step``. Slot 0 is for absent nodes."""
    trees = [(model.name, *_tree_at(model, step)) for model in models]
    leaves = [
        (name, tree_no, node_no)
        for name, tree_no, tree in trees
        for node_no, node in tree.items()
        if node.feature is None
    ]
    return {leaf: slot for slot, leaf in enumerate(leaves, 1)}


def _slot_types(slot_maps: Sequence[dict[Leaf, int]]) -> dict[str, np.dtype]:
    """Map each step's slot column name to the smallest dtype that can hold its slots."""
    return {
        f"slot_{step}": np.min_scalar_type(len(slots))
        for step, slots in enumerate(slot_maps)
    }


def _build_path_blocks(
    rows: DataFrame,
    models: Sequence[Model],
    label: str,
    slot_maps: Sequence[dict[Leaf, int]],
) -> DataFrame:
    """Build one block per chunk and model, where each column is a packed array over the chunk's distinct paths.

    Each path has its ``margin`` before this pass, its ``positives`` and ``negatives`` counts, and a ``slot_<step>`` for
    each tree. Slots beyond the model's last tree are null.
    """
    slot_types = _slot_types(slot_maps)
    dtypes = _PATH_TYPES | slot_types
    schema = pa.schema(dict.fromkeys(dtypes, pa.binary()))

    def pack_paths(path_cols: dict, labels: pa.Array) -> pa.RecordBatch:
        groups = pa.table(path_cols | {"label": labels.cast(pa.int8())}).group_by(
            list(path_cols), use_threads=False
        )
        paths = groups.aggregate([("label", "sum"), ("label", "count")])
        arrays = {name: paths[name].to_numpy() for name in path_cols} | {
            "positives": paths["label_sum"].to_numpy()
        }
        arrays["negatives"] = paths["label_count"].to_numpy() - arrays["positives"]
        packed = {
            name: array.astype(dtypes[name], copy=False).tobytes()
            for name, array in arrays.items()
        }
        return pa.RecordBatch.from_pylist([packed], schema)

    def find_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            predictors = encode(chunk, model_inputs(models))
            for index, model in enumerate(models):
                if not model.trees:
                    continue
                path_cols = {"margin": chunk[f"_margin_{index}"]}
                for (tree_no, tree), slots, name in zip(
                    model.trees.items(), slot_maps, slot_types
                ):
                    leaves, leaf_indices = traverse_tree(
                        tree, model.own(predictors), len(chunk)
                    )
                    leaf_slots = np.array(
                        [slots.get((model.name, tree_no, leaf), 0) for leaf in leaves],
                        dtypes[name],
                    )
                    path_cols[name] = leaf_slots.take(leaf_indices)
                yield pack_paths(path_cols, chunk[label])

    return rows.mapInArrow(find_leaves, to_ddl(dict.fromkeys(dtypes, "binary")))


def _leaf_sums(
    blocks: DataFrame,
    slot_maps: Sequence[dict[Leaf, int]],
    values: dict[Leaf, float],
    positive_weight: float,
) -> dict[int, list]:
    """Sum the row count, residual and curvature per slot of the last step, given the earlier steps' leaf ``values``."""
    slot_types = _slot_types(slot_maps)
    slot_count = len(slot_maps[-1]) + 1
    *prior_cols, current_col = slot_types
    dtypes = _PATH_TYPES | slot_types
    outputs = {
        name: np.array([0.0, *(values[leaf] for leaf in slots)])
        for name, slots in zip(prior_cols, slot_maps)
    }

    def sum_block(block: dict[str, np.ndarray]) -> list[np.ndarray]:
        margins = block["margin"].copy()
        positives = block["positives"]
        negatives = block["negatives"]
        for name, output in outputs.items():
            margins += output.take(block[name])
        with np.errstate(over="ignore"):
            scores = 1 / (1 + np.exp(-margins))
        weighted_positives = positives * float(positive_weight)
        slots = block[current_col].astype(np.intp)
        residuals = weighted_positives * (1 - scores) - negatives * scores
        curvatures = (weighted_positives + negatives) * scores * (1 - scores)
        return [
            np.bincount(slots, terms, slot_count)
            for terms in (positives + negatives, residuals, curvatures)
        ]

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, slot_count))
        for batch in batches:
            for row in range(len(batch)):
                sums += sum_block(
                    {
                        name: np.frombuffer(batch[name][row].as_buffer(), dtypes[name])
                        for name in dtypes
                    }
                )
        columns = [
            np.arange(slot_count, dtype=np.int32),
            sums[0].astype(np.int64),
            *sums[1:],
        ]
        yield pa.record_batch(columns, list(_LEAF_SUMS))

    partial_sums = (
        blocks.filter(isnotnull(current_col))
        .select(*dtypes)
        .mapInArrow(sum_partition, to_ddl(_LEAF_SUMS))
    )
    return {
        slot: sums
        for slot, *sums in partial_sums.groupBy("slot")
        .sum("size", "residual", "curvature")
        .collect()
    }


def _with_leaf_values(model: Model, values: dict[Leaf, float]) -> Model:
    def update_tree(tree_no: int, tree: Tree) -> Tree:
        return {
            node_no: node._replace(value=values[model.name, tree_no, node_no])
            for node_no, node in tree.items()
        }

    return replace(
        model,
        trees={
            tree_no: update_tree(tree_no, tree) for tree_no, tree in model.trees.items()
        },
    )


def refit_leaves(
    rows: DataFrame,
    models: Sequence[Model],
    label: str,
    learning_rate: float,
    positive_weight: float,
    trees_per_pass: int = STRETCH_LENGTH,
) -> tuple[list[Model], dict[Leaf, int]]:
    """Refit each model's active trees on rows with a 0/1 label, and return the models and per-leaf row counts.

    Each leaf is set to ``learning_rate`` times the unregularized Newton step of the weighted logistic loss, given the
    refitted earlier trees. Split nodes, and leaves with no rows or zero curvature, keep their values.
    ``rows`` should be materialized, since it is read twice if a model has more than ``trees_per_pass`` trees.
    """
    spark, models = rows.sparkSession, [model.in_use() for model in models]
    rows = rows.filter(col(label).isin(0, 1)).select(label, *model_inputs(models))
    rows = rows.withColumns(
        {f"_margin_{index}": lit(0.0) for index in range(len(models))}
    )
    values = {
        (model.name, tree_no, node_no): node.value
        for model in models
        for tree_no, tree in model.trees.items()
        for node_no, node in tree.items()
    }
    row_counts = {}

    def refit_pass(blocks: DataFrame, slot_maps: Sequence[dict[Leaf, int]]) -> None:
        for step, slots in enumerate(slot_maps):
            sums_by_slot = _leaf_sums(
                blocks, slot_maps[: step + 1], values, positive_weight
            )
            for leaf, slot in slots.items():
                row_counts[leaf], residual, curvature = sums_by_slot.get(
                    slot, (0, 0.0, 0.0)
                )
                if curvature:
                    values[leaf] = learning_rate * residual / curvature

    max_trees = max((len(model.trees) for model in models), default=0)
    with closing(RollingCheckpoint(spark)) as checkpoint:
        for start in range(0, max_trees, trees_per_pass):
            end = min(start + trees_per_pass, max_trees)
            submodels = [
                replace(
                    model, trees=dict(itertools.islice(model.trees.items(), start, end))
                )
                for model in models
            ]
            slot_maps = [
                _assign_leaf_slots(submodels, step) for step in range(end - start)
            ]
            with temporary_scratch(spark):
                refit_pass(
                    materialize(
                        _build_path_blocks(rows, submodels, label, slot_maps),
                        "leaf-paths",
                        LARGE_ROWS,
                    ),
                    slot_maps,
                )
            if end < max_trees:
                rows = checkpoint.advance(
                    with_updated_margins(
                        rows, [_with_leaf_values(model, values) for model in submodels]
                    )
                )
    return [_with_leaf_values(model, values) for model in models], row_counts
