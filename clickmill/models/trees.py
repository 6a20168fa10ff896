"""Boosted-tree models and vectorized tree traversal."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickmill.operators.batches import as_floats


class Coded(NamedTuple):
    """A dictionary-encoded predictor, with NaN for missing values. A split tests each distinct value only once."""

    codes: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array) -> "Coded":
        """Dictionary-encode a numeric column."""
        encoded = column.dictionary_encode(null_encoding="encode")
        return cls(
            encoded.indices.to_numpy().astype(np.intp), as_floats(encoded.dictionary)
        )


class Node(NamedTuple):
    """A split node if ``feature`` is set, otherwise a leaf. ``value`` is the log-odds output if traversal ends here."""

    value: float
    feature: str | None = None
    threshold: float = 0.0
    categories: tuple[int, ...] | None = None
    missing_left: bool = False
    gain: float = 0.0

    def goes_left(self, values: np.ndarray) -> np.ndarray:
        """Return the left-branch mask: values in ``categories`` if set, otherwise values at or below ``threshold``."""
        is_left = (
            values <= self.threshold
            if self.categories is None
            else np.isin(values, self.categories)
        )
        return np.where(np.isnan(values), self.missing_left, is_left)


# Node 1 is the root, and node k has the children 2k and 2k + 1.
Tree = Mapping[int, Node]

ABSENT_NODE = Node(0.0)

# Comparing this many bytes per row takes about as long as one lookup per row.
_BYTES_PER_LOOKUP = 12


def lookup_code_mask(mask: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return ``mask[codes]``, using comparisons instead of a lookup if the mask has few runs (e.g. a threshold split)."""
    run_ends = np.flatnonzero(mask[1:] != mask[:-1])
    if len(run_ends) * codes.itemsize > _BYTES_PER_LOOKUP:
        return mask.take(codes)
    result = np.full(len(codes), mask[:1].any())
    for end in run_ends.tolist():
        result ^= codes > end
    return result


def traverse_tree(
    tree: Tree, predictors: Mapping[str, Coded], num_rows: int
) -> tuple[list[int], np.ndarray]:
    """Return the terminal node IDs and each row's index into that list.

    Traversal stops at a leaf or an absent node. A feature not in ``predictors`` is treated as missing for every row.
    """
    leaf_ids = []
    index_type = np.min_scalar_type(2 * len(tree) + 1).type

    def visit(node_id: int):
        node = tree.get(node_id, ABSENT_NODE)
        if node.feature is None:
            leaf_ids.append(node_id)
            return index_type(len(leaf_ids) - 1)
        if node.feature not in predictors:
            return visit(2 * node_id + (not node.missing_left))
        codes, values = predictors[node.feature]
        left = visit(2 * node_id)
        right = visit(2 * node_id + 1)
        return right - lookup_code_mask(node.goes_left(values), codes) * (right - left)

    return leaf_ids, np.broadcast_to(visit(1), num_rows)


def tree_output(
    tree: Tree, predictors: Mapping[str, Coded], num_rows: int
) -> np.ndarray:
    """Return a single tree's output for each row."""
    leaf_ids, leaf_indices = traverse_tree(tree, predictors, num_rows)
    return np.array(
        [tree.get(node_id, ABSENT_NODE).value for node_id in leaf_ids]
    ).take(leaf_indices)


@dataclass(frozen=True)
class Model:
    """A tree ensemble in iteration order. Scoring uses trees up to ``use_rounds``; later ones may be kept for analysis.

    ``recipe`` names the feature set that the model needs, and ``predictors`` lists its columns.
    """

    name: str
    recipe: str
    predictors: tuple[str, ...]
    trees: Mapping[int, Tree]
    use_rounds: int

    def in_use(self) -> "Model":
        """Return a copy with only the trees used for scoring."""
        return self.stretch(-math.inf, self.use_rounds)

    def stretch(self, start: float, end: float) -> "Model":
        """Return a copy with only the trees from iteration ``start`` (exclusive) to ``end`` (inclusive)."""
        return replace(
            self,
            trees={
                tree_no: tree
                for tree_no, tree in self.trees.items()
                if start < tree_no <= end
            },
        )

    def inputs(self) -> list[str]:
        """Return the predictors used by at least one split."""
        split_features = {
            node.feature for tree in self.trees.values() for node in tree.values()
        }
        return [name for name in self.predictors if name in split_features]

    def own(self, predictors: Mapping[str, Coded]) -> dict[str, Coded]:
        """Filter ``predictors`` to this model's recipe. Any other feature is treated as missing."""
        return {
            name: column
            for name, column in predictors.items()
            if name in self.predictors
        }

    def staged_margins(
        self,
        predictors: Mapping[str, Coded],
        num_rows: int,
        start: float = -math.inf,
        base_margin: np.ndarray | float = 0.0,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(iteration, margins)`` from iteration ``start`` onward, accumulating on top of ``base_margin``."""
        predictors = self.own(predictors)
        margins = np.zeros(num_rows) + base_margin
        for tree_no, tree in self.trees.items():
            margins = margins + tree_output(tree, predictors, num_rows)
            if tree_no >= start:
                yield tree_no, margins

    def margins(self, predictors: Mapping[str, Coded], num_rows: int) -> np.ndarray:
        """Sum the outputs of the trees used for scoring, in tree order."""
        predictors = self.own(predictors)
        return sum(
            (
                tree_output(tree, predictors, num_rows)
                for tree in self.in_use().trees.values()
            ),
            np.zeros(num_rows),
        )
