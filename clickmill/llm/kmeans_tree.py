"""A hierarchical k-means tree over unit vectors with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 12


def _spherical_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means, returning the centres of at most ``k`` non-empty clusters and each point's label."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_LLOYD_STEPS):
        sums = np.eye(k)[(points @ centres.T).argmax(axis=1)].T @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.divide(sums, norms, out=centres, where=norms > 0)
    nonempty_clusters, labels = np.unique(
        (points @ centres.T).argmax(axis=1), return_inverse=True
    )
    return centres[nonempty_clusters], labels


@dataclass(frozen=True)
class KMeansTree:
    """A tree rooted at node 0. Node n's children are ``range(children[n], children[n + 1])``, empty for a leaf."""

    centres: np.ndarray
    children: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, num_leaves: int, branching_factor: int, seed: int
    ) -> "KMeansTree":
        """Fit a tree with approximately ``num_leaves`` leaves to the deduplicated points."""
        points = np.unique(points, axis=0)
        rng = np.random.default_rng(seed)
        leaf_size = max(1.0, len(points) / num_leaves)
        centres = [np.zeros(points.shape[1])]
        children = [1]
        queue = deque([points])
        while queue:
            members = queue.popleft()
            if len(members) > leaf_size:
                child_centres, labels = _spherical_kmeans(
                    members,
                    min(branching_factor, math.ceil(len(members) / leaf_size)),
                    rng,
                )
                if len(child_centres) > 1:
                    centres.extend(child_centres)
                    queue.extend(
                        members[labels == child] for child in range(len(child_centres))
                    )
            children.append(len(centres))
        return cls(np.array(centres), np.array(children))

    @property
    def width(self) -> int:
        """The dimensionality of the vectors."""
        return self.centres.shape[1]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indexes = stack.pop()
            start, end = self.children[node : node + 2]
            if start == end:
                leaves[indexes] = node
            else:
                nearest = start + (points[indexes] @ self.centres[start:end].T).argmax(
                    axis=1
                )
                stack.extend(
                    (child, indexes[nearest == child]) for child in np.unique(nearest)
                )
        return leaves

    def best_bins(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, always expanding the queued node with the nearest centre."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            start, end = self.children[node : node + 2].tolist()
            if start == end:
                yield node
            else:
                for child, similarity in enumerate(
                    (self.centres[start:end] @ point).tolist(), start
                ):
                    heapq.heappush(queue, (-similarity, child))
