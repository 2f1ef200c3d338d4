"""A forest of random-projection trees over the vectors of one shard."""

import math
from collections.abc import Iterator

import numpy as np


class ProjectionForest:
    """Balanced trees that split at the median projection onto a line through two random points.

    An extra coordinate maps the vectors onto a sphere (Bachrach et al., 2014), reducing maximum
    inner product search to nearest-neighbour search. Trees use a binary heap layout: the children
    of node ``n`` are ``2n`` and ``2n + 1``, and the leaves follow the internal nodes.
    """

    def __init__(self, vectors: np.ndarray, trees: int, leaf_size: int, seed: int):
        points = _lift_to_sphere(vectors)
        rng = np.random.default_rng(seed)
        self._depth = max(math.ceil(math.log2(len(points) / leaf_size)), 0)
        self._trees, self._width = trees, 2**self._depth
        self._directions = np.zeros((trees, self._width, points.shape[1]), np.float32)
        self._splits = np.zeros((trees, self._width), np.float32)
        # Pad with a few duplicate points so that all nodes on a level have the same size.
        padded_size = self._width * math.ceil(len(points) / self._width)
        leaves_per_tree = (
            self._grow(tree, points, padded_size, rng) for tree in range(trees)
        )
        self.leaves = np.concatenate(list(leaves_per_tree))

    def visits(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each query's next leaf in best-first order, as row indices into ``leaves``.

        Each query has one priority queue across all trees. It pops the nearest branch, descends to
        a leaf on its own side of every split, and enqueues the skipped branches by squared
        distance. The queues are rows of one array, so each step is vectorized across queries.
        """
        normalized = _l2_normalize(
            queries / np.abs(queries).max(axis=1, keepdims=True)
        ).astype(np.float32)
        points = np.pad(normalized, [(0, 0), (0, 1)])
        query_indices = np.arange(len(queries))
        branches = np.tile(
            np.arange(self._trees) * 2 * self._width + 1, (len(queries), 1)
        )
        distances = np.zeros(branches.shape, np.float32)
        queue_lengths = np.full(len(queries), self._trees)
        for _ in range(len(self.leaves)):
            if queue_lengths.max() + self._depth > branches.shape[1]:
                padding = [(0, 0), (0, branches.shape[1] // 2 + self._depth)]
                branches = np.pad(branches, padding)
                distances = np.pad(distances, padding, constant_values=np.inf)
            best_slots = distances.argmin(axis=1)
            trees, nodes = np.divmod(
                branches[query_indices, best_slots], 2 * self._width
            )
            best_distances = distances[query_indices, best_slots]
            distances[query_indices, best_slots] = np.inf
            while len(active := np.flatnonzero(nodes < self._width)):
                tree = trees[active]
                node = nodes[active]
                slot = queue_lengths[active]
                projections = np.einsum(
                    "qd,qd->q", points[active], self._directions[tree, node]
                )
                margins = projections - self._splits[tree, node]
                nodes[active] = near_child = 2 * node + (margins > 0)
                branches[active, slot] = tree * 2 * self._width + (near_child ^ 1)
                distances[active, slot] = best_distances[active] + margins**2
                queue_lengths[active] += 1
            yield trees * self._width + nodes - self._width

    def _grow(
        self, tree: int, points: np.ndarray, padded_size: int, rng: np.random.Generator
    ) -> np.ndarray:
        indices = np.resize(rng.permutation(len(points)).astype(np.int32), padded_size)
        for level in range(self._depth):
            nodes = slice(2**level, 2 ** (level + 1))
            indices = indices.reshape(2**level, -1)
            pivots = points[indices[:, rng.choice(indices.shape[1], 2, replace=False)]]
            # Add noise so the direction is nonzero even if both pivots are identical.
            noise = 1e-4 * rng.standard_normal(pivots[:, 0].shape, np.float32)
            self._directions[tree, nodes] = directions = _l2_normalize(
                pivots[:, 0] - pivots[:, 1] + noise
            )
            projections = np.einsum("nmd,nd->nm", points[indices], directions)
            self._splits[tree, nodes] = np.median(projections, axis=1)
            indices = np.take_along_axis(
                indices, np.argsort(projections, axis=1), axis=1
            )
        return indices.reshape(self._width, -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _lift_to_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    sq_norms = np.square(scaled).sum(axis=1, keepdims=True)
    return _l2_normalize(
        np.hstack([scaled, np.sqrt(sq_norms.max() - sq_norms)])
    ).astype(np.float32)
