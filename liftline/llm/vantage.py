"""A NumPy vantage-point tree for Hamming-distance search over 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 48
QUERY_BLOCK = 2_048


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree in heap order: node 1 is the root, and 2n and 2n + 1 are n's children.

    Each node splits its points at the median distance from its vantage point, with the nearer half
    going left. Points at exactly the median go left if they are below ``tie_break``, so even a
    dense cluster of near-duplicates is split evenly.
    """

    depth: int
    vantage: np.ndarray
    median: np.ndarray
    tie_break: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, n_leaves: float) -> VantageTree:
        """Partition distinct points into ``n_leaves`` to ``2 * n_leaves`` non-empty leaves."""
        target_depth = int(np.ceil(np.log2(max(n_leaves, 1))))
        depth = min(target_depth, max(len(points), 1).bit_length() - 1)
        vantage, tie_break = np.zeros((2, 1 << depth), np.uint64)
        median = np.zeros(1 << depth, np.int16)
        points = np.sort(points)
        rng = np.random.default_rng(0)
        for level in range(depth):
            width = 1 << level
            level_nodes = slice(width, 2 * width)
            bounds = np.arange(2 * width + 1) * len(points) // (2 * width)
            starts = bounds[:-1:2]
            midpoints = bounds[1::2]
            ends = bounds[2::2]
            node = np.repeat(np.arange(width), ends - starts)
            vantage[level_nodes] = points[rng.integers(starts, ends)]
            distance = np.bitwise_count(points ^ vantage[level_nodes][node])
            order = np.lexsort((points, distance, node))
            points, distance = points[order], distance[order]
            median[level_nodes], tie_break[level_nodes] = (
                distance[midpoints],
                points[midpoints],
            )
        return cls(depth, vantage, median, tie_break)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            margin = np.bitwise_count(points ^ self.vantage[node]) - self.median[node]
            node = 2 * node + (
                (margin > 0) | ((margin == 0) & (points >= self.tie_break[node]))
            )
        return node - (1 << self.depth)

    def reach(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query index, leaf index) pairs for leaves that may contain a neighbour.

        By the triangle inequality, two points within ``radius`` of each other differ by at most
        ``radius`` in their distance from a vantage point. Branches outside this bound are pruned.
        """
        for start in range(0, len(queries), QUERY_BLOCK):
            query_idx = np.arange(start, min(start + QUERY_BLOCK, len(queries)))
            node = np.ones(len(query_idx), np.int64)
            for _ in range(self.depth):
                margin = (
                    np.bitwise_count(queries[query_idx] ^ self.vantage[node])
                    - self.median[node]
                )
                go_left = margin <= radius
                go_right = margin >= -radius
                query_idx = np.concatenate([query_idx[go_left], query_idx[go_right]])
                node = np.concatenate([2 * node[go_left], 2 * node[go_right] + 1])
            yield query_idx, node - (1 << self.depth)


class NeighbourIndex:
    """Exact radius search among one shard's distinct fingerprints."""

    def __init__(self, points: np.ndarray) -> None:
        self._tree = VantageTree.build(points, len(points) / LEAF_SIZE)
        leaf_idx = self._tree.home(points)
        leaf_sizes = np.bincount(leaf_idx, minlength=1 << self._tree.depth)
        self._is_filled = np.arange(leaf_sizes.max()) < leaf_sizes[:, None]
        self._leaves = np.zeros(self._is_filled.shape, np.uint64)
        self._leaves[self._is_filled] = points[np.argsort(leaf_idx)]

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in batches, all (query, indexed point) pairs within ``radius`` of each other."""
        for query_idx, leaf_idx in self._tree.reach(queries, radius):
            batch = queries[query_idx]
            row, slot = np.nonzero(
                np.bitwise_count(self._leaves[leaf_idx] ^ batch[:, None]) <= radius
            )
            is_filled = self._is_filled[leaf_idx[row], slot]
            yield batch[row[is_filled]], self._leaves[
                leaf_idx[row[is_filled]], slot[is_filled]
            ]
