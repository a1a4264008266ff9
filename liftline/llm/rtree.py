"""A NumPy R-tree for exact inner-product search over labelled integer vectors.

The tree is bulk-loaded with Sort-Tile-Recursive (Leutenegger, Lopez and Edgington, 1997). Within a
bounding box, each term of an inner product lies in an interval, and summing the intervals bounds
the score of every point inside. The label is indexed as an extra coordinate, so a box also bounds
the labels of its points.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 256
FAN_OUT = 16

_NO_SCORE = np.iinfo(np.int64).min
_NO_ID = np.iinfo(np.int64).max


class Points(NamedTuple):
    """Integer vectors, one per row, with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Points:
        """Return the points at the given row indices."""
        return Points(*(field[rows] for field in self))


class SearchResult(NamedTuple):
    """Each query's matches by descending score, and the number of query-point pairs scored."""

    query: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    n_scored: int


class _TreeLevel(NamedTuple):
    """Each node's child indices and bounding box corners, with the label as first coordinate."""

    members: list[np.ndarray]
    low: np.ndarray
    high: np.ndarray


class RTree:
    """A bulk-loaded R-tree over a non-empty set of points."""

    def __init__(
        self, points: Points, leaf_size: int = LEAF_SIZE, fan_out: int = FAN_OUT
    ) -> None:
        self._points, self._levels = points, []
        low = high = np.column_stack([points.labels, points.vectors])
        while not self._levels or len(low) > 1:
            members = _pack_nodes(
                low / 2 + high / 2, fan_out if self._levels else leaf_size
            )
            low = np.array([low[group].min(axis=0) for group in members])
            high = np.array([high[group].max(axis=0) for group in members])
            self._levels.append(_TreeLevel(members, low, high))
        self._extent = np.maximum(-low[0, 1:], high[0, 1:])

    def search(
        self,
        queries: Points,
        lowest: np.ndarray,
        highest: np.ndarray,
        k: int,
        same_label: bool,
    ) -> SearchResult:
        """Return each query's top ``k`` points with scores from ``lowest`` to ``highest``.

        Matches must have the query's label if ``same_label`` is true, and a different label
        otherwise. Self-matches are excluded, and ties are broken by the smaller id.

        The search is best-first: all queries share one priority queue, which yields the node with
        the highest upper bound along with the queries still active for it. A node is pruned if its
        bounds are outside the score range or strictly below the k-th score. The comparison is
        strict because a tied point may have a smaller id.
        """
        vectors = queries.vectors.astype(self._exact_type(queries.vectors))
        top_k = _TopK(lowest, k)
        queue = []
        tiebreaker = count()
        n_scored = 0

        def enqueue(depth: int, nodes: np.ndarray, active: np.ndarray) -> None:
            low = self._levels[depth].low[nodes]
            high = self._levels[depth].high[nodes]
            min_scores, max_scores = _score_bounds(
                low[:, 1:], high[:, 1:], vectors[active]
            )
            max_scores = np.minimum(max_scores, highest[active])
            min_label = low[:, :1]
            max_label = high[:, :1]
            label = queries.labels[active]
            if same_label:
                may_match = (min_label <= label) & (label <= max_label)
            else:
                may_match = (min_label != label) | (label != max_label)
            may_match &= max_scores >= np.maximum(min_scores, top_k.floor[active])
            for node, upper_bound, mask in zip(nodes, max_scores, may_match):
                if mask.any():
                    entry = (depth, node, active[mask], upper_bound[mask])
                    heapq.heappush(
                        queue, (-int(upper_bound[mask].max()), next(tiebreaker), entry)
                    )

        enqueue(len(self._levels) - 1, np.arange(1), np.arange(len(vectors)))
        while queue:
            depth, node, active, upper_bound = heapq.heappop(queue)[-1]
            active, members = (
                active[upper_bound >= top_k.floor[active]],
                self._levels[depth].members[node],
            )
            if not len(active):
                continue
            if depth:
                enqueue(depth - 1, members, active)
                continue
            leaf = self._points.take(members)
            scores = (vectors[active] @ leaf.vectors.astype(vectors.dtype).T).astype(
                np.int64
            )
            n_scored += scores.size
            in_range = (scores >= top_k.floor[active, None]) & (
                scores <= highest[active, None]
            )
            row, point = np.divmod(np.flatnonzero(in_range), len(members))
            query, ids = active[row], leaf.ids[point]
            is_match = (queries.labels[query] == leaf.labels[point]) == same_label
            is_match &= queries.ids[query] != ids
            top_k.offer(query[is_match], ids[is_match], scores[row, point][is_match])
        filled = top_k.scores != _NO_SCORE
        return SearchResult(
            np.nonzero(filled)[0], top_k.ids[filled], top_k.scores[filled], n_scored
        )

    def _exact_type(self, vectors: np.ndarray) -> type:
        """Return the fastest dtype that represents every score and bound exactly."""
        max_abs_score = (np.abs(vectors) @ self._extent).max(initial=0)
        return (
            np.float32
            if max_abs_score < 2**24
            else np.float64 if max_abs_score < 2**53 else np.int64
        )


class _TopK:
    """The running top ``k`` points per query. ``floor`` is the minimum score for a new candidate."""

    def __init__(self, lowest: np.ndarray, k: int) -> None:
        self.floor = lowest.copy()
        self.scores = np.full((len(lowest), k), _NO_SCORE)
        self.ids = np.full((len(lowest), k), _NO_ID)

    def offer(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        is_better = (scores > self.scores[query, -1]) | (ids < self.ids[query, -1])
        changed = np.unique(query[is_better])
        k = self.ids.shape[1]
        query = np.concatenate([query[is_better], changed.repeat(k)])
        ids = np.concatenate([ids[is_better], self.ids[changed].ravel()])
        scores = np.concatenate([scores[is_better], self.scores[changed].ravel()])
        order = np.lexsort((ids, ~scores, query))
        top_indices = order[query[order].searchsorted(changed)[:, None] + np.arange(k)]
        self.scores[changed], self.ids[changed] = scores[top_indices], ids[top_indices]
        self.floor[changed] = np.maximum(self.floor[changed], self.scores[changed, -1])


def _score_bounds(
    low: np.ndarray, high: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper inner-product bounds, with a row per box and a column per vector."""
    low = low.astype(vectors.dtype)
    high = high.astype(vectors.dtype)
    positive = np.maximum(vectors, 0).T
    negative = np.minimum(vectors, 0).T
    min_scores = low @ positive + high @ negative
    max_scores = high @ positive + low @ negative
    return min_scores.astype(np.int64), max_scores.astype(np.int64)


def _pack_nodes(centres: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Pack rows into full nodes: slice by label, then tile each slab by highest-variance axes."""

    def split_into_slabs(
        rows: np.ndarray, axis: int, n_slabs: float
    ) -> list[np.ndarray]:
        slab_size = capacity * math.ceil(len(rows) / capacity / math.ceil(n_slabs))
        sorted_rows = rows[centres[rows, axis].argsort(kind="stable")]
        return np.split(sorted_rows, range(slab_size, len(rows), slab_size))

    def tile(rows: np.ndarray, axes: np.ndarray) -> Iterator[np.ndarray]:
        if len(rows) <= capacity:
            yield rows
            return
        for slab in split_into_slabs(
            rows, axes[0], math.ceil(len(rows) / capacity) ** (1 / len(axes))
        ):
            yield from tile(slab, axes[1:])

    axes = 1 + np.argsort(-centres[:, 1:].var(axis=0), kind="stable")
    label_slabs = split_into_slabs(
        np.arange(len(centres)), 0, len(np.unique(centres[:, 0]))
    )
    return [node for slab in label_slabs for node in tile(slab, axes)]
