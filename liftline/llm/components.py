"""Connected components of a graph given as an edge list with node id columns ``a`` and ``b``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from liftline.runtime import materialize

# Number of edges a task buffers before reducing them to star edges.
LINKS_PER_PASS = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edge list a ``label``: the id of its component's representative.

    Each iteration contracts every node into the neighbour with the lowest random priority, unless
    its own priority is lower. The graph shrinks by a constant factor on average regardless of
    topology, so even a long chain takes O(log n) iterations (Boegeholz et al., "In-database
    connected component analysis", 2020). No task collects a full adjacency list or component.
    """
    edges = materialize(edges.select("a", "b"))
    label_maps = []
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    while n_edges := edges.count():
        # Coalesce as the graph shrinks, so that each task can contract more of it locally.
        n_partitions = max(-(-n_edges // LINKS_PER_PASS), parallelism)
        edges = edges.coalesce(n_partitions)
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        priority = xxhash64("other", lit(len(label_maps)))
        label_map = adjacency.groupBy("node").agg(
            min_by("other", priority).alias("label")
        )
        label_map = materialize(label_map.coalesce(n_partitions))
        label_maps.append(label_map)
        for endpoint in ("a", "b"):
            edges = edges.join(label_map.toDF(endpoint, "label"), endpoint).drop(
                endpoint
            )
            edges = edges.withColumnRenamed("label", endpoint)
        edges = edges.filter("a != b").distinct().coalesce(n_partitions)
        edges = materialize(edges.mapInArrow(thin_out, "a long, b long"))

    labels = label_maps.pop() if label_maps else edges.toDF("node", "label")
    for label_map in reversed(label_maps):
        joined = label_map.join(labels.toDF("label", "later"), "label", "left")
        labels = joined.select("node", coalesce("later", "label").alias("label"))
    return materialize(labels)


def to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert edges ``a``-``b`` to star edges that connect each node to its component's minimum."""
    nodes, node_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = node_indices[: len(a)]
    right = node_indices[len(a) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    is_leaf = nodes[parent] != nodes
    return nodes[is_leaf], nodes[parent[is_leaf]]


def thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to star edges, to avoid shuffling every edge of a dense cluster."""

    def to_star_batch(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer)
        endpoints = to_star_edges(table["a"].to_numpy(), table["b"].to_numpy())
        return pa.record_batch(list(endpoints), names=["a", "b"])

    buffer: list[pa.RecordBatch] = []
    n_buffered = 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= LINKS_PER_PASS:
            yield to_star_batch(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield to_star_batch(buffer)
