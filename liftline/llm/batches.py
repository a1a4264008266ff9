"""Helpers for processing Arrow batches in Python workers with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Built = TypeVar("Built")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES``, unless the session already configures a byte limit.

    By default a batch contains 10,000 documents, which the JVM and Python each buffer several times
    off-heap. Spark reads the setting at query execution time, so it must remain set.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the start and end index of each run of consecutive equal values."""
    if len(values):
        yield from pairwise(
            [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
        )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(np.fromiter(lengths, np.int64))])


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Return row ranges with at most ``max_bytes`` of text each, not counting their first row."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return iter_runs(np.cumsum(byte_lengths + 1, dtype=np.int64) // max_bytes)


def iter_text_slices(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Yield size-limited slices to bound memory use. Texts are never split, and nulls become empty."""
    for texts in batches:
        for start, end in slice_by_bytes(texts, max_bytes):
            yield texts[start:end].fill_null("")


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of a string array's data buffer and the offsets into it. Requires no nulls."""
    binary_array = values.cast(pa.large_binary())
    if not len(binary_array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Wrap ``factory`` so that tasks on one Python worker share its result, such as a warm cache.

    A worker keeps its copy of a broadcast variable for as long as its tasks reference it.
    """
    broadcast_cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Built:
        if not broadcast_cache.value:
            broadcast_cache.value.append(factory())
        return broadcast_cache.value[0]

    return get_or_create


class BoundedCache(dict):
    """Memoize up to ``capacity`` results of a function.

    When full, it evicts the newest half, because the most frequent keys tend to be seen first.
    """

    def __init__(self, compute: Callable[[Any], Any], capacity: int = 500_000) -> None:
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= self._capacity:
            for _ in range(self._capacity // 2, len(self)):
                self.popitem()
        value = self[key] = self._compute(key)
        return value
