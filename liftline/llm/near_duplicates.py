"""Near-duplicate detection using SimHash and exact radius search over vantage-point trees.

Exact duplicates share a fingerprint, so fingerprints are deduplicated before the search. A tree
built from a sample partitions the distinct fingerprints into shards. Each fingerprint is indexed in
its home shard and replicated as a query (``is_visitor``) to every higher-numbered shard that its
search radius overlaps. Each shard then builds a local tree and queries it with both its own and the
replicated fingerprints. The sample affects only shard balance, never which pairs are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, lit, pmod, struct, xxhash64
from xxhash import xxh64_intdigest

from liftline.functions.expressions import named_columns
from liftline.llm.batches import (
    limit_arrow_batch_size,
    iter_runs,
    iter_text_slices,
    to_utf8_bytes,
)
from liftline.llm.components import connected_components, thin_out
from liftline.llm.frames import (
    document_key,
    split_by_keys,
    unique_column_name,
    with_lookup,
)
from liftline.llm.vantage import NeighbourIndex, VantageTree
from liftline.runtime import materialize
from liftline.schema import require_columns

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

SHARD_SIZE = 2_000_000
SAMPLE_PER_SHARD = 128
MAX_SAMPLE = 8_000_000
SLICE_BYTES = 4 << 20


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash fingerprint: the bits set in over half of the shingle hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. The words of each shingle are
    joined by spaces and hashed with XXH64; duplicate shingles are counted. A text with fewer than
    ``shingle_words`` words is a single shingle. Null or blank text has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_text(text_bytes: bytes) -> bytes:
        words = text_bytes.lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
            -1, 64
        )
        return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, SLICE_BYTES):
            yield pa.array(
                np.frombuffer(b"".join(map(hash_text, to_utf8_bytes(texts))), np.int64)
            )

    return arrow_udf(compute_fingerprints, "long")(text)


def find_near_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    as_stars: bool = False,
) -> DataFrame:
    """Return unique pairs ``a``, ``b`` of distinct fingerprints within Hamming ``max_distance``.

    ``fingerprints_df`` must be materialized and hold distinct ``fingerprint`` values. Each task
    indexes at most about ``shard_size`` of them and streams queries from other shards in batches.
    With ``as_stars``, a task emits only the edges needed to preserve the connected components.
    """
    tree = _build_sharding_tree(fingerprints_df, shard_size)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            home_shards = tree.home(values.view(np.uint64))
            for rows, shards in tree.reach(values.view(np.uint64), max_distance):
                # Each fingerprint in a pair overlaps the other's shard, so one direction is enough.
                rows, shards = rows[mask := shards >= home_shards[rows]], shards[mask]
                columns = [shards, shards > home_shards[rows], values[rows]]
                yield pa.record_batch(
                    columns, names=["shard", "is_visitor", "fingerprint"]
                )

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b in _search_shards(batches, max_distance):
            yield pa.record_batch(
                [a.view(np.int64), b.view(np.int64)], names=["a", "b"]
            )

    def find_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Fused into one function because two mapInArrow calls would each need a Python worker.
        return thin_out(find_pairs(batches))

    return (
        fingerprints_df.select("fingerprint")
        .mapInArrow(route_to_shards, "shard long, is_visitor boolean, fingerprint long")
        .repartitionById(1 << tree.depth, col("shard").cast("int"))
        .sortWithinPartitions("shard", "is_visitor")
        .mapInArrow(find_star_edges if as_stars else find_pairs, "a long, b long")
    )


def group_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. Texts are never truncated. Null and empty texts
    are duplicates of each other. Repeated rows are duplicates too, and all are retained. A null id
    is the ``component_id`` only if the group has no other id. Other columns are ignored.
    """
    return _with_group_representatives(docs_df, shingle_words, max_distance).selectExpr(
        "key.doc_id", "fingerprint", "coalesce(leader, key).doc_id AS component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``group_near_duplicates``.

    The row with the smallest id is kept, with ties broken by a hash of the text. Rows to drop or
    deduplicate are identified by key alone, so nearly all other rows avoid a shuffle.
    """
    key_col = unique_column_name(docs_df, "key")
    grouped_df = _with_group_representatives(
        docs_df, shingle_words, max_distance
    ).filter("leader IS NOT NULL")
    key_stats_df = grouped_df.groupBy("key").agg(
        *named_columns(n_rows="count(*)", stays="bool_or(key = leader)")
    )
    duplicate_keys_df = materialize(
        key_stats_df.filter("n_rows > 1 OR NOT stays").withColumnRenamed("key", key_col)
    )
    candidates_df, other_df = split_by_keys(
        docs_df.withColumn(key_col, document_key()), duplicate_keys_df.select(key_col)
    )
    # dropDuplicates and the anti join share one shuffle, with map-side deduplication before it.
    drop_keys_df = duplicate_keys_df.filter("NOT stays").select(key_col).hint("merge")
    return other_df.unionByName(
        candidates_df.dropDuplicates([key_col]).join(drop_keys_df, key_col, "anti")
    ).drop(key_col)


def _with_group_representatives(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group ``leader`` (null for singletons)."""
    require_columns(docs_df, ["doc_id", "text"], "the documents")
    limit_arrow_batch_size(docs_df.sparkSession)
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_df = materialize(docs_df.select(document_key().alias("key"), fingerprint))
    min_key = F.min(struct(isnull("key.doc_id"), "key")).alias("first")
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(min_key, *named_columns(count="count(*)"))
    )
    edges_df = find_near_pairs(distinct_df, max_distance, as_stars=True)
    components_df = connected_components(edges_df).toDF("fingerprint", "label")
    labelled_df = distinct_df.join(components_df, "fingerprint", "left")
    duplicates_df = materialize(labelled_df.filter("label IS NOT NULL OR count > 1"))
    near_df = duplicates_df.filter("label IS NOT NULL")
    exact_df = duplicates_df.filter("label IS NULL")
    # Materialize because Spark's skew join optimisation only applies to a join of two plain shuffles.
    leaders_df = materialize(
        near_df.groupBy("label").agg(F.min("first").alias("leader"))
    )
    lookup_df = near_df.join(leaders_df, "label").unionByName(
        exact_df.withColumn("leader", col("first"))
    )
    return with_lookup(
        hashed_df,
        lookup_df.selectExpr("fingerprint", "leader.key AS leader"),
        distinct_df,
    )


def _build_sharding_tree(fingerprints_df: DataFrame, shard_size: int) -> VantageTree:
    n_rows = fingerprints_df.count()
    parallelism = fingerprints_df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_rows / shard_size), 2 * parallelism)
    sample_size = min(SAMPLE_PER_SHARD * n_shards, MAX_SAMPLE)
    is_sampled = pmod(xxhash64("fingerprint"), lit(max(n_rows, 1))) < sample_size
    sample = (
        fingerprints_df.select("fingerprint")
        .filter(is_sampled)
        .limit(2 * sample_size)
        .toArrow()
    )
    return VantageTree.build(sample["fingerprint"].to_numpy().view(np.uint64), n_shards)


def _search_shards(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprint pairs within ``radius``. Input must be sorted by ``shard``, ``is_visitor``."""

    def iter_keyed_runs() -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        for batch in batches:
            sort_keys = 2 * batch["shard"].to_numpy() + batch["is_visitor"].to_numpy(
                False
            )
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            yield from (
                (divmod(sort_keys[start], 2), values[start:end])
                for start, end in iter_runs(sort_keys)
            )

    indexed_shard = index = None
    for (shard, is_replica), runs in groupby(iter_keyed_runs(), key=lambda run: run[0]):
        if not is_replica:
            local_values = np.concatenate([values for _, values in runs])
            indexed_shard, index = shard, NeighbourIndex(local_values)
            yield from (
                (a[a < b], b[a < b]) for a, b in index.search(local_values, radius)
            )
        elif shard == indexed_shard:
            for _, queries in runs:
                yield from index.search(queries, radius)
