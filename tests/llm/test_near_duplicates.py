"""Tests for SimHash near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from liftline.llm import components, jobs, near_duplicates
from liftline.llm.vantage import VantageTree
from liftline.runtime import create_local_df
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import settings, measure_shuffle_bytes, query_duckdb


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^ \t-\r]+", lowered)
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        (2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)
    )


def brute_force_groups(texts, radius=2):
    points = np.array(list(map(fingerprint, texts)), np.uint64)
    adjacency = np.bitwise_count(points[:, None] ^ points) <= radius
    labels = np.arange(len(texts))
    while (
        (new_labels := np.where(adjacency, labels, len(texts)).min(axis=1)) < labels
    ).any():
        labels = new_labels
    return list(zip(range(len(texts)), points.tolist(), labels.tolist()))


def generate_clustered_points():
    """Return fingerprints with random points, sparse clusters, and one full 10-bit hypercube."""
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(1_200)]
    flip_masks = (
        sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
        for _ in range(1_200)
    )
    neighbours = [centre ^ mask for centre, mask in zip(centres[:300] * 4, flip_masks)]
    hypercube = [centres[0] ^ vertex << 20 for vertex in range(1_024)]
    return np.unique(np.array(centres + neighbours + hypercube, np.uint64))


@pytest.mark.parametrize(
    ("radius", "shard_size"), [(0, 500), (2, 30), (2, 10**6), (5, 500)]
)
def test_finds_each_near_pair_exactly_once(spark, radius, shard_size):
    points = generate_clustered_points().view(np.int64)
    fingerprints_df = create_local_df(spark, zip(points.tolist()), "fingerprint long")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        pairs_table = near_duplicates.find_near_pairs(
            fingerprints_df, radius, shard_size
        ).toArrow()
    distances = np.bitwise_count((points[:, None] ^ points).view(np.uint64))
    expected = points[np.argwhere(np.triu(distances <= radius, 1))].tolist()
    pairs = zip(pairs_table["a"].to_pylist(), pairs_table["b"].to_pylist())
    assert sorted(map(sorted, pairs)) == sorted(map(sorted, expected))


def test_vantage_tree_balances_dense_clusters_and_prunes_most_leaves():
    points = generate_clustered_points()
    tree = VantageTree.build(points, 64)
    assert np.ptp(np.bincount(tree.home(points))) <= 1
    queries = np.random.default_rng(0).integers(0, 2**64, 1_000, np.uint64)
    assert sum(len(leaves) for _, leaves in tree.reach(queries, 2)) < 16 * len(queries)


def test_connected_components_on_long_chain_and_star_graph(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_PASS", 10)
    chain = random.Random(1).sample(range(-500, 500), 1_000)
    star_edges = [(9_999, leaf) for leaf in range(1_000, 1_500)]
    edges = [*zip(chain, chain[1:]), *star_edges, (7_000, 7_001)]
    random.Random(2).shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        labels_df = components.connected_components(
            create_local_df(spark, edges, "a long, b long")
        )
    assert sorted(size for _, size in labels_df.groupBy("label").count().collect()) == [
        2,
        501,
        1_000,
    ]


def test_groups_edge_case_texts_and_transitive_near_duplicates(spark):
    words = generate_text(1_500, "drift").split()
    versions = []
    for position in range(0, 1_500, 15):
        words[position] = "edit"
        versions.append(" ".join(words))
    random.Random(3).shuffle(versions)
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO \n words",
        "ÉCOLE",
        "école",
        *versions,
        *versions[:5],
    ]
    groups = near_duplicates.group_near_duplicates(documents(spark, texts)).collect()
    expected = brute_force_groups(texts)
    assert (
        sorted(
            (i, simhash % 2**64, component_id) for i, simhash, component_id in groups
        )
        == expected
    )
    assert any(
        (simhash ^ expected[component_id][1]).bit_count() > 2
        for _, simhash, component_id in expected
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(50, seed) for seed in "abc")
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (5, text_a.upper()),
        (9, text_a),
        (5, text_b),
    ]
    rows += [(None, text_c)] * 2
    docs_df = create_local_df(
        spark, [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    deduped_rows = (
        near_duplicates.drop_near_duplicates(docs_df)
        .selectExpr("lower(text)", "doc_id")
        .collect()
    )
    assert sorted(deduped_rows) == sorted([(text_a, 5), (text_b, 5), (text_c, None)])


def test_dropping_few_duplicates_keeps_shuffle_small(spark, tmp_path):
    texts = [generate_text(3_000, seed) for seed in range(200)]
    deduped_rows = []
    docs_df = documents(spark, texts + texts[:5])

    def deduplicate():
        deduped_rows.extend(near_duplicates.drop_near_duplicates(docs_df).collect())

    assert measure_shuffle_bytes(spark, tmp_path / "log", deduplicate) < 0.1 * sum(
        map(len, texts)
    )
    assert [row.text for row in sorted(deduped_rows)] == texts


def test_heavily_duplicated_text_does_not_skew_partitions_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("liftline.llm.frames.MAX_BROADCAST_ROWS", 0)
    text = "IF(id % 3 = 1, 'the same', string(id)) AS text"
    docs_df = spark.range(0, 12_000, 1, 24).selectExpr("id AS doc_id", text)
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with settings(spark, shuffle_join_conf):
        groups_df = near_duplicates.group_near_duplicates(docs_df)
        rows = groups_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert all(
        row.component_id == (1 if row.doc_id % 3 == 1 else row.doc_id) for row in rows
    )
    assert len(rows) == 12_000 > 8 * max(Counter(row.task for row in rows).values())


def test_near_duplicate_documents_on_sample_data(spark, sample_dir):
    texts = [
        row["text"]
        for row in query_duckdb(sample_dir, "FROM documents ORDER BY doc_id")
    ]
    expected = [
        (i, f"{simhash:016x}", component_id)
        for i, simhash, component_id in brute_force_groups(texts)
    ]
    assert (
        sorted(jobs.near_duplicate_documents(spark, sample_dir).collect()) == expected
    )
