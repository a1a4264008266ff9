"""Test source mixing: targets against iterative reallocation, positions against numeric integration."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from liftline.llm import jobs
from liftline.llm.curriculum import (
    MixConfig,
    allocate_capped_targets,
    sort_in_training_order,
    build_training_plan,
    with_curriculum,
)
from liftline.runtime import create_local_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
)
from tests.support import settings, query_duckdb


def reference_allocation(sizes, weights, total, max_epochs):
    capped = {}
    while True:
        uncapped = {s: weights[s] for s in sizes if s not in capped}
        remaining = total - sum(capped.values())
        shares = {
            s: remaining * weight / sum(uncapped.values())
            for s, weight in uncapped.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if shares[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["rising", "falling", "late"]
    rows = [(i, "w " * (1 + i % 7), None, sources[i % 3], None) for i in range(3_000)]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


@pytest.mark.parametrize("seed", range(20))
def test_capped_targets_match_reference_allocation(seed):
    rng = np.random.default_rng(seed)
    sizes = dict(enumerate((rng.integers(0, 30, 8) ** 3).tolist()))
    weights = dict(enumerate(rng.integers(1, 4, 8).tolist()))
    total = rng.uniform(0, 2.5) * sum(sizes.values())
    expected = reference_allocation(sizes, weights, total, 2)
    assert allocate_capped_targets(sizes, weights, total, 2) == pytest.approx(expected)


def test_training_order_follows_source_schedules(corpus):
    schedules = {"rising": [0, 2], "falling": [3, 1, 1, 0], "late": [0, 0, 2]}
    config = MixConfig(schedules, max_epochs=3)
    plan_by_id = {row.doc_id: row for row in with_curriculum(corpus, config).collect()}
    ordered_rows = [
        plan_by_id[row.doc_id]
        for row in sort_in_training_order(corpus, config).collect()
    ]
    cumulative_size = np.cumsum([row.size for row in ordered_rows])
    assert [row.positions.pop(0) for row in ordered_rows] == pytest.approx(
        cumulative_size, abs=15
    )
    progress = np.linspace(0, 1, 100_001)
    cumulative_weights = {
        source: np.interp(progress, np.linspace(0, 1, len(weights)), weights).cumsum()
        for source, weights in schedules.items()
    }
    scale = cumulative_size[-1] / sum(cumulative_weights.values())[-1]
    for source in schedules:
        expected = np.interp(
            cumulative_size,
            sum(cumulative_weights.values()) * scale,
            cumulative_weights[source] * scale,
        )
        actual = np.cumsum([row.size * (row.source == source) for row in ordered_rows])
        assert actual == pytest.approx(expected, abs=12)


def test_positions_depend_on_seed_but_not_partitioning(spark, corpus):
    def collect_positions(docs_df, seed):
        plan_df = with_curriculum(
            docs_df, MixConfig({"rising": [1, 2], "late": [1]}, 0.5, seed=seed)
        )
        return sorted(plan_df.select("doc_id", "positions").collect())

    baseline = collect_positions(corpus, 1)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_positions(corpus.repartition(5), 1)
            == baseline
            != collect_positions(corpus, 2)
        )
    assert not any(positions for doc_id, positions in baseline if doc_id % 3 == 1)


def test_null_source_sorts_last_and_empty_sources_get_zero_target(spark):
    texts = {
        "b": "w " * 10,
        None: "w " * 10,
        "B": "w " * 10,
        "é": None,
        "😀": "",
        "￿": " ",
    }
    rows = [
        (i, text, None, source, None)
        for i, (source, text) in enumerate([*texts.items()] * 10)
    ]
    mixed_rows = with_curriculum(
        create_local_df(spark, rows, DOCUMENT_SCHEMA), jobs.STANDARD_MIX
    ).collect()
    expected = {"B": 200, "b": 250 / 3, None: 500 / 3, "é": 0, "￿": 0, "😀": 0}
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(expected)


@pytest.mark.parametrize("n_copies", [0, 3])
def test_training_plan_matches_curriculum_without_rescanning_input(
    spark, out, n_copies
):
    rows = [
        (i % 5 or None, t, None, "ab"[: i % 3] or None, None)
        for i, t in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_case_df = create_local_df(spark, rows * n_copies, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 size", "2 _plan"
    )
    docs_df = out.write_table("documents", edge_case_df)
    plan_df = build_training_plan(docs_df, jobs.STANDARD_MIX)
    expected_df = with_curriculum(docs_df, jobs.STANDARD_MIX).select(*plan_df.columns)
    assert sorted(plan_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )
    assert plan_df.inputFiles() == []


def test_single_source_is_distributed_across_all_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan_df = with_curriculum(
            documents(spark, ["w"] * 4_000), MixConfig({"web": [1]})
        )
        partition_sizes = Counter(
            row[0] for row in plan_df.selectExpr("spark_partition_id()", "*").collect()
        )
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 1_000


def test_rejects_invalid_config(spark, corpus):
    with pytest.raises(ValueError, match="schedule of 'late'"):
        with_curriculum(corpus, MixConfig({"late": [1, -1]}))
    with pytest.raises(ValueError, match="max_sources"):
        with_curriculum(corpus, MixConfig({}, max_sources=2))
    with settings(spark, {"spark.liftline.maxSources": "2"}):
        with pytest.raises(ValueError, match="raise spark.liftline.maxSources"):
            with_curriculum(corpus, MixConfig({}))


def test_source_mix_matches_reference_on_sample_data(spark, sample_dir):
    docs = {row["doc_id"]: row for row in query_duckdb(sample_dir, "FROM documents")}
    mixed_df = jobs.source_mix(spark, sample_dir)
    rows_by_source = defaultdict(list)
    assert "SinglePartition" not in get_executed_plan(mixed_df)
    for row in mixed_df.collect():
        doc = docs.pop(row.doc_id)
        assert (
            row.size == len(doc["text"].encode().split()) and row.taken <= 2 * row.size
        )
        rows_by_source[doc["source"]].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = reference_allocation(sizes, weights, 1.5 * sum(sizes.values()), 2)
    assert not docs
    for source, rows in rows_by_source.items():
        assert rows[0][2:4] == pytest.approx((sizes[source], targets[source]))
        tolerance = max(row.size for row in rows) / 2
        assert sum(row.taken for row in rows) == pytest.approx(
            targets[source], abs=tolerance
        )
