"""Tests for hard-negative mining and its R-tree, checked against brute-force scoring."""

import math
import random
import re

import numpy as np
import pytest

from liftline.llm import jobs, jobs_sql
from liftline.llm.hard_negatives import MiningConfig, mine_hard_negatives
from liftline.llm.rtree import Points, RTree
from liftline.runtime import create_local_df
from tests.llm.corpus import get_executed_plan
from tests.support import assert_matches_sql

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force_negatives(rows, is_anchor, config):
    valid_rows = {
        vec_id: ([math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for anchor_id in filter(is_anchor, valid_rows):
        anchor, anchor_label = valid_rows[anchor_id]
        scores = {
            i: sum(x * y for x, y in zip(anchor, row[0]))
            for i, row in valid_rows.items()
        }
        ranked = sorted(valid_rows.keys() - {anchor_id}, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if valid_rows[i][1] == anchor_label][
            : config.n_positives
        ]:
            low, high = (
                config.min_pct * scores[positive],
                config.max_pct * scores[positive],
            )
            negatives = [
                i
                for i in ranked
                if valid_rows[i][1] != anchor_label and low <= 100 * scores[i] <= high
            ]
            for rank, negative in enumerate(negatives[: config.n_negatives], 1):
                yield anchor_id, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def generate_points(n_points, n_dims, max_abs_value):
    rng = np.random.default_rng(n_dims)
    vectors = rng.integers(-max_abs_value, max_abs_value + 1, (n_points, n_dims))
    return Points(rng.permutation(n_points) - 50, rng.integers(0, 4, n_points), vectors)


@pytest.mark.parametrize("same_label", [True, False])
@pytest.mark.parametrize(
    ("width", "largest"), [(1, 2), (2, 5), (3, 10**5), (4, 10**9), (64, 100)]
)
def test_rtree_returns_top_k_within_score_range(width, largest, same_label):
    points = generate_points(700, width, largest)
    queries = points.take(slice(40))
    scores = queries.vectors @ points.vectors.T
    min_scores = scores[:, 100]
    max_scores = scores[:, 100:103].max(axis=1) - (np.arange(40) < 9)
    result = RTree(points, 4, 3).search(queries, min_scores, max_scores, 6, same_label)
    is_eligible = (queries.labels[:, None] == points.labels) == same_label
    is_eligible &= (min_scores[:, None] <= scores) & (scores <= max_scores[:, None])
    for query_idx, candidate_mask in enumerate(
        is_eligible & (queries.ids[:, None] != points.ids)
    ):
        expected = sorted(
            zip(-scores[query_idx, candidate_mask], points.ids[candidate_mask])
        )[:6]
        result_mask = result.query == query_idx
        assert (
            list(zip(-result.scores[result_mask], result.ids[result_mask])) == expected
        )


@pytest.mark.parametrize(
    "window", [(-(10**9), 10**9), (50_000, 60_000), (-(10**9), -200_000)]
)
def test_rtree_prunes_boxes_outside_range_or_below_kth_score(window):
    points = generate_points(50_000, 2, 1_000)
    min_scores, max_scores = (np.full(20, bound) for bound in window)
    result = RTree(points, 16, 8).search(
        points.take(slice(20)), min_scores, max_scores, 5, False
    )
    assert len(result.ids) > 90 and result.n_scored < 0.1 * 20 * len(points.ids)


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(2, 3, 0, 100, scale=2, shard_values=100)]
)
def test_handles_invalid_rows_ties_and_repeated_vectors_for_any_shard_count(
    spark, mining
):
    rng = random.Random(0)
    vectors = [[rng.uniform(-1, 1) for _ in range(3)] for _ in range(160)] + [
        [0.5] * 3
    ] * 80
    vectors += [
        [],
        [0.9],
        [0.0] * 3,
        [0.1] * 5,
        None,
        [None],
        [math.nan],
        [1, -math.inf],
    ] * 5
    rng.shuffle(vectors)
    rows = [(i - 20, vector, rng.choice("aaabc")) for i, vector in enumerate(vectors)]
    rows += [
        *rows[:30],
        (None, [1.0] * 3, "a"),
        (400, [1.0] * 3, None),
        (405, [1.0] * 3, "alone"),
    ]
    conflicting_cols = (
        "score rank window windows vector row tile shard is_anchor anchor_id x".split()
    )
    df = create_local_df(spark, rows, EMBEDDING_SCHEMA).selectExpr(
        "*", *(f"'?' AS {c}" for c in conflicting_cols)
    )
    actual = mine_hard_negatives(df, "vec_id % 5 = 0", mining).collect()
    expected = sorted(
        brute_force_negatives(rows, lambda vec_id: vec_id % 5 == 0, mining)
    )
    assert sorted(actual) == expected and len(expected) > 200


def test_deduplicates_rows_by_id(spark):
    rows = [(1, [1.0], "a"), (2, [1.0], "a"), (3, [0.75], "b"), (3, [0.5], "b")]
    triplets_df = mine_hard_negatives(
        create_local_df(spark, rows, EMBEDDING_SCHEMA), "vec_id = 1"
    )
    assert triplets_df.collect() == [(1, 2, 1, 3, 256 * 256, 256 * 128)]


def test_empty_input_returns_no_rows_and_score_overflow_raises(spark):
    assert (
        mine_hard_negatives(create_local_df(spark, [], EMBEDDING_SCHEMA)).collect()
        == []
    )
    with pytest.raises(ValueError, match="64-bit"):
        mine_hard_negatives(
            create_local_df(spark, [(1, [-1e300], "a")], EMBEDDING_SCHEMA)
        )


def test_training_triplets_on_sample_data(spark, large_dir):
    triplets_df = jobs.training_triplets(spark, large_dir)
    assert not re.search("Broadcast|Cartesian", get_executed_plan(triplets_df))
    assert_matches_sql(triplets_df, large_dir, jobs_sql.TRAINING_TRIPLETS)
