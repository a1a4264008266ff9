"""Tests for random sampling: exact sizes, uniformity, independence and partition invariance."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean, pstdev

import pytest

from liftline.operators import sampling
from liftline.operators.targeting import compute_random_baseline
from liftline.plans import experiment, inputs
from liftline.schema import BUDGETS
from liftline.sources.tables import read_table
from tests import by_hand
from tests.support import assert_same_rows, query_duckdb


def create_cohort(spark, sizes):
    strata_df = spark.createDataFrame(
        [(*stratum, size) for stratum, size in sizes.items()],
        "treatment_flg int, target int, n int",
    )
    exploded_df = strata_df.selectExpr("*", "explode(sequence(1, n)) AS i")
    return exploded_df.selectExpr(
        "to_json(struct(*)) AS client_id", "treatment_flg", "target"
    )


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        (
            {(0, 0): 39_695, (0, 1): 60_363, (1, 0): 36_342, (1, 1): 63_639},
            [9_924, 15_091, 9_085, 15_910],
        ),
        (
            {(None, 0): 1, (1, None): 1, (1, 1): 1, (0, None): 1, (2, 0): 1},
            [0, 0, 1, 1, 0],
        ),
        ({(1, 1): 1}, [1]),
        ({}, []),
    ],
)
def test_split_allocates_quotas_by_largest_remainder(spark, sizes, quotas):
    split_df = sampling.stratified_split(create_cohort(spark, sizes))
    by_stratum = split_df.selectExpr("*", "int(split = 'validation') AS drawn").groupBy(
        "treatment_flg", "target", "stratum_rows", "validation_quota"
    )
    expected = {
        (*stratum, sizes[stratum], quota, quota)
        for stratum, quota in zip(sizes, quotas)
    }
    assert set(by_stratum.sum("drawn").collect()) == expected


def test_split_depends_on_seed_not_partitioning_or_id_order(spark, large_dir):
    def get_validation_ids(split_df):
        return {
            row.client_id for row in split_df.filter("split = 'validation'").collect()
        }

    cohort_df = read_table(spark, large_dir, "uplift_train")
    validation_ids = get_validation_ids(experiment.stratified_split(spark, large_dir))
    assert len(validation_ids) == math.ceil(cohort_df.count() / 4)
    assert (
        get_validation_ids(sampling.stratified_split(cohort_df.repartition(7)))
        == validation_ids
    )
    reseeded_ids = get_validation_ids(sampling.stratified_split(cohort_df, seed=1))
    assert len(reseeded_ids & validation_ids) / len(validation_ids) == pytest.approx(
        0.25, abs=0.04
    )
    assert fmean(client_id < "8" for client_id in validation_ids) == pytest.approx(
        0.5, abs=0.04
    )


def test_band_is_widened_when_it_misses_the_cutoff(spark, monkeypatch):
    customers_df = spark.range(400).selectExpr("string(id) AS client_id")
    monkeypatch.setattr(sampling, "_BAND_WIDTHS", (1_000,))
    full_sort_rows = set(
        sampling.sample_random_audiences(customers_df, [10, 50, 100], 30).collect()
    )
    monkeypatch.setattr(sampling, "_BAND_WIDTHS", (0, 0.5, 5))
    assert (
        set(sampling.sample_random_audiences(customers_df, [10, 50, 100], 30).collect())
        == full_sort_rows
    )


def test_histogram_and_band_methods_return_same_samples(spark, monkeypatch):
    def collect_samples():
        audiences_df = sampling.sample_random_audiences(cohort_df, [10, 50, 100], 3)
        return set(sampling.stratified_split(cohort_df).collect()), set(
            audiences_df.collect()
        )

    cohort_df = create_cohort(
        spark, {(0, 0): 1, (0, None): 30, (1, 0): 2_000, (1, 1): 45}
    )
    band_samples = collect_samples()
    monkeypatch.setattr(sampling, "_BAND_WIDTHS", ())
    monkeypatch.setattr(sampling, "_HISTOGRAM_BITS", 4)
    assert collect_samples() == band_samples


def test_large_training_set_can_be_resplit_with_same_seed(spark):
    cohort_df = create_cohort(spark, {(1, 0): 80_000, (1, 1): 1_600})
    train_df = (
        sampling.stratified_split(cohort_df)
        .filter("split = 'train'")
        .select(cohort_df.columns)
    )
    validation_df = sampling.stratified_split(train_df).filter("split = 'validation'")
    assert dict(validation_df.groupBy("target").count().collect()) == {
        0: 15_000,
        1: 300,
    }


def test_nested_draw_aggregates_are_independent_of_band_widths(spark, monkeypatch):
    def collect_totals(band_widths):
        monkeypatch.setattr(sampling, "_BAND_WIDTHS", band_widths)
        agg_exprs = {"n": "count(*)", "ids": "sum(client_id)"}
        return set(
            sampling.aggregate_random_audiences(
                customers_df, agg_exprs, n_draws=5
            ).collect()
        )

    customers_df = spark.range(30_000).toDF("client_id")
    full_sort_totals = collect_totals([10**6])
    assert collect_totals([0, 5]) == full_sort_totals and len(
        full_sort_totals
    ) == 5 * len(BUDGETS)
    assert all(row.n == row.n_selected for row in full_sort_totals)


def test_full_budget_skips_sampling(spark):
    no_client_id_df = spark.range(10)
    totals_df = sampling.aggregate_random_audiences(
        no_client_id_df, {"n": "count(*)"}, (), [100], n_draws=2
    )
    assert totals_df.collect() == [(100, 10, 1, 10), (100, 10, 2, 10)]


def test_raises_when_duplicate_ids_prevent_exact_sample_size(spark):
    with pytest.raises(ValueError, match="not unique"):
        sampling.sample_exact(spark.range(10).selectExpr("'same' AS client_id"), 3)


def test_folds_are_balanced_within_each_stratum(spark):
    cohort_df = create_cohort(spark, {(0, 0): 13, (0, 1): 2, (1, 0): 101, (1, 1): 44})
    fold_rows = sampling.assign_stratified_folds(cohort_df).collect()
    assert set(
        sampling.assign_stratified_folds(cohort_df.repartition(3)).collect()
    ) == set(fold_rows)
    counts = Counter(row[1:] for row in fold_rows)
    for stratum in {row[1:3] for row in fold_rows}:
        fold_sizes = [counts[(*stratum, fold)] for fold in range(1, 6)]
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_sample_has_exact_size_and_is_uniform(spark, large_dir):
    population = sorted(
        row[0] for row in inputs.load_holdout_customers(spark, large_dir).collect()
    )
    sample = experiment.validation_sample(spark, large_dir).collect()
    sampled_ids = {row.client_id for row in sample}
    assert len(sample) == len(sampled_ids) == 5000 and sampled_ids < set(population)
    assert {row.n_population for row in sample} == {len(population)}
    median_id = population[len(population) // 2]
    assert fmean(client_id < median_id for client_id in sampled_ids) == pytest.approx(
        0.5, abs=0.04
    )
    resampled_df = sampling.sample_exact(
        inputs.load_holdout_customers(spark, large_dir).repartition(5)
    )
    assert set(resampled_df.collect()) == set(sample)


def test_small_population_is_sampled_in_full(spark, awkward_dir):
    sample_df = experiment.validation_sample(spark, awkward_dir).select("client_id")
    assert_same_rows(
        sample_df.collect(), inputs.load_holdout_customers(spark, awkward_dir).collect()
    )


def test_random_audiences_have_exact_sizes_and_are_independent(spark, sample_dir):
    n = inputs.load_holdout_customers(spark, sample_dir).count()
    rows = experiment.random_selections(spark, sample_dir).collect()
    audiences = defaultdict(set)
    for row in rows:
        assert row.n_selected == n * row.budget_pct // 100
        audiences[row.budget_pct, row.draw].add(row.client_id)
    expected_sizes = {
        (budget, draw): n * budget // 100 for budget in BUDGETS for draw in range(1, 21)
    }
    assert {
        key: len(client_ids) for key, client_ids in audiences.items()
    } == expected_sizes
    assert len(rows) == sum(expected_sizes.values())
    for a, b in combinations(audiences.values(), 2):
        expected_overlap = len(a) * len(b) / n
        assert abs(len(a & b) - expected_overlap) <= 3 + 6 * math.sqrt(expected_overlap)


def test_random_baseline_matches_sampled_audiences(spark, awkward_dir):
    scores_df = inputs.load_holdout_predictions(spark, awkward_dir)
    scores_df = scores_df.filter("lower(algo) LIKE 'random_forest%'")
    outcomes = {
        (row["algo"], row["client_id"]): (row["treatment_flg"], row["target"])
        for row in query_duckdb(awkward_dir, "FROM holdout_scores")
    }
    expected = []
    for algo, n in scores_df.groupBy("algo").count().collect():
        outcomes_by_draw = defaultdict(list)
        for row in sampling.sample_random_audiences(
            scores_df[scores_df.algo == algo], nested=True
        ).collect():
            outcomes_by_draw[row.budget_pct, row.draw].append(
                outcomes[algo, row.client_id]
            )
        for budget in BUDGETS:
            gains = [
                by_hand.gain(outcomes_by_draw[budget, draw]) for draw in range(1, 21)
            ]
            gains = [gain for gain in gains if gain is not None]
            mean_and_std = (fmean(gains), pstdev(gains)) if gains else (None, None)
            expected.append(
                (algo, budget, n * budget // 100, len(gains), *mean_and_std)
            )
    assert_same_rows(compute_random_baseline(scores_df, ["algo"]).collect(), expected)


def test_empty_population_returns_empty_samples(spark, empty_dir):
    assert experiment.random_selections(spark, empty_dir).collect() == []
    assert experiment.validation_sample(spark, empty_dir).collect() == []
