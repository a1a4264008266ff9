"""Test AUC, Qini and budget metrics against hand-computed values and brute-force references."""

import math
from collections import defaultdict

import numpy as np
import pytest

from liftline.operators import bootstrap, leaderboard, metrics
from liftline.plans import evaluation, inputs, outputs, targeting
from liftline.plans.evaluation_sql import BEST_MODEL_PREDICTIONS, PREDICTIONS
from liftline.schema import BUDGETS
from tests import by_hand
from tests.support import assert_same_rows, read_csv_rows, query_duckdb

SCHEMA = "client_id string, treatment_flg int, target int, p_treatment double, p_control double"
EIGHT_OUTCOMES = list(zip([1, 0, 1, 0, 1, 0, 1, 0], [1, 0, 1, 0, 0, 1, 1, 1]))


def create_ranked_predictions(spark, outcomes):
    rows = [(f"c{i}", *outcome, 1 / (i + 1), 0.5) for i, outcome in enumerate(outcomes)]
    return metrics.with_uplift(spark.createDataFrame(rows, SCHEMA))


def group_predictions_by_algo(data_dir):
    groups = defaultdict(list)
    for row in query_duckdb(data_dir, PREDICTIONS):
        groups[row["algo"]].append(row)
    return groups


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    cases = zip("abcd", [0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9])
    rows = [(client_id, 1, target, score, 0.0) for client_id, target, score in cases]
    scored_df = spark.createDataFrame(
        [*rows, ("e", 0, 1, 0.2, 0.2), ("f", None, 0, 1.0, 1.0)], SCHEMA
    )
    assert metrics.compute_arm_auc(scored_df).collect() == [(4, 1, 0.875, None)]


@pytest.mark.parametrize(
    ("outcomes", "n_bins", "gains", "area"),
    [
        (EIGHT_OUTCOMES, 4, [1, 2, 1, 1], 0.53125),
        (EIGHT_OUTCOMES, 20, [0, 1, 2, 2, 2, 1, 5 / 3, 1], 0.778646),
        ([(1, 1)], 20, [0], 0),
    ],
)
def test_qini_matches_hand_computed_values(spark, outcomes, n_bins, gains, area):
    scored_df = create_ranked_predictions(spark, outcomes)
    curve = sorted(metrics.qini_curve(scored_df, n_bins=n_bins).collect())
    assert [point.gain for point in curve] == pytest.approx(gains)
    actual = metrics.qini_coefficient(scored_df, n_bins=n_bins).first()
    assert actual == (len(outcomes), len(gains), pytest.approx(area, abs=1e-6))


def test_qini_is_invariant_to_positive_score_scaling(spark, small_dir):
    scored_df = inputs.load_holdout_predictions(spark, small_dir)
    rescaled_df = scored_df.withColumn("uplift_score", scored_df.uplift_score * 1024)
    original_qini, rescaled_qini = (
        metrics.qini_coefficient(df, ["algo"]) for df in (scored_df, rescaled_df)
    )
    assert set(original_qini.collect()) == set(rescaled_qini.collect())


@pytest.mark.parametrize("measure", [metrics.qini_curve, metrics.qini_coefficient])
@pytest.mark.parametrize("scores", [[], [0.5, None], [0.5, math.nan]])
def test_qini_rejects_missing_scores(spark, measure, scores):
    rows = [(f"c{i}", 1, 1, score, 0.1) for i, score in enumerate(scores)]
    with pytest.raises(ValueError, match="null or NaN" if scores else "no predictions"):
        measure(metrics.with_uplift(spark.createDataFrame(rows, SCHEMA)))


def test_best_model_selection_excludes_automl(spark, awkward_dir):
    scored_df = inputs.load_holdout_predictions(spark, awkward_dir).filter(
        "algo = 'automl'"
    )
    assert leaderboard.select_best_predictions(scored_df).collect() == []


@pytest.mark.parametrize("block_rows", [9, 1024])
def test_resampled_qini_matches_explicit_row_replication(
    spark, awkward_dir, monkeypatch, block_rows
):
    monkeypatch.setattr(bootstrap, "MIN_BLOCK_ROWS", block_rows)
    expected = []
    for algo, rows in group_predictions_by_algo(awkward_dir).items():
        outcomes = by_hand.rank_outcomes(rows)
        block_sizes = np.bincount(np.arange(len(rows)) // block_rows)
        resample_counts = np.hstack(
            [
                bootstrap.draw_resample_counts(5, i, 25, n)
                for i, n in enumerate(block_sizes)
            ]
        )
        for resample_id, counts in enumerate(resample_counts.tolist()):
            sample = [outcome for outcome, n in zip(outcomes, counts) for _ in range(n)]
            if sample:
                expected.append(
                    (
                        algo,
                        resample_id,
                        len(sample),
                        float(by_hand.compute_qini(sample)),
                    )
                )
    scored_df = inputs.load_holdout_predictions(spark, awkward_dir)
    actual_df = bootstrap.compute_resampled_qini(
        scored_df, ["algo"], n_resamples=25, n_bins=20, seed=5
    )
    assert_same_rows(actual_df.drop("n_points").collect(), expected)


def test_resample_counts_have_unit_mean_and_variance():
    counts = bootstrap.draw_resample_counts(
        seed=1, block=0, n_resamples=200, n_rows=5000
    )[1:]
    assert (counts.mean(), counts.var()) == pytest.approx((1, 1), abs=0.01)


def test_bootstrap_interval_matches_classic_resampling(spark, sample_dir):
    intervals = evaluation.qini_bootstrap(spark, sample_dir).collect()
    groups = group_predictions_by_algo(sample_dir)
    rng = np.random.default_rng(0)
    assert len(intervals) == len(groups)
    for row in intervals:
        outcomes = by_hand.rank_outcomes(groups[row.algo])
        resamples = np.sort(rng.integers(len(outcomes), size=(1000, len(outcomes))))
        estimates = [
            by_hand.compute_qini([outcomes[i] for i in indices])
            for indices in resamples.tolist()
        ]
        std = np.std(estimates)
        bounds = np.quantile(estimates, [0.025, 0.975])
        assert row.qini_coefficient == pytest.approx(by_hand.compute_qini(outcomes))
        assert row.qini_std == pytest.approx(std, rel=0.3)
        assert [row.qini_low, row.qini_high] == pytest.approx(bounds, abs=std)
    repartitioned_df = inputs.load_holdout_predictions(spark, sample_dir).repartition(5)
    assert set(bootstrap.bootstrap_qini(repartitioned_df, ["algo"]).collect()) == set(
        intervals
    )


def test_random_baseline_mean_is_proportional_to_audience_size(spark, sample_dir):
    groups = group_predictions_by_algo(sample_dir)
    baseline = targeting.random_baseline(spark, sample_dir).collect()
    assert len(baseline) == len(groups) * len(BUDGETS)
    for row in baseline:
        n, k = len(groups[row.algo]), row.n_selected
        total_gain = by_hand.gain(by_hand.rank_outcomes(groups[row.algo]))
        scale = (k - k * k / n) ** 0.5
        assert (k, row.n_draws) == (n * row.budget_pct // 100, 20)
        assert row.gain_mean == pytest.approx(
            total_gain * k / n, abs=0.7 * scale + 1e-9
        )
        assert 0.12 * scale <= row.gain_std <= 1.1 * scale + 1e-9


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_budget_sweep(spark, request, folder, out):
    data_dir = request.getfixturevalue(folder)
    outcomes = by_hand.rank_outcomes(query_duckdb(data_dir, BEST_MODEL_PREDICTIONS))
    sweep = sorted(targeting.budget_sweep(spark, data_dir, out.root).collect())
    audience_sizes = {budget: len(outcomes) * budget // 100 for budget in BUDGETS}
    expected = [
        (budget, k, by_hand.gain(outcomes[:k])) for budget, k in audience_sizes.items()
    ]
    assert_same_rows([row[:3] for row in sweep], expected)
    for _, _, model_gain, random_gain, _, improvement in sweep:
        is_defined = model_gain is not None and random_gain
        expected_improvement = (
            pytest.approx(100 * (model_gain - random_gain) / abs(random_gain))
            if is_defined
            else None
        )
        assert improvement == expected_improvement
    if outcomes:
        assert sweep[-1][3:5] == pytest.approx((by_hand.gain(outcomes), 0), abs=1e-9)
    exported = read_csv_rows(out.path(outputs.SWEEP_CSV))
    assert tuple(int(row["budget_pct"]) for row in exported) == BUDGETS


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_budget_cutoffs_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = group_predictions_by_algo(data_dir)
    cutoffs = sorted(targeting.approx_budget_cutoffs(spark, data_dir).collect())
    assert len(cutoffs) == len(groups) * len(BUDGETS)
    for algo, budget, n, cutoff, n_above, n_at_or_above in cutoffs:
        scores = np.array([row["uplift_score"] for row in groups[algo]])
        assert cutoff in scores and n == len(scores)
        assert (scores > cutoff).sum() == n_above <= (budget / 100 + 0.001) * n + 1
        assert (
            (scores >= cutoff).sum() == n_at_or_above >= (budget / 100 - 0.001) * n - 1
        )
    for row, next_row in zip(cutoffs, cutoffs[1:]):
        assert row.algo != next_row.algo or row.score_cutoff >= next_row.score_cutoff
