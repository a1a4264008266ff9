"""Tests for model training using validation data, a reference solver and save/load round trips."""

import json
import math
from functools import partial
from pathlib import Path
from statistics import fmean
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel

from liftline.models import search, tlearner
from liftline.models.encoding import FeatureEncoding
from liftline.models.forests import ForestPair
from liftline.models.learners import get_default_learner
from liftline.models.tlearner import TLearner, TLearnerModel
from liftline.operators.sampling import stratified_split
from liftline.plans import evaluation, inputs, outputs, training
from liftline.plans.training_sql import DESIGN_MATRIX
from liftline.runtime import create_local_df, materialize
from liftline.sources.workspace import Workspace
from tests import by_hand
from tests.support import (
    FAST_LEARNERS,
    assert_same_rows,
    run_concurrently,
    query_duckdb,
)

DESIGN_SCHEMA = (
    "client_id string, treatment_flg int, target int, features array<double>"
)
STANDARD_JOBS = ("tlearner_logistic", "tlearner_forest", "tlearner_boosted")
THREE_FEATURE_ENCODING = FeatureEncoding((), ("persuadable", "loyalty", "noise"))


@pytest.fixture(scope="module")
def planted(spark):
    """Return a synthetic experiment with a treatment effect of 0.4 for persuadable customers."""
    rng = np.random.default_rng(0)
    rows = []
    for i in range(2400):
        flag = i % 2
        features = [float(rng.integers(2)), rng.random(), rng.normal(0, 1000)]
        purchase_prob = 0.05 + 0.5 * features[1] + 0.4 * flag * features[0]
        rows.append((f"c{i}", flag, int(rng.random() < purchase_prob), features))
    return materialize(stratified_split(create_local_df(spark, rows, DESIGN_SCHEMA)))


def assert_fits_well(rows, min_auc):
    validation_rows = [row for row in rows if row.split == "validation"]
    assert len(validation_rows) == math.ceil(len(rows) / 4)
    assert fmean(by_hand.auc(validation_rows, flag) for flag in (0, 1)) > min_auc
    for flag, score_col in enumerate(["p_control", "p_treatment"]):
        assert all(0 <= row[score_col] <= 1 for row in rows)
        arm_train_rows = [
            row for row in rows if (row.split, row.treatment_flg) == ("train", flag)
        ]
        assert fmean(
            row[score_col] - row.target for row in arm_train_rows
        ) == pytest.approx(0, abs=0.03)


@pytest.mark.parametrize("learner", FAST_LEARNERS, ids=lambda learner: learner.family)
def test_recovers_synthetic_effect_reproducibly(planted, out, learner):
    train_df = planted.filter("split = 'train'")
    model = TLearner(learner, THREE_FEATURE_ENCODING).fit(train_df)
    scored_rows = model.transform(planted).collect()
    assert_fits_well(scored_rows, min_auc=0.65)
    validation_rows = [row for row in scored_rows if row.split == "validation"]
    for persuadable, effect in enumerate([0, 0.4]):
        uplifts = [
            row.uplift_score
            for row in validation_rows
            if row.features[0] == persuadable
        ]
        assert fmean(uplifts) == pytest.approx(effect, abs=0.12)

    TLearner(learner, THREE_FEATURE_ENCODING).fit(train_df.repartition(5)).save(out)
    reloaded_model = TLearnerModel.load(out)
    assert reloaded_model.encoding == THREE_FEATURE_ENCODING
    assert_same_rows(reloaded_model.transform(planted).collect(), scored_rows)


def test_saved_forests_match_fitted_scores_and_reference_shap_values(planted, out):
    model = TLearner(FAST_LEARNERS[1], THREE_FEATURE_ENCODING).fit(planted)
    model.save(out)
    trees_df, encoding = tlearner.load_saved_trees(out)
    explained_df = ForestPair.from_table(trees_df, encoding).explain_encoded(planted)
    score_cols = ["client_id", "p_treatment", "p_control"]
    expected_df = model.transform(planted).select(score_cols)
    assert_same_rows(explained_df.select(score_cols).collect(), expected_df.collect())
    control_forest = [
        tree.asDict(True)["nodes"]
        for tree in trees_df.filter("arm = 'control'").collect()
    ]
    for row in explained_df.take(5):
        expected_shap = by_hand.shapley(
            control_forest, dict(zip(encoding.feature_names, row.features))
        )
        assert row.shap_control == pytest.approx(
            list(expected_shap.values()), abs=1e-12
        )


def test_compare_models_scores_forests_in_batches_and_matches_mllib_exactly(
    spark, planted, out
):
    out.write_table(
        outputs.EXCLUDED_ROWS,
        create_local_df(spark, [("age",)], "offending_column string"),
    )
    row_wise_error = AssertionError("the forests were scored row by row")
    with patch.object(
        RandomForestRegressionModel, "transform", side_effect=row_wise_error
    ):
        training.compare_models(
            out,
            training.EncodedDataset(planted, THREE_FEATURE_ENCODING),
            [FAST_LEARNERS[1]],
        )
    score_cols = ["client_id", "p_treatment", "p_control", "uplift_score"]
    predictions = (
        out.read_table(outputs.VALIDATION_PREDICTIONS).select(score_cols).collect()
    )
    mllib_model = TLearnerModel.load(training.get_model_dir(out, "random_forest"))
    expected = (
        mllib_model.transform(planted.filter("split = 'validation'"))
        .select(score_cols)
        .collect()
    )
    assert mllib_model.forests is None and len(predictions) == 600
    assert sorted(predictions) == sorted(expected)


def test_single_class_arm_cannot_be_trained(planted):
    single_class_control_df = planted.filter("treatment_flg = 1 OR target = 1")
    with pytest.raises(ValueError, match="both outcomes in arm: control$"):
        TLearner(get_default_learner("random_forest"), THREE_FEATURE_ENCODING).fit(
            single_class_control_df
        )
    treatment, control = tlearner.fit_logistic_coefficients(
        single_class_control_df
    ).collect()
    assert None not in treatment and control.n_rows > 0 and set(control[2:]) == {None}


def test_unknown_algo_fails_fast(spark):
    with pytest.raises(ValueError, match="unknown algo 'crystal_ball'"):
        training.train_and_compare_models(spark, "/nowhere", algos=["crystal_ball"])


@pytest.mark.parametrize("folder", ["sample_dir", "small_dir", "awkward_dir"])
def test_logistic_objective_matches_reference_solver(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    for fit in training.logistic_coefficients(spark, data_dir).collect():
        flag = int(fit.arm == "treatment")
        rows = query_duckdb(
            data_dir, f"FROM ({DESIGN_MATRIX}) WHERE treatment_flg = {flag}"
        )
        x = np.array([[1.0, *row["features"]] for row in rows])
        y = np.array([row["target"] for row in rows])
        recomputed_objective = by_hand.logistic_objective(
            x, y, np.array([fit.intercept, *fit.weights])
        )
        min_objective = by_hand.logistic_objective(
            x, y, by_hand.fit_logistic_weights(x, y)
        )
        assert (fit.n_rows, fit.objective) == (
            len(rows),
            pytest.approx(recomputed_objective, rel=1e-9),
        )
        assert min_objective - 1e-9 <= fit.objective <= min_objective * 1.001
        assert 1 <= fit.n_iterations <= 1000


@pytest.mark.parametrize("scale", [1e3, 1e6])
def test_logistic_fit_converges_with_extreme_outlier(spark, scale):
    rng = np.random.default_rng(1)
    visits = rng.poisson(6, 2000)
    x = np.column_stack(
        [np.ones(2000), visits, 500 * visits + rng.normal(0, 300, 2000)]
    )
    y = (rng.random(2000) < 0.1 + visits / 20).astype(int)
    x[0, 1:] *= scale
    rows = [(f"c{i}", 1, int(y[i]), x[i, 1:].tolist()) for i in range(2000)]
    fit = tlearner.fit_logistic_coefficients(
        create_local_df(spark, rows, DESIGN_SCHEMA)
    ).first()
    coefficients = np.array([fit.intercept, *fit.weights])
    assert fit.n_iterations < 50
    assert fit.objective == pytest.approx(
        by_hand.logistic_objective(x, y, coefficients)
    )
    for perturbation in rng.normal(1, 1e-3, (200, 3)):
        assert (
            by_hand.logistic_objective(x, y, coefficients * perturbation)
            >= fit.objective - 1e-6
        )


def test_search_tries_every_family_with_zero_time_budget(planted):
    result = search.tune_arm_model(tlearner.filter_arm(planted, "treatment"), seconds=0)
    assert [trial.learner.family for trial in result.trials] == list(
        search.SEARCH_SPACE
    )
    assert result.n_rows == 1200


def test_search_hill_climbs_to_better_hyperparameters(planted):
    search_space = {"l1_logistic": {"C": (1e-6, 1e-5, 1e-4, 1.0, 2.0)}}
    result = search.tune_arm_model(
        tlearner.filter_arm(planted, "treatment"), space=search_space
    )
    assert [trial.learner.settings["C"] for trial in result.trials] == [
        1e-4,
        1.0,
        1e-5,
        2.0,
    ]
    assert result.best.auc == max(trial.auc for trial in result.trials) > 0.7


def test_tree_search_continues_while_auc_improves(spark):
    # The synthetic target is the OR of four binary features, so each tree level captures one more.
    features = np.random.default_rng(2).random((1_200, 4)) < 0.2
    rows = [
        (f"c{i}", 1, int(x.any()), (1.0 * x).tolist()) for i, x in enumerate(features)
    ]
    param_grid = {
        "maxDepth": (0, 1, 2, 3, 4),
        "numTrees": (1, 2, 3),
        "minInstancesPerNode": (1, 2, 3),
        "featureSubsetStrategy": ("all",),
    }
    train_df = create_local_df(spark, rows, DESIGN_SCHEMA)
    result = search.tune_arm_model(train_df, space={"extra_trees": param_grid})
    assert (result.best.learner.settings["maxDepth"], result.best.auc) == (4, 1)
    assert len(result.trials) == 16


def test_folds_that_saturate_the_cluster_are_fitted_sequentially(planted, monkeypatch):
    model = TLearner(FAST_LEARNERS[0], THREE_FEATURE_ENCODING).fit(planted)
    active_fits, concurrency_levels = [], []

    def fake_fit(self, df):
        active_fits.append(self)
        concurrency_levels.append(len(active_fits))
        df.count()
        active_fits.remove(self)
        return model

    monkeypatch.setattr(TLearner, "_fit", fake_fit)
    monkeypatch.setattr("liftline.models.learners._MAX_PARTITION_ROWS", 1)
    folds_df = training.cross_validate(
        training.EncodedDataset(planted, THREE_FEATURE_ENCODING), FAST_LEARNERS[1]
    )
    assert concurrency_levels == [1] * 5
    assert [row.n_validation for row in folds_df.collect()] == [480] * 5


@pytest.fixture(scope="module")
def search_out(spark, tmp_path_factory):
    return Workspace.open(spark, str(tmp_path_factory.mktemp("search")))


@pytest.fixture(scope="module")
def board_log():
    with patch.object(evaluation, "logger") as mock_logger:
        yield mock_logger


@pytest.fixture(scope="module")
def trained(spark, sample_dir, search_out, board_log):
    """Run each training job with defaults on the sample data and return futures of its rows."""

    def run_job(job_name):
        out_dir = search_out.root if job_name == "automl_search" else None
        return getattr(training, job_name)(spark, sample_dir, out_dir).collect()

    job_names = [
        *STANDARD_JOBS,
        "explain_trained_forest",
        "automl_search",
        "cross_validated_forest",
    ]
    return run_concurrently(
        spark, {job_name: partial(run_job, job_name) for job_name in job_names}
    )


@pytest.mark.slow
@pytest.mark.parametrize("name", STANDARD_JOBS)
def test_standard_learners_on_sample_data(trained, sample_dir, name):
    rows = trained[name].result()
    labels = query_duckdb(
        sample_dir, f"SELECT client_id, treatment_flg, target FROM ({DESIGN_MATRIX})"
    )
    assert_same_rows([row[:3] for row in rows], [tuple(row.values()) for row in labels])
    assert_fits_well(rows, min_auc=0.55)


@pytest.mark.slow
def test_trained_forest_shap_values_and_base_sum_to_prediction(trained):
    rows = trained["explain_trained_forest"].result()
    assert_fits_well(rows, min_auc=0.55)
    for row in rows:
        for arm in ("treatment", "control"):
            shap_values = row[f"shap_{arm}"]
            assert (shap_values is None) == (row.split == "train")
            if shap_values:
                assert row[f"base_{arm}"] + sum(shap_values) == pytest.approx(
                    row[f"p_{arm}"], abs=1e-9
                )


@pytest.mark.slow
def test_search_on_sample_data_succeeds_without_model_comparison(
    trained, search_out, board_log
):
    arm_results = trained["automl_search"].result()
    out = search_out
    assert "no model comparison" in board_log.warning.call_args.args[0]
    assert not out.has(outputs.COMPARISON_REPORT)
    assert [row.arm for row in arm_results] == ["treatment", "control"]
    for row in arm_results:
        assert len(row.trial_aucs) >= 4 and row.search_auc == max(row.trial_aucs)
        assert set(json.loads(row.settings)) == set(search.SEARCH_SPACE[row.family])
    saved_model = TLearnerModel.load(training.get_model_dir(out, "automl"))
    scored_rows = (
        saved_model.transform(training.load_split(out).rows)
        .filter("split != 'train'")
        .collect()
    )
    aucs = [by_hand.auc(scored_rows, flag) for flag in (1, 0)]
    assert [row.validation_auc for row in arm_results] == pytest.approx(aucs) and fmean(
        aucs
    ) > 0.55


@pytest.mark.slow
def test_cross_validation_uses_every_row_once(trained, sample_dir):
    folds = sorted(trained["cross_validated_forest"].result())
    n_rows = len(query_duckdb(sample_dir, DESIGN_MATRIX))
    assert [row.fold for row in folds] == [1, 2, 3, 4, 5]
    assert sum(row.n_validation for row in folds) == n_rows
    assert {(row.n_rows, row.n_train + row.n_validation) for row in folds} == {
        (n_rows, n_rows)
    }
    assert fmean(row.auc_treatment + row.auc_control for row in folds) / 2 > 0.65


def test_stored_predictions_reproduce_best_model_metrics(spark, awkward_dir, out):
    dataset = training.create_and_save_split(
        out, materialize(inputs.load_labelled_inputs(spark, awkward_dir))
    )
    leaderboard = training.compare_models(out, dataset, FAST_LEARNERS).collect()
    (best,) = [row for row in leaderboard if row.is_best]
    assert len(leaderboard) == 3 and best.qini_coefficient == max(
        row.qini_coefficient for row in leaderboard
    )
    predictions = out.read_table(outputs.VALIDATION_PREDICTIONS).collect()
    expected_metrics = (
        len(predictions),
        by_hand.auc(predictions, 1),
        by_hand.auc(predictions, 0),
        by_hand.compute_qini(by_hand.rank_outcomes(predictions)),
        fmean(row.uplift_score for row in predictions),
    )
    assert best[2:7] == pytest.approx(expected_metrics)
    report = Path(out.path(outputs.COMPARISON_REPORT)).read_text(encoding="utf-8")
    qini_in_report_order = [
        row.qini_coefficient
        for row in sorted(leaderboard, key=lambda row: report.index(row.algo))
    ]
    assert qini_in_report_order == sorted(qini_in_report_order, reverse=True)
