"""Test the training jobs with default settings on over 9,000 labelled rows, sharing one run."""

import json
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest

from liftline.models.tlearner import TLearnerModel
from liftline.plans import campaign, evaluation, outputs, training
from liftline.plans.experiment_sql import RESPONSE_RATES
from liftline.schema import ARMS
from liftline.sources.workspace import Workspace
from tests import by_hand
from tests.support import run_concurrently, query_duckdb

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def out(spark, tmp_path_factory):
    return Workspace.open(spark, str(tmp_path_factory.mktemp("full_size")))


@pytest.fixture(scope="module", autouse=True)
def runs(spark, large_dir, out):
    calls = {
        "campaign": lambda: campaign.campaign_end_to_end(
            spark, large_dir, out.root
        ).collect(),
        "stages": lambda: campaign.stages_from_stored_outputs(
            spark, large_dir
        ).collect(),
        "folds": lambda: training.cross_validated_forest(spark, large_dir).collect(),
    }
    return {
        name: future.result() for name, future in run_concurrently(spark, calls).items()
    }


def test_every_leaderboard_model_meets_auc_and_qini_thresholds(out):
    design_df = training.load_split(out).rows
    leaderboard = evaluation.get_leaderboard_table(out).read().collect()
    assert design_df.count() >= 9_000 and len(leaderboard) == 4
    for row in leaderboard:
        model = TLearnerModel.load(training.get_model_dir(out, row.algo))
        scored = model.transform(design_df.filter("split = 'validation'")).collect()
        aucs = [by_hand.auc(scored, flag) for flag in ARMS.values()]
        qini = by_hand.compute_qini(by_hand.rank_outcomes(scored))
        assert (
            row[1:4] == pytest.approx((*aucs, qini)) and fmean(aucs) > 0.7 and qini > 0
        )


@pytest.mark.parametrize(
    ("algo", "expected"),
    [
        (
            "random_forest",
            {
                "numTrees": 300,
                "maxDepth": 8,
                "minInstancesPerNode": 50,
                "featureSubsetStrategy": "sqrt",
                "bootstrap": True,
                "seed": 42,
            },
        ),
        (
            "boosted_trees",
            {
                "maxIter": 300,
                "maxDepth": 4,
                "stepSize": 0.05,
                "subsamplingRate": 0.8,
                "featureSubsetStrategy": "0.8",
                "seed": 42,
            },
        ),
    ],
)
def test_saved_models_use_default_hyperparameters(out, algo, expected):
    for arm in ARMS:
        (metadata_file,) = Path(training.get_model_dir(out, algo).path(arm)).glob(
            "metadata/part-*"
        )
        assert (
            json.loads(metadata_file.read_text())["paramMap"].items()
            >= expected.items()
        )


def test_saved_logistic_models_minimise_reference_objective(out):
    model = TLearnerModel.load(training.get_model_dir(out, "logistic_regression"))
    for arm, flag in ARMS.items():
        arm_df = training.load_split(out).rows.filter(
            f"split = 'train' AND treatment_flg = {flag}"
        )
        matrix = np.array([[row.target, 1, *row.features] for row in arm_df.collect()])
        x, y = matrix[:, 1:], matrix[:, 0]
        minimum = by_hand.logistic_objective(x, y, by_hand.fit_logistic_weights(x, y))
        assert model.models[arm].getOrDefault("objective") == pytest.approx(
            minimum, rel=1e-6
        )


def test_contact_list_scores_are_consistent_with_experiment(runs, large_dir, out):
    (rates,) = query_duckdb(large_dir, RESPONSE_RATES)
    scored = [row for row in runs["campaign"] if row.uplift_score is not None]
    for score_col, rate_col in (
        ("p_treatment", "rate_treated"),
        ("p_control", "rate_control"),
    ):
        assert fmean(row[score_col] for row in scored) == pytest.approx(
            rates[rate_col], abs=0.03
        )
    has_redeemed = dict(
        out.read_table(outputs.TEST_COHORT)["client_id", "has_redeemed"].collect()
    )
    non_redeemer_uplift, redeemer_uplift = (
        fmean(row.uplift_score for row in scored if has_redeemed[row.client_id] == flag)
        for flag in (0, 1)
    )
    assert redeemer_uplift > non_redeemer_uplift


def test_best_model_from_standalone_stages_meets_auc_and_qini_thresholds(runs, out):
    validation = [row for row in runs["stages"] if row.split == "validation"]
    assert len(runs["stages"]) == training.load_split(out).rows.count()
    assert fmean(by_hand.auc(validation, flag) for flag in ARMS.values()) > 0.7
    assert by_hand.compute_qini(by_hand.rank_outcomes(validation)) > 0
    assert {len(row.top_features) for row in validation} == {5}


def test_every_fold_meets_auc_and_qini_thresholds(runs):
    assert len(runs["folds"]) == 5
    for fold in runs["folds"]:
        assert fold.auc_treatment + fold.auc_control > 1.4 and fold.qini_coefficient > 0
