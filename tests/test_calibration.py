"""Test calibration against the max-min formula for isotonic regression."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from liftline.models.calibration import ArmCalibration
from liftline.plans import outputs, scoring
from liftline.runtime import create_local_df
from liftline.schema import ARMS
from liftline.sources.tables import read_table
from liftline.sources.versioned import get_latest_release
from tests.support import settings

SCORED_SCHEMA = "treatment_flg int, target int, p_treatment double, p_control double"


def reference_isotonic_fit(outcomes):
    """Fit isotonic regression to (score, target) pairs and return the calibration function."""
    scores, group_ids = np.unique([score for score, _ in outcomes], return_inverse=True)
    cum_positives = np.append(
        0, np.bincount(group_ids, [target for _, target in outcomes]).cumsum()
    )
    cum_counts = np.append(0, np.bincount(group_ids).cumsum())

    def compute_fitted_value(index):
        starts = np.s_[: index + 1, None]
        ends = np.s_[index + 1 :]
        return (
            (
                (cum_positives[ends] - cum_positives[starts])
                / (cum_counts[ends] - cum_counts[starts])
            )
            .min(axis=1)
            .max()
        )

    values = list(map(compute_fitted_value, range(len(scores))))
    return lambda score: (
        None if score is None else float(np.interp(score, scores, values))
    )


def apply_calibration(spark, model, scores):
    df = create_local_df(
        spark, [(None, None, score, score) for score in scores], SCORED_SCHEMA
    )
    return [row[4:] for row in model.transform(df).collect()]


def test_model_with_empty_arm_gives_expected_values_after_save_and_load(spark, out):
    rows = [
        (1, target, score, 0.9)
        for score, target in zip((0.1, 0.2, 0.3, 0.4), (0, 1, 0, 1))
    ]
    invalid_rows = [
        (1, None, 0.3, 0.3),
        (None, 1, 0.3, 0.3),
        (0, 1, 0.3, None),
        (1, 1, np.nan, 0.3),
    ]
    ArmCalibration().fit(
        create_local_df(spark, rows + invalid_rows, SCORED_SCHEMA)
    ).save(out.root)
    actual = apply_calibration(
        spark, PipelineModel.load(out.root), [0.0, 0.1, 0.2, 0.3, 0.35, 0.4, 1.0, None]
    )
    assert [row[0] for row in actual] == pytest.approx(
        [0, 0, 0.5, 0.5, 0.75, 1, 1, None]
    )
    assert {row[1:] for row in actual} == {(None, None, "Exclude")}


def test_handles_ties_and_monotonicity_violations_across_partitions(spark):
    rng = random.Random(0)
    scores = [
        rng.choice([0.5, round(rng.random(), 2), rng.random()]) for _ in range(1_200)
    ]
    rows = [
        (i % 2, int(rng.random() < abs(s - 0.3)), s, s) for i, s in enumerate(scores)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        model = ArmCalibration().fit(create_local_df(spark, rows, SCORED_SCHEMA))
    calibrators = [
        reference_isotonic_fit(
            [(s, y) for row_flag, y, s, _ in rows if row_flag == flag]
        )
        for flag in ARMS.values()
    ]
    for score, row in zip(scores, apply_calibration(spark, model, scores)):
        assert row[:2] == pytest.approx(
            [calibrate(score) for calibrate in calibrators], abs=1e-12
        )


def test_rounding_error_between_arms_gives_zero_uplift(spark):
    treated = [(1, int(n < 1), n / 100, 0.0) for n in range(3)]
    control = [(0, int(n < 33), 0.0, n / 100) for n in range(99)]
    model = ArmCalibration().fit(
        create_local_df(spark, treated + control, SCORED_SCHEMA)
    )
    assert {
        row[2:] for row in apply_calibration(spark, model, np.linspace(0, 1, 50))
    } == {(0, "Exclude")}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_cohort_scores_are_calibrated_to_experiment_response_rates(
    spark, request, out, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = scoring.calibrate_arm_probabilities(spark, data_dir, out.root).collect()
    contacts = scoring.contact_list(spark, data_dir)[
        "client_id", "p_treatment", "p_control"
    ]
    assert sorted(row[:3] for row in rows) == sorted(contacts.collect())
    members = scoring.score_members_from_bundle(spark, data_dir)
    labelled = members.join(
        read_table(spark, data_dir, "uplift_train"), "client_id"
    ).collect()
    valid_rows = [
        row for row in labelled if row.target in (0, 1) and row.uplift_score is not None
    ]
    for arm, flag in ARMS.items():
        calibrate = reference_isotonic_fit(
            [(r[f"p_{arm}"], r.target) for r in valid_rows if r.treatment_flg == flag]
        )
        expected = [calibrate(row[f"p_{arm}"]) for row in rows]
        assert [row[f"calibrated_{arm}"] for row in rows] == pytest.approx(expected)
    for *_, treated, control, uplift, recommendation in rows:
        assert uplift == (
            None if treated is None else pytest.approx(treated - control, abs=1e-9)
        )
        assert recommendation == ("Include" if (uplift or 0) > 0 else "Exclude")
    scorer = get_latest_release(out.folder(outputs.CALIBRATED_SCORER))
    assert list(Path(scorer.root).glob("stages/*/forest_trees"))


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert scoring.calibrate_arm_probabilities(spark, empty_dir).collect() == []
