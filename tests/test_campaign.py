"""Test the campaign pipeline: full runs, resuming, changed inputs and standalone stages."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from liftline.models.search import SEARCH_SPACE
from liftline.models.tlearner import TLearnerModel
from liftline.plans import campaign, outputs, scoring, targeting, training
from liftline.plans.campaign import CAMPAIGN_STAGES, CampaignRunner
from liftline.plans.scoring_sql import CONTACT_LIST
from liftline.plans.training_sql import DESIGN_MATRIX
from liftline.schema import ARMS, NUMERIC_INPUTS
from liftline.sources.tables import get_table_path
from liftline.sources.workspace import Workspace
from tests import awkward_data, by_hand
from tests.support import FAST_LEARNERS, assert_same_rows, read_csv_rows, query_duckdb


def make_fast_campaign(data_dir, out):
    return CampaignRunner(data_dir, out, FAST_LEARNERS, search_seconds=0)


@pytest.fixture(scope="module")
def finished(spark, sample_dir, tmp_path_factory):
    out = Workspace.open(spark, str(tmp_path_factory.mktemp("campaign")))
    return out, sorted(make_fast_campaign(sample_dir, out).run().collect())


def test_contact_list_covers_cohort_in_rank_order(finished, sample_dir):
    _, contacts = finished
    columns = "client_id, ltv_proxy, ltv_cluster, uplift_score IS NULL"
    expected = query_duckdb(sample_dir, f"SELECT {columns} FROM ({CONTACT_LIST})")
    actual = [(*row[:3], row.uplift_score is None) for row in contacts]
    assert_same_rows(actual, [tuple(row.values()) for row in expected])
    ranked = sorted(
        contacts, key=lambda c: (c.uplift_score is None, -(c.uplift_score or 0))
    )
    assert [row.score_rank for row in ranked] == list(range(1, len(contacts) + 1))
    for row in contacts:
        assert (row.recommendation == "Include") == ((row.uplift_score or 0) > 0)


def test_every_stage_writes_its_outputs(finished):
    out, _ = finished
    for table in (
        outputs.VALIDATION_PREDICTIONS,
        outputs.IMPORTANCE_CSV,
        outputs.SWEEP_CSV,
    ):
        assert out.has_table(table)
    assert len(list(Path(out.path("reports")).glob("*.md"))) == 7
    comparison = Path(out.path(outputs.COMPARISON_REPORT)).read_text(encoding="utf-8")
    assert comparison.count("| automl |") == 1 and "trial_aucs" in comparison


def test_saved_bundle_reproduces_contact_list(spark, finished, sample_dir):
    out, contacts = finished
    rescored = scoring.contact_list(
        spark, sample_dir, bundle_dir=out.path(outputs.BUNDLE)
    )
    assert sorted(rescored.collect()) == contacts


def test_rerun_skips_completed_stages(finished, sample_dir, monkeypatch):
    out, contacts = finished
    monkeypatch.setattr(CampaignRunner, "run_stage", pytest.fail)
    assert sorted(make_fast_campaign(sample_dir, out).run().collect()) == contacts


def test_changed_inputs_or_config_rerun_all_stages(
    spark, small_dir, tmp_path, out, monkeypatch
):
    executed_stages, failing_stages = [], []

    def fake_run_stage(_, name):
        if name in failing_stages:
            raise OSError(failing_stages.pop())
        executed_stages.append(name)

    def run_and_list_stages(runner):
        executed_stages.clear()
        runner.run()
        return tuple(executed_stages)

    monkeypatch.setattr(CampaignRunner, "run_stage", fake_run_stage)
    out.write_csv(outputs.CONTACT_CSV, spark.range(1))
    baseline = make_fast_campaign(
        awkward_data.write_data_dir(tmp_path / "data", {}), out
    )
    assert (run_and_list_stages(baseline), run_and_list_stages(baseline)) == (
        CAMPAIGN_STAGES,
        (),
    )
    changes = [
        {"data_dir": small_dir},
        {"learners": FAST_LEARNERS[1:]},
        {"search_seconds": 1},
    ]
    for change in changes:
        assert (
            run_and_list_stages(replace(baseline, **change))
            == CAMPAIGN_STAGES
            == run_and_list_stages(baseline)
        )

    cohort_path = Path(get_table_path(baseline.data_dir, "uplift_test"))
    awkward_data.write_table(cohort_path, "uplift_test", [{"client_id": "newcomer"}])
    assert run_and_list_stages(baseline) == CAMPAIGN_STAGES

    baseline.run_alone("budget_sweep")
    assert run_and_list_stages(baseline) == CAMPAIGN_STAGES

    failing_stages.append(CAMPAIGN_STAGES[0])
    with pytest.raises(OSError):
        replace(baseline, data_dir=small_dir).run()
    assert run_and_list_stages(baseline) == CAMPAIGN_STAGES


def test_resumed_run_matches_uninterrupted_run(finished, sample_dir, out, monkeypatch):
    def simulate_failure(*_):
        raise OSError("stopped")

    for module, function_name in (
        (training, "upsert_board"),
        (targeting, "store_budget_sweep"),
    ):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(module, function_name, simulate_failure)
            make_fast_campaign(sample_dir, out).run()
        monkeypatch.setattr(training, "compare_models", pytest.fail)
    assert sorted(make_fast_campaign(sample_dir, out).run().collect()) == finished[1]


def test_stages_run_standalone_and_only_first_reads_purchases(
    spark, awkward_dir, tmp_path, out
):
    for name in ("uplift_train", "uplift_test"):
        shutil.copy(get_table_path(awkward_dir, name), tmp_path)
    for name in campaign.CORE_STAGES:
        data_dir = awkward_dir if name == "customer_features" else str(tmp_path)
        make_fast_campaign(data_dir, Workspace(spark.newSession(), out.root)).run_alone(
            name
        )

    rows = campaign.read_campaign_results(out).collect()
    columns = "client_id, treatment_flg, target"
    labels = query_duckdb(awkward_dir, f"SELECT {columns} FROM ({DESIGN_MATRIX})")
    assert_same_rows([row[:3] for row in rows], [tuple(row.values()) for row in labels])
    assert len({row.algo for row in rows}) == 1
    assert {row[5:] for row in rows if row.split == "train"} == {(None,) * 6}
    validation = [row for row in rows if row.split == "validation"]
    for sweep_row in read_csv_rows(out.path(outputs.SWEEP_CSV)):
        selected = [
            row for row in validation if row.budget_pct <= int(sweep_row["budget_pct"])
        ]
        top_ranked = by_hand.rank_outcomes(validation)[: int(sweep_row["n_selected"])]
        assert by_hand.rank_outcomes(selected) == top_ranked
        gains = [
            row.budget_gain
            for row in selected
            if row.budget_pct == int(sweep_row["budget_pct"])
        ]
        assert gains == pytest.approx([by_hand.gain(top_ranked)] * len(gains))
    examples = Path(out.path(outputs.EXAMPLE_REPORT)).read_text(encoding="utf-8")
    assert examples.count("creases uplift") == 15
    assert {len(row.top_features) for row in validation} == {5}
    assert read_csv_rows(out.path(outputs.IMPORTANCE_CSV))[0]["n_customers"] == str(
        len(validation)
    )
    assert len(read_csv_rows(out.path(outputs.CONTACT_CSV))) == len(
        awkward_data.generate_tables()["uplift_test"]
    )


def test_search_stage_handles_large_arm(spark, out, monkeypatch):
    for family in ("random_forest", "boosted_trees", "extra_trees"):
        monkeypatch.delitem(SEARCH_SPACE, family)
    # Synthetic cohort: 60,000 treated buyers and 400 rows for each other (arm, target) pair.
    cohort = spark.range(61_200).selectExpr(
        "string(id) AS client_id",
        "int(id >= 800) AS treatment_flg",
        "int(id < 400 OR id >= 1200) AS target",
        "'F' AS gender",
        *(f"0 AS {name}" for name in NUMERIC_INPUTS),
    )
    out.write_table(outputs.TRAIN_COHORT, cohort)
    make_fast_campaign("/nowhere", out).run_alone("automl_search")
    assert set(TLearnerModel.load(training.get_model_dir(out, "automl")).models) == set(
        ARMS
    )
