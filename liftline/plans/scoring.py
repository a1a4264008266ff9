"""Batch scoring with the deployed forests: the contact list and related outputs.

Jobs given a ``bundle_dir`` use the bundle saved there instead of the forests in ``data_dir``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from liftline.functions.expressions import with_columns
from liftline.models.bundle import Bundle, publish_bundle
from liftline.models.calibration import ArmCalibration
from liftline.models.encoding import FeatureEncoding
from liftline.models.forests import ForestPair
from liftline.operators import targeting
from liftline.operators.combine import union_shards
from liftline.operators.features import Snapshot, build_snapshot_inputs
from liftline.operators.members import join_members
from liftline.operators.ranking import sort_by_uplift
from liftline.operators.receipts import compute_leakage_cutoff
from liftline.operators.tiers import DEPLOYED_THRESHOLDS, with_tiers
from liftline.plans import inputs, outputs
from liftline.runtime import map_parallel, materialize, run_parallel
from liftline.schema import ARMS
from liftline.sources.tables import PURCHASE_SHARDS, read_table, read_tables
from liftline.sources.versioned import publish_release
from liftline.sources.workspace import Workspace

CONTACT_SCHEMA = (
    "client_id string, ltv_proxy double, ltv_cluster string, p_treatment double, p_control double,"
    " uplift_score double, recommendation string, score_rank long"
)

_SCORE_COLUMNS = ("p_treatment", "p_control", "uplift_score", "recommendation")


def contact_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Score the unlabelled cohort, then export the ranked contact list and a summary report."""
    forests, cohort = inputs.load_forests_and_customers(
        spark, data_dir, bundle_dir, inputs.unlabelled_inputs
    )
    return write_contact_list(Workspace.open(spark, out_dir), forests, cohort)


def recommended_tier_mix(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Return the distribution of customers recommended for contact across value tiers."""
    forests, cohort = inputs.load_forests_and_customers(
        spark, data_dir, bundle_dir, inputs.unlabelled_inputs
    )
    return targeting.count_recommendations_by_tier(forests.score(cohort))


def contact_list_changes(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """List the customers whose recommendation or tier changes when the delta shard is added."""
    members, products, *shards = read_tables(
        spark, data_dir, "loyalty_members", "products", *PURCHASE_SHARDS
    )
    snapshots = {
        n: Snapshot(compute_leakage_cutoff(union_shards(shards[:n])), n_shards=n)
        for n in (1, 2)
    }
    bundle, snapshot_inputs = run_parallel(
        spark,
        lambda: inputs.load_deployed_bundle(spark, data_dir, bundle_dir),
        lambda: build_snapshot_inputs(members, shards, products, snapshots),
    )
    cohort = read_table(spark, data_dir, "uplift_test")

    def score_snapshot(snapshot_id: int) -> DataFrame:
        tiered = with_tiers(snapshot_inputs.filter(f"snapshot = {snapshot_id}"))
        return materialize(
            _score_cohort(bundle.forests, tiered.join(cohort, "client_id", "semi"))
        )

    return targeting.find_changed_decisions(
        *map_parallel(spark, score_snapshot, snapshots)
    )


def score_members_from_bundle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the deployed models as a bundle, reload it, and score and tier all members."""
    folder = Workspace.open(spark, out_dir).folder(outputs.BUNDLE)
    bundle, members = run_parallel(
        spark,
        lambda: deploy_forests(folder, data_dir),
        lambda: inputs.member_inputs(spark, data_dir),
    )
    return bundle.transform(members).select(
        "client_id", *_SCORE_COLUMNS, "ltv_proxy", "ltv_cluster"
    )


def calibrate_arm_probabilities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Calibrate the forests to the current experiment's purchase rates and rescore the cohort.

    The forests and calibration are published as one ``PipelineModel``, then reloaded for scoring.
    """
    bundle, members = run_parallel(
        spark,
        lambda: inputs.load_deployed_bundle(spark, data_dir, bundle_dir),
        lambda: inputs.member_inputs(spark, data_dir),
    )
    labelled, cohort = inputs.load_cohorts(spark, data_dir).values()
    folder = Workspace.open(spark, out_dir).folder(outputs.CALIBRATED_SCORER)
    model = Pipeline(stages=[bundle, ArmCalibration()]).fit(
        join_members(labelled, members)
    )
    published = publish_release(folder, lambda release: model.save(release.root))
    scored = PipelineModel.load(published.root).transform(join_members(cohort, members))
    calibrated_cols = (f"calibrated_{name}" for name in (*ARMS, "uplift"))
    return scored.select(
        "client_id", "p_treatment", "p_control", *calibrated_cols, "recommendation"
    )


def deploy_forests(folder: Workspace, data_dir: str) -> Bundle:
    """Publish the forests in ``data_dir`` with their metadata as a bundle, and reload it."""
    trees = read_table(folder.spark, data_dir, "forest_trees")
    publish_bundle(folder, trees, FeatureEncoding(), DEPLOYED_THRESHOLDS)
    return Bundle.load(folder)


def write_contact_list(
    out: Workspace, forests: ForestPair, cohort: DataFrame
) -> DataFrame:
    """Write the ``contact_list`` outputs for a cohort with inputs, lifetime value and tier."""
    recommendations = materialize(_score_cohort(forests, cohort))
    is_scored = "uplift_score IS NOT NULL"
    contacts, n_scored = run_parallel(
        out.spark,
        lambda: sort_by_uplift(recommendations).drop("n_ranked"),
        recommendations.filter(is_scored).count,
    )
    scored = with_columns(contacts.filter(is_scored), n_ranked=f"{n_scored}L")
    sections = {
        "Recommendations": targeting.summarize_recommendations(recommendations),
        "Uplift scores": targeting.summarize_ranked(scored, "n_ranked - score_rank"),
        "Included customers by value tier": targeting.count_recommendations_by_tier(
            recommendations
        ),
        "Top customers": contacts.filter(f"score_rank <= {targeting.TOP_CUSTOMERS}"),
    }
    run_parallel(
        out.spark,
        lambda: out.write_csv(outputs.CONTACT_CSV, contacts.orderBy("score_rank")),
        lambda: out.write_report(outputs.CONTACT_REPORT, "Contact list", sections),
    )
    return contacts


def _score_cohort(forests: ForestPair, cohort: DataFrame) -> DataFrame:
    scored = targeting.with_recommendation(forests.score(cohort))
    return scored.select("client_id", "ltv_proxy", "ltv_cluster", *_SCORE_COLUMNS)
