"""Compare the rows and column types of each SQL-expressible job with its reference query."""

from functools import partial

import pytest

from liftline.plans import (
    audit,
    audit_sql,
    evaluation,
    evaluation_sql,
    experiment,
    experiment_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    refresh,
    refresh_sql,
    scoring,
    scoring_sql,
    targeting,
    targeting_sql,
    tiers,
    tiers_sql,
    training,
    training_sql,
)
from liftline.streaming import purchases, purchases_sql
from tests.support import assert_matches_sql, run_concurrently

EXPECTED_SQL = {
    ingestion.ingest_raw_tables: ingestion_sql.INGEST_RAW_TABLES,
    ingestion.union_purchase_shards: ingestion_sql.UNION_PURCHASE_SHARDS,
    ingestion.predictions_csv_round_trip: ingestion_sql.PREDICTIONS_CSV_ROUND_TRIP,
    audit.raw_data_audit: audit_sql.RAW_DATA_AUDIT,
    audit.low_cardinality_counts: audit_sql.LOW_CARDINALITY_COUNTS,
    audit.key_overlap: audit_sql.KEY_OVERLAP,
    audit.purchase_window: audit_sql.PURCHASE_WINDOW,
    audit.receipt_conflicts: audit_sql.RECEIPT_CONFLICTS,
    audit.history_coverage: audit_sql.HISTORY_COVERAGE,
    audit.cohort_match_check: audit_sql.COHORT_MATCH_CHECK,
    audit.leakage_audit: audit_sql.LEAKAGE_AUDIT,
    audit.model_input_range_check: audit_sql.MODEL_INPUT_RANGE_CHECK,
    features.parse_member_dates: features_sql.PARSE_MEMBER_DATES,
    features.dedup_receipts: features_sql.DEDUP_RECEIPTS,
    features.enriched_pre_cutoff_lines: features_sql.ENRICHED_PRE_CUTOFF_LINES,
    features.receipt_features: features_sql.RECEIPT_FEATURES,
    features.lifetime_features: features_sql.LIFETIME_FEATURES,
    features.product_mix: features_sql.PRODUCT_MIX,
    features.model_inputs: features_sql.MEMBER_INPUTS,
    features.model_inputs_backfill: features_sql.MODEL_INPUTS_BACKFILL,
    features.customer_features: features_sql.CUSTOMER_FEATURES,
    features.modeling_dataset: tiers_sql.MODELING_DATASET,
    refresh.lifetime_features_merge: refresh_sql.LIFETIME_FEATURES_MERGE,
    refresh.customer_features_refresh: refresh_sql.CUSTOMER_FEATURES_REFRESH,
    tiers.ltv_tiers: tiers_sql.LTV_TIERS,
    tiers.ltv_rank_tiers: tiers_sql.LTV_RANK_TIERS,
    tiers.tier_counts: tiers_sql.TIER_COUNTS,
    tiers.tier_threshold_drift: tiers_sql.TIER_THRESHOLD_DRIFT,
    tiers.ltv_thresholds: tiers_sql.LTV_THRESHOLDS,
    experiment.arm_outcome_counts: experiment_sql.ARM_OUTCOME_COUNTS,
    experiment.response_rates: experiment_sql.RESPONSE_RATES,
    experiment.campaign_effect_by_tier: experiment_sql.CAMPAIGN_EFFECT_BY_TIER,
    experiment.arm_balance: experiment_sql.ARM_BALANCE,
    experiment.campaign_spend_timeline: experiment_sql.CAMPAIGN_SPEND_TIMELINE,
    training.category_vocabulary: training_sql.CATEGORY_VOCABULARY,
    training.unusable_training_rows: training_sql.UNUSABLE_TRAINING_ROWS,
    training.design_matrix: training_sql.DESIGN_MATRIX,
    evaluation.arm_auc: evaluation_sql.ARM_AUC,
    evaluation.qini_curve: evaluation_sql.QINI_CURVE,
    evaluation.qini_coefficient: evaluation_sql.QINI_COEFFICIENT,
    evaluation.uplift_by_decile: evaluation_sql.UPLIFT_BY_DECILE,
    evaluation.model_quality_by_tier: evaluation_sql.MODEL_QUALITY_BY_TIER,
    evaluation.model_agreement: evaluation_sql.MODEL_AGREEMENT,
    evaluation.model_leaderboard: evaluation_sql.MODEL_LEADERBOARD,
    evaluation.best_model_predictions: evaluation_sql.BEST_MODEL_PREDICTIONS,
    evaluation.leaderboard_upsert: evaluation_sql.LEADERBOARD_UPSERT,
    targeting.select_by_budget: targeting_sql.SELECT_BY_BUDGET,
    targeting.top_customers: targeting_sql.TOP_CUSTOMERS,
    targeting.recommendation_summary: targeting_sql.RECOMMENDATION_SUMMARY,
    targeting.score_summary: targeting_sql.SCORE_SUMMARY,
    targeting.incremental_gain: targeting_sql.INCREMENTAL_GAIN,
    targeting.policy_value: targeting_sql.POLICY_VALUE,
    scoring.contact_list: scoring_sql.CONTACT_LIST,
    scoring.recommended_tier_mix: scoring_sql.RECOMMENDED_TIER_MIX,
    scoring.contact_list_changes: scoring_sql.CONTACT_LIST_CHANGES,
    scoring.score_members_from_bundle: scoring_sql.SCORE_MEMBERS_FROM_BUNDLE,
    purchases.stream_receipts: purchases_sql.STREAM_RECEIPTS,
    purchases.stream_lifetime_value: purchases_sql.STREAM_LIFETIME_VALUE,
}

JOBS_REQUIRING_PREDICTIONS = (evaluation.qini_curve, evaluation.qini_coefficient)

CASES = [
    (job, folder)
    for folder in ("sample_dir", "awkward_dir", "empty_dir")
    for job in EXPECTED_SQL
    if folder != "empty_dir" or job not in JOBS_REQUIRING_PREDICTIONS
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently and return their futures by (job, folder)."""

    def compare(job, data_dir):
        assert_matches_sql(job(spark, data_dir), data_dir, EXPECTED_SQL[job])

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    calls = {
        (job, folder): partial(compare, job, request.getfixturevalue(folder))
        for job, folder in CASES
        if {"job": job, "folder": folder} in selected
    }
    return run_concurrently(spark, calls)


@pytest.mark.parametrize(("job", "folder"), CASES)
def test_job_matches_reference_sql(comparisons, job, folder):
    comparisons[job, folder].result()
