"""Jobs that compute lifetime value (LTV) tiers and their thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline.models.bundle import THRESHOLDS_FILE
from liftline.operators import tiers
from liftline.plans import inputs, outputs
from liftline.runtime import materialize
from liftline.sources.workspace import Workspace


def ltv_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each member to one of four LTV tiers using exact quartiles of lifetime spend."""
    return inputs.load_member_tiers(spark, data_dir)


def ltv_rank_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank members by lifetime spend and bucket them into four tiers of near-equal size."""
    return tiers.with_rank_tiers(
        materialize(inputs.load_member_values(spark, data_dir))
    )


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member count, LTV range and total spend of each tier."""
    return tiers.summarize_tiers(inputs.load_member_tiers(spark, data_dir))


def tier_threshold_drift(
    spark: SparkSession,
    data_dir: str,
    stored: tiers.TierThresholds = tiers.DEPLOYED_THRESHOLDS,
) -> DataFrame:
    """Cross-tabulate tiers from stored thresholds against newly fitted tiers to detect drift."""
    return tiers.compute_threshold_drift(
        inputs.load_member_tiers(spark, data_dir), stored
    )


def approx_ltv_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of lifetime spend within a small rank error, without a sort."""
    return tiers.estimate_quartiles(inputs.load_member_values(spark, data_dir))


def ltv_thresholds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the exact quartiles of lifetime spend and count the members in each bucket."""
    ltv_df = materialize(inputs.load_member_values(spark, data_dir))
    thresholds = fit_and_save_thresholds(Workspace.open(spark, out_dir), ltv_df)
    return tiers.count_threshold_groups(ltv_df, thresholds)


def fit_and_save_thresholds(
    out: Workspace, customers_df: DataFrame
) -> tiers.TierThresholds:
    """Fit the quartiles of ``ltv_proxy`` and save them for scoring new customers."""
    thresholds = tiers.fit_quartiles(customers_df).thresholds
    out.folder(outputs.MODELS).write_json(THRESHOLDS_FILE, thresholds.to_dict())
    return thresholds
