"""Experiment analysis jobs: treatment effects, covariate balance and random sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline.operators import experiment, sales_effects, sampling
from liftline.operators.receipts import dedup_receipts, compute_leakage_cutoff
from liftline.operators.tiers import join_tiers
from liftline.operators.timeline import build_spend_timeline
from liftline.plans import inputs
from liftline.runtime import materialize, ensure_min_partitions
from liftline.sources.tables import read_table, read_tables


def arm_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the experiment's customers by arm and outcome."""
    return experiment.count_arm_outcomes(read_table(spark, data_dir, "uplift_train"))


def response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's response rate and their difference, the average treatment effect."""
    return experiment.response_rates(read_table(spark, data_dir, "uplift_train"))


def campaign_effect_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed treatment effect within each value tier."""
    labels = read_table(spark, data_dir, "uplift_train")
    tiered_df = join_tiers(labels, inputs.load_member_tiers(spark, data_dir))
    return experiment.response_rates(tiered_df, ["ltv_cluster"])


def arm_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pre-treatment covariate balance between the treatment and control arms."""
    return experiment.compute_covariate_balance(
        inputs.load_labelled_inputs(spark, data_dir)
    )


def campaign_spend_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily spend difference between arms, before and after the leakage cutoff."""
    purchases, labels = read_tables(spark, data_dir, "purchases", "uplift_train")
    return build_spend_timeline(
        dedup_receipts(purchases), labels, compute_leakage_cutoff(purchases)
    )


def campaign_effect_by_category(
    spark: SparkSession, data_dir: str, level: str = "category"
) -> DataFrame:
    """Estimate the treatment effect on post-cutoff spend for each product category."""
    tables = read_tables(spark, data_dir, "purchases", "products", "uplift_train")
    purchases, _, labels = tables
    spend_df = sales_effects.aggregate_pre_post_spend(
        *tables, compute_leakage_cutoff(purchases), level
    )
    return sales_effects.apply_benjamini_hochberg(
        sales_effects.estimate_adjusted_effects(spend_df, labels, [level])
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled cohort 75/25, deterministically, with exact sizes per arm and outcome."""
    return sampling.stratified_split(read_table(spark, data_dir, "uplift_train"))


def validation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of exactly 5,000 validation customers."""
    return sampling.sample_exact(
        materialize(inputs.load_holdout_customers(spark, data_dir))
    )


def random_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample twenty independent random audiences of exact size for each budget."""
    customers = materialize(inputs.load_holdout_customers(spark, data_dir))
    return sampling.sample_random_audiences(ensure_min_partitions(customers))
