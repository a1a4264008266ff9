"""Jobs that build the feature table and the train and test cohorts from raw purchase lines."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from liftline.functions.expressions import with_columns
from liftline.operators import coverage, experiment, features, receipts, tiers, totals
from liftline.operators.members import (
    CARD_DATES,
    join_members,
    parse_card_dates,
    union_cohorts,
)
from liftline.plans import inputs, outputs
from liftline.runtime import materialize, run_parallel
from liftline.schema import LINE_COLUMNS
from liftline.sources.tables import FEATURE_SOURCES, read_table, read_tables
from liftline.sources.workspace import Workspace


def parse_member_dates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse both card dates as timestamps; flag malformed values, or fail if ``strict`` is set."""
    parsed = parse_card_dates(read_table(spark, data_dir, "loyalty_members"), strict)
    return parsed.select("client_id", *CARD_DATES, *CARD_DATES.values())


def dedup_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate purchase lines into receipts so that each receipt total is counted once."""
    return inputs.load_receipts(spark, data_dir)


def enriched_pre_cutoff_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter lines up to the leakage cutoff and join the alcohol and own-brand product flags."""
    purchases, products = read_tables(spark, data_dir, "purchases", "products")
    lines = receipts.filter_pre_cutoff(
        purchases, receipts.compute_leakage_cutoff(purchases)
    )
    lines = lines.select(
        "client_id", "transaction_id", "transaction_datetime", *LINE_COLUMNS
    )
    return receipts.enrich_lines(receipts.replace_nan_with_null(lines), products)


def receipt_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's visits, spend and points up to the cutoff."""
    purchases = read_table(spark, data_dir, "purchases")
    cutoff = receipts.compute_leakage_cutoff(purchases)
    return totals.build_receipt_features(receipts.dedup_receipts(purchases), cutoff)


def lifetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's full receipt history, the basis for lifetime value."""
    return totals.build_lifetime_features(inputs.load_receipts(spark, data_dir))


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's product mix features from purchases up to the cutoff."""
    purchases, products = read_tables(spark, data_dir, "purchases", "products")
    return totals.build_product_mix_features(
        purchases, products, receipts.compute_leakage_cutoff(purchases)
    )


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 19 imputed model inputs for every member."""
    return features.select_model_inputs(inputs.member_inputs(spark, data_dir))


def model_inputs_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time model inputs as of 14, 28, 42 and 56 days ago, for backtesting."""
    return features.backfill_model_inputs(
        *read_tables(spark, data_dir, *FEATURE_SOURCES)
    )


def customer_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every member's pre-cutoff features and lifetime spend, the cutoff, and a report."""
    out = Workspace.open(spark, out_dir)
    members, purchases, products = read_tables(spark, data_dir, *FEATURE_SOURCES)
    features.validate_source_columns(members, purchases, products)
    cutoff, stored_receipts = run_parallel(
        spark,
        lambda: receipts.compute_leakage_cutoff(purchases),
        lambda: out.write_table(outputs.RECEIPTS, receipts.dedup_receipts(purchases)),
    )
    customer_totals = totals.aggregate_customer_totals(
        stored_receipts, purchases, products, cutoff
    )
    features_df = features.build_features_from_totals(members, customer_totals, cutoff)
    features_df, window_summary = run_parallel(
        spark,
        lambda: out.write_table(outputs.CUSTOMER_FEATURES, features_df),
        lambda: materialize(receipts.summarize_purchase_window(stored_receipts)),
    )
    out.write_json(outputs.CUTOFF, {"cutoff": cutoff and cutoff.isoformat()})
    sections = {
        "Time span, cutoff and receipt ids": window_summary,
        "Members without history": coverage.compute_feature_coverage(features_df),
    }
    out.write_report(outputs.FEATURE_REPORT, "Customer features", sections)
    return features_df


def read_cutoff(out: Workspace) -> datetime | None:
    """Read the cutoff used to build the stored feature table."""
    iso_cutoff = out.read_json(outputs.CUTOFF)["cutoff"]
    return iso_cutoff and datetime.fromisoformat(iso_cutoff)


def modeling_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute and tier member features, join them to both cohorts, and write all three tables."""
    members, purchases, products = read_tables(spark, data_dir, *FEATURE_SOURCES)
    cutoff = receipts.compute_leakage_cutoff(purchases)
    features_df = materialize(
        features.customer_features(members, purchases, products, cutoff)
    )
    out = Workspace.open(spark, out_dir)
    return write_modeling_dataset(
        out, features_df, cutoff, inputs.load_cohorts(spark, data_dir)
    )


def write_modeling_dataset(
    out: Workspace,
    features_df: DataFrame,
    cutoff: datetime | None,
    cohorts: Mapping[str, DataFrame],
) -> DataFrame:
    """Write the ``modeling_dataset`` outputs from a feature table built with ``cutoff``."""
    ltv_df = with_columns(features_df, ltv_proxy=tiers.LIFETIME_VALUE)
    recency_fill = features.compute_recency_fill_value(features_df)
    tiered = tiers.with_tiers(
        features.impute_features(ltv_df, cutoff, recency_fill)
    ).drop("used_fallback")
    sections = {
        "Recency filler": f"Members without history get a recency of {recency_fill} days.",
        "Value tiers": tiers.summarize_tiers(tiered),
        "Rows without features": coverage.check_cohort_membership(cohorts, features_df),
        "Arms and outcomes": experiment.count_arm_outcomes(cohorts["train"]),
    }
    train, test, *_ = run_parallel(
        out.spark,
        lambda: out.write_table(
            outputs.TRAIN_COHORT, join_members(cohorts["train"], tiered)
        ),
        lambda: out.write_table(
            outputs.TEST_COHORT, join_members(cohorts["test"], tiered)
        ),
        lambda: out.write_table(outputs.TIERED_FEATURES, tiered),
        lambda: out.write_report(outputs.DATASET_REPORT, "Modelling dataset", sections),
    )
    return union_cohorts({"train": train, "test": test})
