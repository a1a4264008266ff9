"""Derive per-customer reasons and global feature importance from SHAP values.

The input has the arrays ``shap_treatment`` and ``shap_control``, which hold each feature's
contribution to that arm's probability. A feature's contribution to the uplift is their difference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftline.functions.expressions import (
    with_columns,
    named_columns,
    over,
    string_at,
    named_struct,
)
from liftline.functions.numbers import percentage

N_REASONS = 5
INCREASES_UPLIFT = "increases uplift"
DECREASES_UPLIFT = "decreases uplift"

# The ``relative_size`` assigned to a customer's top reason.
MAX_RELATIVE_SIZE = 50


def explode_attributions(shap_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Return one row per customer and feature, with its value and per-arm and uplift SHAP values."""
    exploded_df = shap_df.selectExpr(
        "client_id",
        "shap_treatment",
        "shap_control",
        "posexplode(features) AS (position, feature_value)",
    )
    return exploded_df.selectExpr(
        "client_id",
        f"{string_at(feature_names, 'position')} AS feature",
        "feature_value",
        "shap_treatment[position] AS shap_treatment",
        "shap_control[position] AS shap_control",
        "shap_treatment[position] - shap_control[position] AS shap_uplift",
    )


def with_top_features(
    shap_df: DataFrame, feature_names: Sequence[str], k: int = N_REASONS
) -> DataFrame:
    """Add ``top_features``: the top ``k`` uplift contributions, by descending absolute value.

    Ties are broken by feature order, and a contribution of 0 is labeled as decreasing.
    """
    contributions_expr = (
        "transform(zip_with(shap_treatment, shap_control, (t, c) -> t - c),"
        " (value, position) -> struct(-abs(value) AS weakness, position, value))"
    )
    reason_struct = named_struct(
        feature=string_at(feature_names, "entry.position"),
        shap_uplift_contribution="entry.value",
        direction=f"IF(entry.value > 0, '{INCREASES_UPLIFT}', '{DECREASES_UPLIFT}')",
    )
    top_k_expr = f"slice(sort_array({contributions_expr}), 1, {k})"
    return with_columns(
        shap_df, top_features=f"transform({top_k_expr}, entry -> {reason_struct})"
    )


def explode_top_features(customers_df: DataFrame) -> DataFrame:
    """Explode ``top_features``, adding each reason's rank and magnitude relative to the top reason."""
    reasons_df = customers_df.selectExpr(
        "client_id",
        "top_features",
        "posexplode_outer(top_features) AS (position, reason)",
    )
    magnitude = "abs(reason.shap_uplift_contribution)"
    max_magnitude = "abs(top_features[0].shap_uplift_contribution)"
    return reasons_df.filter("position IS NOT NULL").selectExpr(
        "client_id",
        "position + 1 AS reason_rank",
        "reason.*",
        f"coalesce({MAX_RELATIVE_SIZE} * try_divide({magnitude}, {max_magnitude}), 0D) AS relative_size",
    )


def count_top_reasons_by_tier(customers_df: DataFrame) -> DataFrame:
    """Count customers in each value tier by the first entry of their ``top_features``."""
    top_reason_df = customers_df.selectExpr("ltv_cluster", "top_features[0] AS reason")
    counts_df = top_reason_df.groupBy(
        "ltv_cluster", "reason.feature", "reason.direction"
    ).agg(
        *named_columns(
            n_customers="count(*)",
            mean_contribution="avg(reason.shap_uplift_contribution)",
        )
    )
    tier_pct_expr = percentage(
        "n_customers", "sum(n_customers) OVER (PARTITION BY ltv_cluster)"
    )
    return counts_df.selectExpr(
        "ltv_cluster",
        "feature",
        "direction",
        "n_customers",
        f"{tier_pct_expr} AS pct_of_tier",
        "mean_contribution",
    )


def compute_global_importance(
    shap_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute each feature's mean absolute SHAP value per arm and for the uplift, and its rank."""
    exploded_df = shap_df.selectExpr(
        "shap_control", "posexplode_outer(shap_treatment) AS (position, treatment)"
    )
    importance = exploded_df.filter("position IS NOT NULL").groupBy("position")
    importance = importance.agg(
        *named_columns(
            n_customers="count(*)",
            mean_abs_shap_treatment="avg(abs(treatment))",
            mean_abs_shap_control="avg(abs(shap_control[position]))",
            mean_abs_shap_uplift="avg(abs(treatment - shap_control[position]))",
        )
    )
    rank_window = over(["n_customers"], "mean_abs_shap_uplift DESC, position")
    return importance.selectExpr(
        f"{string_at(feature_names, 'position')} AS feature",
        "* EXCEPT (position)",
        f"row_number() {rank_window} AS importance_rank",
    )
