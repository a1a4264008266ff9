"""Data quality checks on model inputs: missing history, unmatched customers and leakage."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from liftline.functions.expressions import named_columns, aggregate_per_value
from liftline.functions.numbers import exact_sum
from liftline.functions.times import timestamp_literal
from liftline.operators.members import join_members, parse_card_dates, union_cohorts
from liftline.operators.receipts import dedup_receipts, drop_null_client_ids


def compute_history_coverage(
    members: DataFrame, purchases: DataFrame, cutoff: datetime | None
) -> DataFrame:
    """Count all members, those with no purchases up to the cutoff, and those with none at all."""
    purchases_by_customer = drop_null_client_ids(purchases).groupBy("client_id")
    history = purchases_by_customer.agg(
        *named_columns(first_seen="min(transaction_datetime)", has_bought="true")
    )
    return join_members(members.select("client_id"), history).selectExpr(
        "count(*) AS n_members",
        f"count(*) - count_if(first_seen <= {timestamp_literal(cutoff)}) AS n_no_pre",
        "count_if(has_bought IS NULL) AS n_no_full",
    )


def compute_feature_coverage(features: DataFrame) -> DataFrame:
    """Compute the ``compute_history_coverage`` counts from a feature table before imputation."""
    return features.selectExpr(
        "count(*) AS n_members",
        "count_if(n_transactions_pre IS NULL) AS n_no_pre",
        "count_if(n_transactions_full IS NULL) AS n_no_full",
    )


def check_cohort_membership(
    cohorts: Mapping[str, DataFrame], members: DataFrame
) -> DataFrame:
    """Count each cohort's total rows, rows with no matching member, and rows with a null age."""
    member_ages = members.selectExpr("client_id", "age", "true AS is_member")
    counts_expr = aggregate_per_value(
        "cohort",
        cohorts,
        n_rows="count_if({rows})",
        n_unmatched="count_if({rows} AND is_member IS NULL)",
        n_missing="count_if({rows} AND age IS NULL)",
    )
    return join_members(_union_cohort_ids(cohorts), member_ages).selectExpr(counts_expr)


def audit_leakage(
    cohorts: Mapping[str, DataFrame],
    members: DataFrame,
    purchases: DataFrame,
    cutoff: datetime | None,
) -> DataFrame:
    """Summarize the purchases and card events that occur after the cutoff, per cohort."""
    cutoff_expr = timestamp_literal(cutoff)
    post_cutoff_receipts = dedup_receipts(
        drop_null_client_ids(purchases).filter(f"transaction_datetime > {cutoff_expr}")
    )
    post_cutoff_totals = post_cutoff_receipts.groupBy("client_id").agg(
        *named_columns(n_receipts="count(*)", revenue=exact_sum("purchase_sum"))
    )
    member_activity = parse_card_dates(members).join(
        post_cutoff_totals, "client_id", "left"
    )
    counts_expr = aggregate_per_value(
        "cohort",
        cohorts,
        n_members="count_if({rows})",
        n_receipts_after="coalesce(sum(n_receipts) FILTER (WHERE {rows}), 0)",
        revenue_after=f"coalesce({exact_sum('revenue', '{rows}')}, 0D)",
        n_buyers_after="count_if({rows} AND n_receipts > 0)",
        n_redeemed_after=f"count_if({{rows}} AND first_redeem_date > {cutoff_expr})",
        n_issued_after=f"count_if({{rows}} AND first_issue_date > {cutoff_expr})",
    )
    return (
        _union_cohort_ids(cohorts)
        .join(member_activity, "client_id")
        .selectExpr(counts_expr)
    )


def _union_cohort_ids(cohorts: Mapping[str, DataFrame]) -> DataFrame:
    return union_cohorts({name: df.select("client_id") for name, df in cohorts.items()})
