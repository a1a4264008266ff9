"""Column names and business constants shared across the library."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

SEED = 42

# Experiment arms and their ``treatment_flg`` values.
ARMS = {"treatment": 1, "control": 0}

# Campaign budgets, as the percentage of customers who can be contacted.
BUDGETS = (5, 10, 20, 30, 40, 50, 75, 100)

# Gender values accepted in requests and supported by the deployed forests; U means unknown.
GENDERS = ("F", "M", "U")

MEMBER_COLUMNS = ("client_id", "age", "gender", "first_issue_date", "first_redeem_date")
PRODUCT_COLUMNS = ("product_id", "is_alcohol", "is_own_trademark")

POINT_COLUMNS = (
    "regular_points_received",
    "express_points_received",
    "regular_points_spent",
    "express_points_spent",
)
# Receipt-level columns, repeated on every line item of the receipt.
RECEIPT_COLUMNS = (
    "client_id",
    "transaction_id",
    "transaction_datetime",
    "purchase_sum",
    *POINT_COLUMNS,
)
LINE_COLUMNS = ("product_id", "product_quantity", "trn_sum_from_iss")

POINT_FEATURES = tuple(f"total_{column}_pre" for column in POINT_COLUMNS)
RECEIPT_FEATURES = (
    "n_transactions_pre",
    "total_revenue_pre",
    "avg_basket_value_pre",
    "first_purchase_dt_pre",
    "last_purchase_dt_pre",
    *POINT_FEATURES,
)
PRODUCT_FEATURES = (
    "n_product_lines",
    "n_distinct_products",
    "total_quantity",
    "total_iss_sum",
    "share_alcohol_lines",
    "share_own_trademark_lines",
)
LIFETIME_FEATURES = (
    "n_transactions_full",
    "total_revenue_full",
    "first_purchase_dt_full",
    "last_purchase_dt_full",
)

# Counts, sums, means and shares that default to 0 for customers with no purchase history.
ACTIVITY_FEATURES = (
    "n_transactions_pre",
    "total_revenue_pre",
    "avg_basket_value_pre",
    *POINT_FEATURES,
    *PRODUCT_FEATURES,
)

# Model input columns, in order. Lifetime features overlap the campaign period and are excluded
# to prevent leakage.
MODEL_INPUTS = (
    "age",
    "gender",
    *ACTIVITY_FEATURES,
    "tenure_days",
    "recency_days_pre",
    "has_redeemed",
    "is_new_customer",
)
NUMERIC_INPUTS = tuple(name for name in MODEL_INPUTS if name != "gender")


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a ``ValueError`` listing any required ``columns`` that are missing from ``df``."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise ValueError(f"{table_name} lacks required columns: {', '.join(missing)}")
