"""Per-customer totals of receipts and product lines.

Totals are limited to counts, sums, minima and maxima. They are pre-aggregated before every shuffle,
so high-volume loyalty cards do not cause skew, and totals over disjoint sets of purchases can be
merged later. Means and shares are derived from the totals in the final step.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from liftline.functions.expressions import named_columns
from liftline.functions.numbers import exact_sum, nan_to_null
from liftline.functions.times import timestamp_literal
from liftline.operators.receipts import (
    enrich_lines,
    drop_null_client_ids,
    filter_pre_cutoff,
)
from liftline.schema import (
    LIFETIME_FEATURES,
    LINE_COLUMNS,
    POINT_COLUMNS,
    POINT_FEATURES,
    PRODUCT_FEATURES,
    RECEIPT_FEATURES,
    require_columns,
)

_DERIVED_FEATURE_EXPRS = {
    "n_distinct_products": "IF(n_product_lines > 0, coalesce(n_distinct_products, 0), NULL)",
    "avg_basket_value_pre": "try_divide(total_revenue_pre, n_priced_receipts)",
    "share_alcohol_lines": "try_divide(n_alcohol_lines, n_lines_with_alcohol_flag)",
    "share_own_trademark_lines": "try_divide(n_own_lines, n_lines_with_own_flag)",
}


def feature_exprs(names: Sequence[str]) -> list[str]:
    """Return SQL expressions that select or derive the named features from a totals table."""
    return [
        (
            f"{_DERIVED_FEATURE_EXPRS[name]} AS {name}"
            if name in _DERIVED_FEATURE_EXPRS
            else name
        )
        for name in names
    ]


def aggregate_receipts(
    receipts: DataFrame, cutoff: str, by: Sequence[str] = ("client_id",)
) -> DataFrame:
    """Compute pre-cutoff and lifetime receipt totals in one pass; ``cutoff`` is a SQL expression.

    The pre-cutoff totals are null for a customer who has only later or undated receipts.
    """
    is_pre_cutoff = f"transaction_datetime <= {cutoff}"
    point_aggs = {
        feature: exact_sum(column, is_pre_cutoff)
        for feature, column in zip(POINT_FEATURES, POINT_COLUMNS)
    }
    aggs = named_columns(
        n_transactions_pre=f"sum(IF({is_pre_cutoff}, 1, NULL))",
        n_priced_receipts=f"count(purchase_sum) FILTER (WHERE {is_pre_cutoff})",
        total_revenue_pre=exact_sum("purchase_sum", is_pre_cutoff),
        first_purchase_dt_pre=f"min(transaction_datetime) FILTER (WHERE {is_pre_cutoff})",
        last_purchase_dt_pre=f"max(transaction_datetime) FILTER (WHERE {is_pre_cutoff})",
        **point_aggs,
        n_transactions_full="count(*)",
        total_revenue_full=exact_sum("purchase_sum"),
        first_purchase_dt_full="min(transaction_datetime)",
        last_purchase_dt_full="max(transaction_datetime)",
    )
    return drop_null_client_ids(receipts).groupBy(*by).agg(*aggs)


def line_agg_exprs(where: str | None = None) -> dict[str, str]:
    """Return aggregate expressions over the lines matching ``where``, without deduplicating."""
    return {
        "n_lines": f"count_if({where})" if where else "count(*)",
        "quantity": exact_sum(nan_to_null("product_quantity"), where),
        "amount": exact_sum(nan_to_null("trn_sum_from_iss"), where),
    }


def products_bought(lines: DataFrame) -> DataFrame:
    """Aggregate line totals per customer and product."""
    require_columns(lines, ["client_id", *LINE_COLUMNS], "purchases")
    return (
        drop_null_client_ids(lines)
        .groupBy("client_id", "product_id")
        .agg(*named_columns(**line_agg_exprs()))
    )


def to_product_totals_schema(lines: DataFrame) -> DataFrame:
    """Project lines to the ``products_bought`` schema, when distinct product counts are not needed."""
    return drop_null_client_ids(lines).selectExpr(
        "client_id",
        "product_id",
        "1L AS n_lines",
        f"{nan_to_null('product_quantity')} AS quantity",
        f"{nan_to_null('trn_sum_from_iss')} AS amount",
    )


def count_distinct_products(pairs: DataFrame) -> DataFrame:
    """Count distinct products per customer, given deduplicated customer-product pairs."""
    return pairs.groupBy("client_id").agg(
        *named_columns(n_distinct_products="count(product_id)")
    )


def aggregate_products(
    product_totals: DataFrame, products: DataFrame, by: Sequence[str] = ("client_id",)
) -> DataFrame:
    """Roll up ``products_bought`` per customer, excluding lines with a null flag from that share."""
    aggs = named_columns(
        n_product_lines="sum(n_lines)",
        n_distinct_products="count(product_id)",
        total_quantity=exact_sum("quantity"),
        total_iss_sum=exact_sum("amount"),
        n_alcohol_lines="sum(n_lines * is_alcohol)",
        n_lines_with_alcohol_flag="sum(IF(is_alcohol IS NULL, 0, n_lines))",
        n_own_lines="sum(n_lines * is_own_trademark)",
        n_lines_with_own_flag="sum(IF(is_own_trademark IS NULL, 0, n_lines))",
    )
    return enrich_lines(product_totals, products).groupBy(*by).agg(*aggs)


def aggregate_customer_totals(
    receipts: DataFrame, lines: DataFrame, products: DataFrame, cutoff: datetime | None
) -> DataFrame:
    """Join each customer's receipt and product totals. Both are already partitioned by the join key."""
    line_totals = aggregate_products(
        products_bought(filter_pre_cutoff(lines, cutoff)), products
    )
    return aggregate_receipts(receipts, timestamp_literal(cutoff)).join(
        line_totals, "client_id", "left"
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals over disjoint sets of purchases into one row per customer."""

    def merge_expr(name: str, dtype: str) -> str:
        if name.startswith("first_"):
            return f"min({name})"
        if name.startswith("last_"):
            return f"max({name})"
        return exact_sum(name) if dtype == "double" else f"sum({name})"

    aggs = {
        name: merge_expr(name, dtype)
        for name, dtype in totals.dtypes
        if name != "client_id"
    }
    return totals.groupBy("client_id").agg(*named_columns(**aggs))


def build_receipt_features(receipts: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Compute pre-cutoff frequency, spend, first and last purchase time, and points per customer."""
    totals = aggregate_receipts(
        filter_pre_cutoff(receipts, cutoff), timestamp_literal(cutoff)
    )
    return totals.selectExpr("client_id", *feature_exprs(RECEIPT_FEATURES))


def build_lifetime_features(receipts: DataFrame) -> DataFrame:
    """Compute count, spend, and first and last purchase time per customer, including undated receipts."""
    return aggregate_receipts(receipts, timestamp_literal(None)).select(
        "client_id", *LIFETIME_FEATURES
    )


def build_product_mix_features(
    purchases: DataFrame, products: DataFrame, cutoff: datetime | None
) -> DataFrame:
    """Compute pre-cutoff line and product counts, quantity, and alcohol and own-brand shares per customer."""
    totals = aggregate_products(
        products_bought(filter_pre_cutoff(purchases, cutoff)), products
    )
    return totals.selectExpr("client_id", *feature_exprs(PRODUCT_FEATURES))
