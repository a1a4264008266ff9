"""Deduplicate line items into receipts, and apply the cutoff that prevents campaign leakage."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from liftline.functions.expressions import with_columns, named_columns, quoted
from liftline.functions.numbers import normalize_double_key, nan_to_null
from liftline.functions.times import timestamp_literal
from liftline.schema import (
    POINT_COLUMNS,
    PRODUCT_COLUMNS,
    RECEIPT_COLUMNS,
    require_columns,
)

# The last days of purchase history may overlap the campaign, so features must exclude them.
LEAKAGE_DAYS = 14


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return with_columns(df, **{name: nan_to_null(quoted(name)) for name in double_cols})


def compute_leakage_cutoff(
    purchases: DataFrame, days: int = LEAKAGE_DAYS
) -> datetime | None:
    """Return the latest purchase time minus ``days``, or ``None`` if no row has a timestamp."""
    require_columns(purchases, ["transaction_datetime"], "purchases")
    max_timestamp = purchases.selectExpr(
        "max(CAST(transaction_datetime AS TIMESTAMP_NTZ))"
    ).first()[0]
    return None if max_timestamp is None else max_timestamp - timedelta(days=days)


def filter_pre_cutoff(df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Keep line items or receipts at or before the cutoff. The filter is pushed down to the scan."""
    return df.filter(f"transaction_datetime <= {timestamp_literal(cutoff)}")


def drop_null_client_ids(df: DataFrame) -> DataFrame:
    """Drop line items or receipts with a null ``client_id``."""
    return df.filter("client_id IS NOT NULL")


def dedup_receipts(purchases: DataFrame) -> DataFrame:
    """Deduplicate line items into receipts, so a total repeated on every line is counted once.

    The deduplication key is all eight receipt columns, so an ID with two totals yields two receipts.
    Shuffling on that key also avoids skew from high-volume customers. Supports streaming input.
    """
    return _normalise_lines(purchases).selectExpr(*RECEIPT_COLUMNS).distinct()


def dedup_receipts_across_shards(lines_df: DataFrame) -> DataFrame:
    """Deduplicate like ``dedup_receipts``, keeping the lowest ``shard`` number for each receipt."""
    return (
        _normalise_lines(lines_df)
        .groupBy(*RECEIPT_COLUMNS)
        .agg(*named_columns(shard="min(shard)"))
    )


def enrich_lines(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Left join the two product flags and add ``known_product``. Unmatched lines get null flags.

    Spark broadcasts the three catalog columns if they fit under the broadcast threshold. Otherwise
    it uses a shuffle join and splits the partitions skewed by best-selling products.
    """
    require_columns(products_df, PRODUCT_COLUMNS, "products")
    product_flags_df = products_df.selectExpr(
        "product_id",
        "CAST(is_alcohol AS INT) AS is_alcohol",
        "CAST(is_own_trademark AS INT) AS is_own_trademark",
        "true AS known_product",
    )
    joined_df = lines_df.join(product_flags_df, "product_id", "left")
    return joined_df.selectExpr(
        *map(quoted, lines_df.columns),
        "is_alcohol",
        "is_own_trademark",
        "known_product IS NOT NULL AS known_product",
    )


def summarize_purchase_window(
    receipts_df: DataFrame, days: int = LEAKAGE_DAYS
) -> DataFrame:
    """Return one row with the time range, the cutoff, and whether transaction IDs are unique."""
    per_transaction_df = receipts_df.groupBy("transaction_id").agg(
        *named_columns(
            earliest="min(transaction_datetime)",
            latest="max(transaction_datetime)",
            n_versions="count(*)",
        )
    )
    return per_transaction_df.agg(
        *named_columns(
            min_dt="min(earliest)",
            max_dt="max(latest)",
            cutoff=f"max(latest) - make_dt_interval({days})",
            n_transactions="count(transaction_id)",
            n_dedup_rows="coalesce(sum(n_versions), 0)",
            is_consistent="count(transaction_id) = coalesce(sum(n_versions), 0)",
        )
    )


def find_receipt_conflicts(receipts_df: DataFrame) -> DataFrame:
    """Find transaction IDs that map to multiple receipts and so count more than once in spend."""
    per_client_df = receipts_df.groupBy("transaction_id", "client_id").agg(
        *named_columns(
            n_versions="count(*)",
            lowest="min(purchase_sum)",
            highest="max(purchase_sum)",
        )
    )
    per_transaction_df = per_client_df.groupBy("transaction_id").agg(
        *named_columns(
            n_versions="sum(n_versions)",
            n_clients="count(client_id)",
            min_purchase_sum="min(lowest)",
            max_purchase_sum="max(highest)",
        )
    )
    return per_transaction_df.filter("n_versions > 1")


def _normalise_lines(purchases: DataFrame) -> DataFrame:
    require_columns(purchases, RECEIPT_COLUMNS, "purchases")
    return with_columns(
        purchases,
        transaction_datetime="CAST(transaction_datetime AS TIMESTAMP_NTZ)",
        **{
            name: normalize_double_key(name)
            for name in ("purchase_sum", *POINT_COLUMNS)
        },
    )
