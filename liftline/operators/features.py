"""Build the customer feature table and the imputed model inputs derived from it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from liftline.functions.expressions import (
    with_columns,
    named_columns,
    explode_structs,
    named_struct,
)
from liftline.functions.numbers import double_literal
from liftline.functions.times import elapsed_days, timestamp_literal
from liftline.operators import totals
from liftline.operators.combine import union_shards
from liftline.operators.members import parse_card_dates
from liftline.operators.receipts import (
    dedup_receipts,
    drop_null_client_ids,
    compute_leakage_cutoff,
    filter_pre_cutoff,
    dedup_receipts_across_shards,
)
from liftline.operators.tiers import LIFETIME_VALUE
from liftline.runtime import materialize_lookup_table, materialize
from liftline.schema import (
    ACTIVITY_FEATURES,
    LIFETIME_FEATURES,
    LINE_COLUMNS,
    MEMBER_COLUMNS,
    MODEL_INPUTS,
    PRODUCT_COLUMNS,
    PRODUCT_FEATURES,
    RECEIPT_COLUMNS,
    RECEIPT_FEATURES,
    require_columns,
)

# Members without purchase history are imputed the maximum observed recency plus this many days.
RECENCY_OFFSET_DAYS = 30
BACKFILL_DAYS = (14, 28, 42, 56)

_RECENCY_FILL_EXPR = f"max(recency_days_pre) + {RECENCY_OFFSET_DAYS}"


class Snapshot(NamedTuple):
    """A point-in-time view: the first ``n_shards`` shards, and redemptions up to a given time."""

    cutoff: datetime | None
    n_shards: int = 1
    redeemed_as_of: datetime | None = datetime.max


def validate_source_columns(
    members: DataFrame, purchases: DataFrame, products: DataFrame
) -> None:
    """Fail fast if a source table is missing a column that the features require."""
    require_columns(members, MEMBER_COLUMNS, "loyalty_members")
    require_columns(purchases, [*RECEIPT_COLUMNS, *LINE_COLUMNS], "purchases")
    require_columns(products, PRODUCT_COLUMNS, "products")


def customer_features(
    members: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    cutoff: datetime | None,
    redeemed_as_of: datetime | None = datetime.max,
) -> DataFrame:
    """Build one row per member with card details, behaviour up to the cutoff, and lifetime spend.

    Totals are null for members with no matching history. ``has_redeemed`` counts a redemption at
    any time, even after the cutoff, unless ``redeemed_as_of`` limits it.
    """
    customer_totals = totals.aggregate_customer_totals(
        dedup_receipts(purchases), purchases, products, cutoff
    )
    return build_features_from_totals(members, customer_totals, cutoff, redeemed_as_of)


def build_features_from_totals(
    members: DataFrame,
    customer_totals: DataFrame,
    cutoff: datetime | None,
    redeemed_as_of: datetime | None = datetime.max,
) -> DataFrame:
    """Build the customer feature table from pre-aggregated receipt and product totals."""
    joined = _parse_member_columns(members).join(customer_totals, "client_id", "left")
    return joined.selectExpr(
        *_feature_table_exprs(
            timestamp_literal(cutoff), timestamp_literal(redeemed_as_of)
        )
    )


def select_scoring_features(features: DataFrame) -> DataFrame:
    """Drop columns not needed for imputation or tiering, and round ``ltv_proxy`` to whole cents."""
    unused_columns = (
        "first_redeem_date",
        "first_purchase_dt_pre",
        "last_purchase_dt_pre",
    )
    return with_columns(features, ltv_proxy=LIFETIME_VALUE).drop(
        *unused_columns, *LIFETIME_FEATURES
    )


def compute_recency_fill_value(features: DataFrame) -> float | None:
    """Return the recency to impute for members without history, or ``None`` if all lack history."""
    return features.selectExpr(_RECENCY_FILL_EXPR).first()[0]


def compute_recency_fill_value_from_lines(
    members: DataFrame, purchases: DataFrame, cutoff: datetime | None
) -> float | None:
    """Compute the recency fill value from two purchase columns, skipping the feature table."""
    lines = drop_null_client_ids(filter_pre_cutoff(purchases, cutoff))
    last_purchase = "max(CAST(transaction_datetime AS TIMESTAMP_NTZ))"
    recency = (
        f"CAST({elapsed_days(last_purchase, timestamp_literal(cutoff))} AS DOUBLE)"
    )
    customer_recency = lines.groupBy("client_id").agg(
        *named_columns(recency_days_pre=recency)
    )
    return compute_recency_fill_value(
        customer_recency.join(members, "client_id", "semi")
    )


def impute_features(
    features: DataFrame, cutoff: datetime | None, recency_fill_value: float | None
) -> DataFrame:
    """Prepare the feature table for modelling.

    Tenure is measured up to the cutoff. Members without history get ``is_new_customer`` 1, zero
    activity and a recency of ``recency_fill_value``. Age and tenure are not imputed or clipped.
    """
    return with_columns(
        features,
        **_imputed(timestamp_literal(cutoff), double_literal(recency_fill_value)),
    )


def select_model_inputs(imputed: DataFrame) -> DataFrame:
    """Select ``client_id`` and the model input columns."""
    return imputed.selectExpr("client_id", *MODEL_INPUTS)


def backfill_model_inputs(
    members: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    days_back: Sequence[int] = BACKFILL_DAYS,
) -> DataFrame:
    """Build each member's point-in-time model inputs, including redemptions, at several cutoffs."""
    latest_purchase = compute_leakage_cutoff(purchases, days=0)
    cutoffs = {
        days: latest_purchase and latest_purchase - timedelta(days=days)
        for days in days_back
    }
    snapshots = {
        days: Snapshot(cutoff, redeemed_as_of=cutoff)
        for days, cutoff in cutoffs.items()
    }
    lines = filter_pre_cutoff(purchases, cutoffs[min(days_back)])
    inputs = build_snapshot_inputs(members, [lines], products, snapshots)
    return inputs.selectExpr(
        "client_id", "snapshot AS cutoff_days", "cutoff", *MODEL_INPUTS
    )


def build_snapshot_inputs(
    members: DataFrame,
    shards: Sequence[DataFrame],
    products: DataFrame,
    snapshots: Mapping[int, Snapshot],
) -> DataFrame:
    """Build the model inputs, ``cutoff`` and ``ltv_proxy`` for each member and ``snapshot`` id.

    Purchases are shuffled no more often than for a single snapshot: rows are exploded per snapshot
    only after line items have been reduced to receipts and to customer-product pairs.
    """
    lines = union_shards(
        with_columns(df, shard=str(shard_index))
        for shard_index, df in enumerate(shards)
    )
    explode_snapshots = explode_structs(
        [
            named_struct(
                snapshot=snapshot_id,
                cutoff=timestamp_literal(cutoff),
                n_shards=n_shards,
                as_of=timestamp_literal(as_of),
            )
            for snapshot_id, (cutoff, n_shards, as_of) in snapshots.items()
        ]
    )
    keys = ["client_id", "snapshot"]
    receipts = dedup_receipts_across_shards(lines).selectExpr("*", explode_snapshots)
    receipt_totals = totals.aggregate_receipts(
        receipts.filter("shard < n_shards"), "cutoff", keys
    )
    product_totals = totals.aggregate_products(
        _aggregate_products_by_snapshot(lines, snapshots), products, keys
    )
    member_snapshots = _parse_member_columns(members).selectExpr("*", explode_snapshots)
    joined = member_snapshots.join(receipt_totals, keys, "left").join(
        product_totals, keys, "left"
    )
    features = joined.selectExpr(
        "snapshot", "cutoff", *_feature_table_exprs("cutoff", "as_of")
    )
    features = materialize(select_scoring_features(features))

    fill_values = features.groupBy("snapshot").agg(
        *named_columns(filler=_RECENCY_FILL_EXPR)
    )
    features = features.join(materialize_lookup_table(fill_values), "snapshot")
    imputed = with_columns(features, **_imputed("cutoff", "filler"))
    return imputed.selectExpr(*keys, "cutoff", *MODEL_INPUTS, "ltv_proxy")


def _aggregate_products_by_snapshot(
    lines: DataFrame, snapshots: Mapping[int, Snapshot]
) -> DataFrame:
    """Aggregate line items per customer, product and snapshot in a single aggregation."""
    format_filter = "shard < {} AND transaction_datetime <= {}".format
    snapshot_structs = [
        named_struct(
            snapshot=snapshot_id,
            **totals.line_agg_exprs(
                format_filter(snapshot.n_shards, timestamp_literal(snapshot.cutoff))
            ),
        )
        for snapshot_id, snapshot in snapshots.items()
    ]
    grouped = drop_null_client_ids(lines).groupBy("client_id", "product_id")
    aggregated = grouped.agg(
        *named_columns(views=f"array({', '.join(snapshot_structs)})")
    )
    return aggregated.selectExpr("client_id", "product_id", "inline(views)").filter(
        "n_lines > 0"
    )


def _parse_member_columns(members: DataFrame) -> DataFrame:
    require_columns(members, MEMBER_COLUMNS, "loyalty_members")
    return parse_card_dates(members).selectExpr(*MEMBER_COLUMNS)


def _feature_table_exprs(cutoff: str, redeemed_as_of: str) -> list[str]:
    return [
        *MEMBER_COLUMNS,
        *totals.feature_exprs(
            [*RECEIPT_FEATURES, *PRODUCT_FEATURES, *LIFETIME_FEATURES]
        ),
        f"{elapsed_days('first_issue_date', 'last_purchase_dt_pre')} AS tenure_days",
        f"CAST({elapsed_days('last_purchase_dt_pre', cutoff)} AS DOUBLE) AS recency_days_pre",
        f"IF(first_redeem_date <= {redeemed_as_of}, 1, 0) AS has_redeemed",
        "coalesce(total_revenue_full, 0D) AS ltv_proxy",
    ]


def _imputed(cutoff: str, recency_fill_value: str) -> dict[str, str]:
    return {
        "tenure_days": elapsed_days("first_issue_date", cutoff),
        "is_new_customer": "CAST(n_transactions_pre IS NULL AS INT)",
        **{name: f"coalesce({name}, 0)" for name in ACTIVITY_FEATURES},
        "recency_days_pre": f"coalesce(recency_days_pre, {recency_fill_value})",
    }
