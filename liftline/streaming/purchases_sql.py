"""DuckDB reference queries for the purchase streams' output once all input is processed."""

from liftline.plans.features_sql import DEDUP_RECEIPTS, LIFETIME_FEATURES
from liftline.plans.tiers_sql import STORED_TIER

STREAM_RECEIPTS = DEDUP_RECEIPTS

STREAM_LIFETIME_VALUE = f"""
SELECT *, {STORED_TIER} AS ltv_cluster
FROM (SELECT client_id, n_transactions_full,
             round(coalesce(total_revenue_full, 0), 2) AS ltv_proxy, last_purchase_dt_full
      FROM ({LIFETIME_FEATURES}))
"""
