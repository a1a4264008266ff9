"""DuckDB reference queries for the incremental stores: a full rebuild from both shards."""

from liftline.plans.features_sql import customer_features, cutoff, lifetime_features_sql
from liftline.plans.ingestion_sql import BOTH_SHARDS

LIFETIME_FEATURES_MERGE = f"""
SELECT merged.*,
       CASE WHEN stored.client_id IS NULL THEN 'inserted'
            WHEN merged.n_transactions_full > stored.n_transactions_full THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM ({lifetime_features_sql(BOTH_SHARDS)}) merged
LEFT JOIN ({lifetime_features_sql()}) AS stored ON merged.client_id = stored.client_id
"""

CUSTOMER_FEATURES_REFRESH = f"""
SELECT *, {cutoff(lines=BOTH_SHARDS)} AS cutoff FROM ({customer_features(lines=BOTH_SHARDS)})
"""
