"""DuckDB reference query for the actuals used to backtest the value forecast."""

from liftline.plans.features_sql import cutoff, dedup_receipts_sql

WITHHELD_SPEND = f"""
SELECT client_id, count(transaction_datetime) AS n_receipts,
       round(coalesce(sum(purchase_sum) FILTER (is_withheld), 0), 2) AS actual_spend,
       coalesce(bool_or(is_withheld), false) AS returned
FROM loyalty_members
LEFT JOIN (SELECT *, transaction_datetime > {cutoff()} AS is_withheld FROM ({dedup_receipts_sql()}))
    USING (client_id)
GROUP BY client_id
"""
