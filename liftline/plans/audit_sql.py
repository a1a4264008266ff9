"""DuckDB reference queries for the audit jobs."""

from liftline.plans.features_sql import (
    DEDUP_RECEIPTS,
    MEMBER_INPUTS,
    PARSE_MEMBER_DATES,
    cutoff,
)
from liftline.schema import MODEL_INPUTS, POINT_FEATURES
from liftline.sources.tables import RAW_TABLES

_COHORTS = {"train": "uplift_train", "test": "uplift_test"}

_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, CAST(count(*) OVER () AS INTEGER) AS n_cols,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS dtype
    FROM (DESCRIBE {table})
    """ for table in RAW_TABLES)

_UNPIVOTED_VALUES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, text
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {table})
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    """ for table in RAW_TABLES)

_VALUE_COUNTS = f"""
SELECT table_name, column_name,
       CASE WHEN dtype <> 'double' THEN text WHEN text = '-0.0' THEN '0.0'
            WHEN text NOT LIKE '%nan' THEN text END AS value_text,
       count(*) AS n
FROM ({_UNPIVOTED_VALUES}) JOIN ({_COLUMNS}) USING (table_name, column_name) GROUP BY ALL
"""

RAW_DATA_AUDIT = f"""
SELECT table_name, column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, n_cols, dtype,
       100 * sum(if(value_text IS NULL, n, 0)) / sum(n) AS null_pct, count(value_text) AS n_unique
FROM ({_COLUMNS}) LEFT JOIN ({_VALUE_COUNTS}) USING (table_name, column_name) GROUP BY ALL
"""

LOW_CARDINALITY_COUNTS = f"""
SELECT * FROM ({_VALUE_COUNTS})
QUALIFY count(value_text) OVER (PARTITION BY table_name, column_name) <= 10
"""

KEY_OVERLAP = " UNION ALL ".join(
    f"""
    SELECT '{left}' AS left_table, '{right}' AS right_table, count(DISTINCT client_id) AS n_left,
           (SELECT count(DISTINCT client_id) FROM {right}) AS n_right,
           count(DISTINCT client_id) FILTER (client_id IN (SELECT client_id FROM {right}))
               AS n_overlap
    FROM {left}
    """
    for left, right in (
        ("loyalty_members", "purchases"),
        ("loyalty_members", "uplift_train"),
        ("loyalty_members", "uplift_test"),
        ("uplift_train", "uplift_test"),
    )
)

PURCHASE_WINDOW = f"""
SELECT min(transaction_datetime) AS min_dt, max(transaction_datetime) AS max_dt,
       {cutoff()} AS cutoff, count(DISTINCT transaction_id) AS n_transactions,
       count(*) AS n_dedup_rows, count(DISTINCT transaction_id) = count(*) AS is_consistent
FROM ({DEDUP_RECEIPTS})
"""

RECEIPT_CONFLICTS = f"""
SELECT transaction_id, count(*) AS n_versions, count(DISTINCT client_id) AS n_clients,
       min(purchase_sum) AS min_purchase_sum, max(purchase_sum) AS max_purchase_sum
FROM ({DEDUP_RECEIPTS}) GROUP BY transaction_id HAVING count(*) > 1
"""

HISTORY_COVERAGE = f"""
SELECT count(*) AS n_members,
       count(*) FILTER (NOT EXISTS (
           FROM purchases p WHERE p.client_id = m.client_id AND transaction_datetime <= {cutoff()}
       )) AS n_no_pre,
       count(*) FILTER (NOT EXISTS (FROM purchases p WHERE p.client_id = m.client_id)) AS n_no_full
FROM loyalty_members m
"""

COHORT_MATCH_CHECK = " UNION ALL ".join(f"""
    SELECT '{cohort}' AS cohort, count(*) AS n_rows, count(*) - count(m.client_id) AS n_unmatched,
           count(*) - count(age) AS n_missing
    FROM {table} c LEFT JOIN loyalty_members m ON c.client_id = m.client_id
    """ for cohort, table in _COHORTS.items())

LEAKAGE_AUDIT = " UNION ALL ".join(f"""
    SELECT '{cohort}' AS cohort, count(DISTINCT client_id) AS n_members,
           count(transaction_datetime) AS n_receipts_after,
           coalesce(sum(purchase_sum), 0) AS revenue_after,
           count(DISTINCT client_id) FILTER (transaction_datetime IS NOT NULL) AS n_buyers_after,
           count(DISTINCT client_id) FILTER (first_redeem_date > {cutoff()}) AS n_redeemed_after,
           count(DISTINCT client_id) FILTER (first_issue_date > {cutoff()}) AS n_issued_after
    FROM {table} JOIN ({PARSE_MEMBER_DATES}) USING (client_id)
    LEFT JOIN (FROM ({DEDUP_RECEIPTS}) WHERE transaction_datetime > {cutoff()}) USING (client_id)
    """ for cohort, table in _COHORTS.items())

# Predicates matching values that fail request validation. Unlisted fields must be non-negative.
_RANGE_VIOLATIONS = {
    "age": "NOT BETWEEN 14 AND 120",
    "gender": "NOT IN ('M', 'F', 'U')",
    **dict.fromkeys(POINT_FEATURES, "> 'infinity'"),
    "share_alcohol_lines": "NOT BETWEEN -1e-6 AND 1 + 1e-6",
    "share_own_trademark_lines": "NOT BETWEEN -1e-6 AND 1 + 1e-6",
    "has_redeemed": "NOT IN (0, 1)",
    "is_new_customer": "NOT IN (0, 1)",
}

MODEL_INPUT_RANGE_CHECK = f"WITH inputs AS MATERIALIZED ({MEMBER_INPUTS})" + " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field, count(*) AS n_members, count(*) - count({field}) AS n_null,
           count(*) FILTER ({field} {_RANGE_VIOLATIONS.get(field, "< -1e-6")}) AS n_out_of_range
    FROM inputs
    """ for field in MODEL_INPUTS
)
