"""DuckDB reference queries for the feature jobs, over views named after the raw tables."""

from liftline.schema import ACTIVITY_FEATURES, MODEL_INPUTS, POINT_COLUMNS


def _normalise_double_sql(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} + 0 END"


def _parse_card_date_sql(column: str) -> str:
    pattern = (
        "[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    )
    return f"""CASE WHEN regexp_full_match({column}, ' *{pattern} *')
                     AND NOT starts_with(trim({column}, ' '), '0000')
                    THEN try_cast(trim({column}, ' ') AS TIMESTAMP) END"""


def _elapsed_days_sql(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400e6) AS BIGINT)"


def cutoff(days: int = 14, lines: str = "purchases") -> str:
    """Return a scalar subquery for the leakage cutoff of the ``lines`` table."""
    return f"(SELECT max(transaction_datetime) - INTERVAL {days} DAY FROM {lines})"


def dedup_receipts_sql(lines: str = "purchases") -> str:
    """Return a query that deduplicates the ``lines`` table into receipts."""
    amounts = ", ".join(
        f"{_normalise_double_sql(c)} AS {c}" for c in ("purchase_sum", *POINT_COLUMNS)
    )
    return f"""
    SELECT DISTINCT client_id, transaction_id, transaction_datetime, {amounts} FROM {lines}
    """


def lifetime_features_sql(lines: str = "purchases") -> str:
    """Return a query that aggregates all receipts in the ``lines`` table by customer."""
    return f"""
    SELECT client_id, count(*) AS n_transactions_full, sum(purchase_sum) AS total_revenue_full,
           min(transaction_datetime) AS first_purchase_dt_full,
           max(transaction_datetime) AS last_purchase_dt_full
    FROM ({dedup_receipts_sql(lines)}) WHERE client_id IS NOT NULL GROUP BY client_id
    """


def _receipt_features_sql(days: int = 14, lines: str = "purchases") -> str:
    point_sums = ", ".join(f"sum({c}) AS total_{c}_pre" for c in POINT_COLUMNS)
    return f"""
    SELECT client_id, count(*) AS n_transactions_pre, sum(purchase_sum) AS total_revenue_pre,
           avg(purchase_sum) AS avg_basket_value_pre,
           min(transaction_datetime) AS first_purchase_dt_pre,
           max(transaction_datetime) AS last_purchase_dt_pre, {point_sums}
    FROM ({dedup_receipts_sql(lines)})
    WHERE client_id IS NOT NULL AND transaction_datetime <= {cutoff(days, lines)}
    GROUP BY client_id
    """


def _enriched_lines_sql(days: int = 14, lines: str = "purchases") -> str:
    return f"""
    SELECT client_id, transaction_id, transaction_datetime, l.product_id,
           {_normalise_double_sql("product_quantity")} AS product_quantity,
           {_normalise_double_sql("trn_sum_from_iss")} AS trn_sum_from_iss,
           is_alcohol, is_own_trademark, p.product_id IS NOT NULL AS known_product
    FROM {lines} l LEFT JOIN products p ON l.product_id = p.product_id
    WHERE transaction_datetime <= {cutoff(days, lines)}
    """


def _product_mix_sql(days: int = 14, lines: str = "purchases") -> str:
    return f"""
    SELECT client_id, count(*) AS n_product_lines,
           count(DISTINCT product_id) AS n_distinct_products,
           sum(product_quantity) AS total_quantity, sum(trn_sum_from_iss) AS total_iss_sum,
           avg(is_alcohol) AS share_alcohol_lines,
           avg(is_own_trademark) AS share_own_trademark_lines
    FROM ({_enriched_lines_sql(days, lines)}) WHERE client_id IS NOT NULL GROUP BY client_id
    """


PARSE_MEMBER_DATES = f"""
SELECT client_id, issued AS first_issue_date, redeemed AS first_redeem_date,
       m.first_issue_date IS NOT NULL AND issued IS NULL AS issue_unreadable,
       m.first_redeem_date IS NOT NULL AND redeemed IS NULL AS redeem_unreadable
FROM (SELECT *, {_parse_card_date_sql("first_issue_date")} AS issued,
             {_parse_card_date_sql("first_redeem_date")} AS redeemed
      FROM loyalty_members) m
"""


def customer_features(days: int = 14, lines: str = "purchases") -> str:
    """Return the feature table query, with the cutoff ``days`` before the latest purchase."""
    return f"""
    SELECT client_id, age, gender, d.first_issue_date, d.first_redeem_date,
           r.* EXCLUDE (client_id), p.* EXCLUDE (client_id), l.* EXCLUDE (client_id),
           {_elapsed_days_sql("d.first_issue_date", "last_purchase_dt_pre")} AS tenure_days,
           CAST({_elapsed_days_sql("last_purchase_dt_pre", cutoff(days, lines))} AS DOUBLE) AS recency_days_pre,
           CAST(d.first_redeem_date IS NOT NULL AS INTEGER) AS has_redeemed,
           coalesce(total_revenue_full, 0) AS ltv_proxy
    FROM loyalty_members
    JOIN ({PARSE_MEMBER_DATES}) d USING (client_id)
    LEFT JOIN ({_receipt_features_sql(days, lines)}) r USING (client_id)
    LEFT JOIN ({_product_mix_sql(days, lines)}) p USING (client_id)
    LEFT JOIN ({lifetime_features_sql(lines)}) l USING (client_id)
    """


def imputed_features_sql(days: int = 14, lines: str = "purchases") -> str:
    """Return ``customer_features`` with tenure as of the cutoff and missing history imputed."""
    zero_filled = ", ".join(f"coalesce({c}, 0) AS {c}" for c in ACTIVITY_FEATURES)
    return f"""
    SELECT * REPLACE ({zero_filled}, {_elapsed_days_sql("first_issue_date", cutoff(days, lines))} AS tenure_days,
                      coalesce(recency_days_pre, max(recency_days_pre) OVER () + 30)
                          AS recency_days_pre),
           CAST(f.n_transactions_pre IS NULL AS INTEGER) AS is_new_customer
    FROM ({customer_features(days, lines)}) f
    """


DEDUP_RECEIPTS = dedup_receipts_sql()
ENRICHED_PRE_CUTOFF_LINES = _enriched_lines_sql()
RECEIPT_FEATURES = _receipt_features_sql()
LIFETIME_FEATURES = lifetime_features_sql()
PRODUCT_MIX = _product_mix_sql()
CUSTOMER_FEATURES = customer_features()

MEMBER_INPUTS = (
    f"SELECT client_id, {', '.join(MODEL_INPUTS)} FROM ({imputed_features_sql()})"
)

MODEL_INPUTS_BACKFILL = " UNION ALL ".join(f"""
    SELECT client_id, {days} AS cutoff_days, {cutoff(days)} AS cutoff, {", ".join(MODEL_INPUTS)}
    FROM (SELECT * REPLACE (if(first_redeem_date <= {cutoff(days)}, 1, 0) AS has_redeemed)
          FROM ({imputed_features_sql(days)}))
    """ for days in (14, 28, 42, 56))
