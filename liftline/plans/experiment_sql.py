"""DuckDB reference queries for the experiment analysis jobs."""

from liftline.plans.features_sql import MEMBER_INPUTS, cutoff, dedup_receipts_sql
from liftline.plans.tiers_sql import LTV_TIERS
from liftline.schema import NUMERIC_INPUTS

_RESPONSE_RATE_AGGS = """
count(*) FILTER (treatment_flg = 1) AS n_treated, count(*) FILTER (treatment_flg = 0) AS n_control,
avg(target) FILTER (treatment_flg = 1) AS rate_treated,
avg(target) FILTER (treatment_flg = 0) AS rate_control, rate_treated - rate_control AS difference
"""

ARM_OUTCOME_COUNTS = """
SELECT treatment_flg, target, count(*) AS n FROM uplift_train
WHERE treatment_flg IS NOT NULL AND target IS NOT NULL GROUP BY ALL
"""

RESPONSE_RATES = (
    f"SELECT {_RESPONSE_RATE_AGGS} FROM uplift_train WHERE target IN (0, 1)"
)

CAMPAIGN_EFFECT_BY_TIER = f"""
SELECT coalesce(ltv_cluster, 'Unknown') AS ltv_cluster, {_RESPONSE_RATE_AGGS}
FROM uplift_train LEFT JOIN ({LTV_TIERS}) USING (client_id)
WHERE treatment_flg IN (0, 1) AND target IN (0, 1) GROUP BY 1
"""

ARM_BALANCE = f"""
WITH cohort AS MATERIALIZED (FROM uplift_train JOIN ({MEMBER_INPUTS}) USING (client_id))
""" + " UNION ALL ".join(
    f"""
    SELECT '{feature}' AS feature, count(t) AS n_treated, count(c) AS n_control,
           avg(t) AS mean_treated, avg(c) AS mean_control,
           (avg(t) - avg(c)) / nullif(sqrt((var_samp(t) + var_samp(c)) / 2), 0)
               AS std_mean_difference
    FROM (SELECT if(treatment_flg = 1, {feature}, NULL) AS t, if(treatment_flg = 0, {feature}, NULL) AS c
          FROM cohort)
    """ for feature in NUMERIC_INPUTS
)

# Cross join customers with days so that days without a purchase count as zero spend.
CAMPAIGN_SPEND_TIMELINE = f"""
WITH bought AS MATERIALIZED (
    SELECT client_id, sum(purchase_sum) AS spend,
           CAST(ceil((epoch_us(transaction_datetime) - epoch_us({cutoff()})) / 86400e6) AS INT)
               AS day_offset
    FROM ({dedup_receipts_sql()}) WHERE transaction_datetime IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT day_offset, treatment_flg = 1 AS t, treatment_flg = 0 AS c, coalesce(spend, 0) AS daily,
           sum(coalesce(spend, 0)) FILTER (day_offset >= 1)
               OVER (PARTITION BY client_id ORDER BY day_offset) AS total
    FROM (SELECT DISTINCT day_offset FROM bought) LEFT JOIN uplift_train ON true
    LEFT JOIN bought USING (client_id, day_offset))
SELECT day_offset, count(*) FILTER (t) AS n_treated, count(*) FILTER (c) AS n_control,
       avg(daily) FILTER (t) AS spend_treated, avg(daily) FILTER (c) AS spend_control,
       spend_treated - spend_control AS gap,
       sqrt(var_samp(daily) FILTER (t) / n_treated + var_samp(daily) FILTER (c) / n_control)
           AS gap_se,
       avg(total) FILTER (t) - avg(total) FILTER (c) AS total_gap,
       sqrt(var_samp(total) FILTER (t) / n_treated + var_samp(total) FILTER (c) / n_control)
           AS total_se
FROM grid GROUP BY day_offset
"""

# Cross join customers with categories. P-values are omitted because DuckDB has no normal CDF.
CATEGORY_EFFECT_SIZES = f"""
WITH cohort AS (SELECT client_id, treatment_flg = 1 AS t FROM uplift_train
                WHERE treatment_flg IN (0, 1)),
lines AS (
    SELECT DISTINCT client_id, transaction_id, transaction_datetime, product_id,
           if(isnan(product_quantity), NULL, product_quantity) AS quantity,
           if(isnan(trn_sum_from_iss), NULL, trn_sum_from_iss) AS amount
    FROM purchases SEMI JOIN cohort USING (client_id) WHERE transaction_datetime IS NOT NULL),
bought AS MATERIALIZED (
    SELECT client_id, category, sum(amount) FILTER (transaction_datetime <= {cutoff()}) AS x,
           sum(amount) FILTER (transaction_datetime > {cutoff()}) AS y
    FROM lines LEFT JOIN products USING (product_id) GROUP BY ALL),
grid AS MATERIALIZED (
    SELECT g.category, t, round(coalesce(x, 0), 9) AS x, round(coalesce(y, 0), 9) AS y
    FROM (SELECT DISTINCT category FROM bought) g JOIN cohort c ON true
    LEFT JOIN bought b ON b.client_id = c.client_id AND b.category IS NOT DISTINCT FROM g.category),
fitted AS (
    SELECT category, coalesce(sum(xy) / nullif(sum(xx), 0), 0) AS slope
    FROM (SELECT category, t, regr_sxy(y, x) AS xy, regr_sxx(y, x) AS xx FROM grid GROUP BY ALL)
    GROUP BY ALL),
arms AS (
    SELECT g.category, t, slope, count(*) FILTER (y > 0) AS n_buyers, avg(y) AS mean,
           var_samp(y) / count(*) AS error, avg(y - slope * x) AS adjusted,
           var_samp(y - slope * x) / count(*) AS adjusted_error
    FROM grid g JOIN fitted f ON f.category IS NOT DISTINCT FROM g.category GROUP BY 1, 2, 3)
SELECT category, CAST(sum(n_buyers) AS BIGINT) AS n_buyers, max(mean) FILTER (t) AS spend_treated,
       max(mean) FILTER (NOT t) AS spend_control, spend_treated - spend_control AS gap,
       sqrt(max(error) FILTER (t) + max(error) FILTER (NOT t)) AS gap_se, slope,
       max(adjusted) FILTER (t) - max(adjusted) FILTER (NOT t) AS effect,
       sqrt(max(adjusted_error) FILTER (t) + max(adjusted_error) FILTER (NOT t)) AS effect_se
FROM arms GROUP BY category, slope
"""
