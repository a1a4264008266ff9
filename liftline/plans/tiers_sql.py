"""DuckDB SQL reference queries for the LTV tiers and the tiered modelling dataset."""

from liftline.plans.features_sql import imputed_features_sql, lifetime_features_sql

_TIER_LABELS = "['Low', 'Medium-low', 'Medium-high', 'High']"

ALL_TIERS = f"""
SELECT {_TIER_LABELS}[i] AS ltv_cluster, CAST(i AS INTEGER) AS tier_number FROM range(1, 5) t(i)
"""

# Maps ``ltv_proxy`` to a tier using the thresholds saved with the deployed forests.
STORED_TIER = """
CASE WHEN ltv_proxy <= 3146.66 THEN 'Low' WHEN ltv_proxy <= 6111.35 THEN 'Medium-low'
     WHEN ltv_proxy <= 11101.9225 THEN 'Medium-high' ELSE 'High' END
"""


def _rank_tiers_sql(lines_table: str = "purchases") -> str:
    return f"""
    SELECT *, row_number() OVER (ORDER BY ltv_proxy, client_id) AS value_rank,
           {_TIER_LABELS}[CAST(ceil(4 * value_rank / count(*) OVER ()) AS INTEGER)] AS ltv_cluster
    FROM (SELECT client_id, round(coalesce(total_revenue_full, 0), 2) AS ltv_proxy
          FROM loyalty_members LEFT JOIN ({lifetime_features_sql(lines_table)}) USING (client_id))
    """


def ltv_tiers_sql(lines_table: str = "purchases") -> str:
    """Build the query for each member's LTV and tier from a table of purchase line items."""
    return f"""
    WITH ranked AS ({_rank_tiers_sql(lines_table)}),
    edged AS (
        SELECT *, (SELECT quantile_cont(ltv_proxy, [0, 0.25, 0.5, 0.75, 1]) FROM ranked) AS edges
        FROM ranked),
    cut AS (
        SELECT *, CASE WHEN ltv_proxy <= edges[2] THEN 'Low'
                       WHEN ltv_proxy <= edges[3] THEN 'Medium-low'
                       WHEN ltv_proxy <= edges[4] THEN 'Medium-high' ELSE 'High' END AS by_value
        FROM edged),
    checked AS (
        SELECT *, len(list_distinct(edges)) < 5
                  OR (SELECT count(DISTINCT by_value) FROM cut) < 4 AS used_fallback
        FROM cut)
    SELECT client_id, ltv_proxy, if(used_fallback, ltv_cluster, by_value) AS ltv_cluster,
           used_fallback
    FROM checked
    """


LTV_RANK_TIERS = _rank_tiers_sql()
LTV_TIERS = ltv_tiers_sql()

TIER_COUNTS = f"""
SELECT ltv_cluster, tier_number, count(client_id) AS n, min(ltv_proxy) AS min_ltv,
       max(ltv_proxy) AS max_ltv, sum(ltv_proxy) AS total_ltv
FROM ({ALL_TIERS}) LEFT JOIN ({LTV_TIERS}) USING (ltv_cluster) GROUP BY ALL
"""

TIER_THRESHOLD_DRIFT = f"""
SELECT stored_cluster, fitted_cluster, count(client_id) AS n
FROM (SELECT ltv_cluster AS stored_cluster, unnest({_TIER_LABELS}) AS fitted_cluster FROM ({ALL_TIERS}))
LEFT JOIN (SELECT client_id, {STORED_TIER} AS stored_cluster, ltv_cluster AS fitted_cluster
           FROM ({LTV_TIERS})) USING (stored_cluster, fitted_cluster)
GROUP BY ALL
"""

LTV_THRESHOLDS = f"""
WITH members AS ({LTV_RANK_TIERS})
SELECT max(q25) AS q25, max(q50) AS q50, max(q75) AS q75,
       count(*) FILTER (ltv_proxy <= q25) AS n_low,
       count(*) FILTER (ltv_proxy > q25 AND ltv_proxy <= q50) AS n_medium_low,
       count(*) FILTER (ltv_proxy > q50 AND ltv_proxy <= q75) AS n_medium_high,
       count(*) FILTER (ltv_proxy > q75) AS n_high
FROM (SELECT ltv_proxy, (SELECT quantile_cont(ltv_proxy, 0.25) FROM members) AS q25,
             (SELECT quantile_cont(ltv_proxy, 0.5) FROM members) AS q50,
             (SELECT quantile_cont(ltv_proxy, 0.75) FROM members) AS q75
      FROM members)
"""

MODELING_DATASET = f"""
SELECT *
FROM (SELECT 'train' AS cohort, client_id, treatment_flg, target FROM uplift_train
      UNION ALL SELECT 'test', client_id, NULL, NULL FROM uplift_test)
LEFT JOIN (SELECT f.* REPLACE (t.ltv_proxy AS ltv_proxy), ltv_cluster
           FROM ({imputed_features_sql()}) f JOIN ({LTV_TIERS}) t USING (client_id)) USING (client_id)
"""
