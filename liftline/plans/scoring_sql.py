"""DuckDB reference queries for scoring with the deployed forests."""

from liftline.plans.features_sql import imputed_features_sql
from liftline.plans.ingestion_sql import BOTH_SHARDS
from liftline.plans.tiers_sql import ALL_TIERS, LTV_TIERS, STORED_TIER, ltv_tiers_sql
from liftline.schema import GENDERS, NUMERIC_INPUTS

_RECOMMENDATION = "if(uplift_score > 0, 'Include', 'Exclude') AS recommendation"

_SPLIT_FEATURE_VALUE = "CASE node.feature {} {} END".format(
    " ".join(f"WHEN '{name}' THEN {name}" for name in NUMERIC_INPUTS),
    " ".join(f"WHEN 'gender_{g}' THEN if(gender = '{g}', 1, 0)" for g in GENDERS),
)


def _member_scores_sql(lines: str = "purchases") -> str:
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (
        FROM ({imputed_features_sql(lines=lines)})
        WHERE {" AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_INPUTS)}),
    tree_nodes AS MATERIALIZED (
        SELECT tree_id, arm, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes) AS node
        FROM forest_trees),
    walk AS (
        SELECT client_id, unnest((SELECT list(tree_id) FROM forest_trees)) AS tree_id, 0 AS place
        FROM inputs
        UNION ALL
        SELECT client_id, tree_id,
               if({_SPLIT_FEATURE_VALUE} <= node.threshold, node.left_child, node.right_child)
        FROM walk JOIN tree_nodes USING (tree_id, place) JOIN inputs USING (client_id)
        WHERE node.feature IS NOT NULL)
    SELECT client_id,
           avg(node.p_buy ORDER BY tree_id) FILTER (arm = 'treatment') AS p_treatment,
           avg(node.p_buy ORDER BY tree_id) FILTER (arm = 'control') AS p_control,
           p_treatment - p_control AS uplift_score
    FROM walk JOIN tree_nodes USING (tree_id, place) WHERE node.feature IS NULL GROUP BY client_id
    """


def _contact_list_sql(lines: str = "purchases") -> str:
    return f"""
    SELECT client_id, ltv_proxy, ltv_cluster, p_treatment, p_control, uplift_score,
           {_RECOMMENDATION},
           row_number() OVER (ORDER BY uplift_score DESC NULLS LAST, client_id) AS score_rank
    FROM uplift_test LEFT JOIN ({ltv_tiers_sql(lines)}) USING (client_id)
    LEFT JOIN ({_member_scores_sql(lines)}) USING (client_id)
    """


CONTACT_LIST = _contact_list_sql()

SCORE_MEMBERS_FROM_BUNDLE = f"""
SELECT client_id, p_treatment, p_control, uplift_score, {_RECOMMENDATION}, ltv_proxy,
       {STORED_TIER} AS ltv_cluster
FROM ({LTV_TIERS}) LEFT JOIN ({_member_scores_sql()}) USING (client_id)
"""

RECOMMENDED_TIER_MIX = f"""
SELECT *, 100 * n_included / nullif(sum(n_included) OVER (), 0) AS pct_of_included
FROM (SELECT ltv_cluster, count(client_id) AS n_customers,
             count(*) FILTER (recommendation = 'Include') AS n_included
      FROM ({ALL_TIERS}) LEFT JOIN ({CONTACT_LIST}) USING (ltv_cluster) GROUP BY ltv_cluster)
"""

CONTACT_LIST_CHANGES = f"""
SELECT client_id, a.uplift_score AS old_uplift_score, b.uplift_score AS new_uplift_score,
       a.recommendation AS old_recommendation, b.recommendation AS new_recommendation,
       a.ltv_cluster AS old_ltv_cluster, b.ltv_cluster AS new_ltv_cluster
FROM ({CONTACT_LIST}) a JOIN ({_contact_list_sql(BOTH_SHARDS)}) b USING (client_id)
WHERE a.recommendation <> b.recommendation OR a.ltv_cluster <> b.ltv_cluster
"""
