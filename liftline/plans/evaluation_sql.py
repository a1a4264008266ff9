"""DuckDB reference queries for the model evaluation jobs."""

from liftline.plans.tiers_sql import LTV_TIERS

PREDICTIONS = "SELECT *, p_treatment - p_control AS uplift_score FROM holdout_scores"

_TIERED_PREDICTIONS = f"""
SELECT p.*, coalesce(ltv_cluster, 'Unknown') AS ltv_cluster
FROM ({PREDICTIONS}) p LEFT JOIN ({LTV_TIERS}) USING (client_id)
"""


def ranked_predictions_sql(
    source_sql: str = PREDICTIONS, group_by: str = "algo"
) -> str:
    """Return SQL that adds ``score_rank`` and the group size ``n`` to each prediction."""
    return f"""
    SELECT *, count(*) OVER (PARTITION BY {group_by}) AS n,
           row_number() OVER (PARTITION BY {group_by} ORDER BY uplift_score DESC, client_id) AS score_rank
    FROM ({source_sql})
    """


def _auc_sql(source_sql: str = PREDICTIONS, group_by: str = "algo") -> str:
    return f"""
    WITH own AS (SELECT *, if(treatment_flg = 1, p_treatment, p_control) AS score FROM ({source_sql})),
    beaten AS (
        SELECT *, (sum(1 - target) OVER (PARTITION BY {group_by}, treatment_flg ORDER BY score)
                   - sum(1 - target) OVER (PARTITION BY {group_by}, treatment_flg, score) / 2)
                  / nullif(sum(1 - target) OVER (PARTITION BY {group_by}, treatment_flg), 0) AS share
        FROM own)
    SELECT {group_by}, count(*) FILTER (treatment_flg = 1) AS n_treated,
           count(*) FILTER (treatment_flg = 0) AS n_control,
           avg(share) FILTER (treatment_flg = 1 AND target = 1) AS auc_treatment,
           avg(share) FILTER (treatment_flg = 0 AND target = 1) AS auc_control
    FROM beaten GROUP BY {group_by}
    """


def _qini_curve_sql(source_sql: str = PREDICTIONS, group_by: str = "algo") -> str:
    return f"""
    WITH running AS (
        SELECT {group_by}, n, score_rank AS n_top, score_rank / n AS fraction,
               coalesce(sum(if(treatment_flg = 1, target, 0)) OVER w
                        - sum(if(treatment_flg = 0, target, 0)) OVER w
                          * (sum(if(treatment_flg = 1, 1, 0)) OVER w
                             / nullif(sum(if(treatment_flg = 0, 1, 0)) OVER w, 0)), 0) AS gain
        FROM ({ranked_predictions_sql(source_sql, group_by)}) WINDOW w AS (PARTITION BY {group_by} ORDER BY score_rank))
    SELECT {group_by}, n_top, fraction, gain,
           fraction * arg_max(gain, n_top) OVER (PARTITION BY {group_by}) AS gain_random
    FROM running WHERE n_top = n OR n_top % greatest(n // 20, 1) = 0
    """


def _qini_coefficient_sql(source_sql: str = PREDICTIONS, group_by: str = "algo") -> str:
    return f"""
    SELECT {group_by}, max(n_top) AS n_rows, CAST(count(*) AS INTEGER) AS n_points,
           coalesce(sum(area ORDER BY n_top), 0) AS qini_coefficient
    FROM (SELECT *, (fraction - lag(fraction) OVER w)
                    * (gain - gain_random + lag(gain - gain_random) OVER w) / 2 AS area
          FROM ({_qini_curve_sql(source_sql, group_by)}) WINDOW w AS (PARTITION BY {group_by} ORDER BY n_top))
    GROUP BY {group_by}
    """


def model_quality_sql(source_sql: str = PREDICTIONS, group_by: str = "algo") -> str:
    """Return SQL for each group's row count, per-arm AUCs, Qini coefficient and mean uplift."""
    return f"""
    SELECT {group_by}, n_rows, auc_treatment, auc_control, qini_coefficient, mean_uplift
    FROM ({_auc_sql(source_sql, group_by)}) JOIN ({_qini_coefficient_sql(source_sql, group_by)}) USING ({group_by})
    JOIN (SELECT {group_by}, avg(uplift_score) AS mean_uplift FROM ({source_sql}) GROUP BY {group_by}) USING ({group_by})
    """


ARM_AUC = _auc_sql()
QINI_CURVE = _qini_curve_sql()
QINI_COEFFICIENT = _qini_coefficient_sql()
MODEL_QUALITY_BY_TIER = model_quality_sql(_TIERED_PREDICTIONS, "algo, ltv_cluster")

MODEL_LEADERBOARD = f"""
SELECT * EXCLUDE (n_rows),
       CAST(rank() OVER (ORDER BY qini_coefficient DESC) AS INTEGER) AS board_rank
FROM ({model_quality_sql()})
"""

LEADERBOARD_UPSERT = f"""
SELECT * EXCLUDE (n_rows), if(algo = 'automl', 3, 1) AS revision FROM ({model_quality_sql()})
"""

BEST_MODEL_PREDICTIONS = f"""
SELECT client_id, algo, treatment_flg, target, uplift_score, p_treatment, p_control
FROM ({PREDICTIONS})
WHERE algo = (
    SELECT algo
    FROM ({QINI_COEFFICIENT})
    JOIN (VALUES ('logistic_regression', 1), ('random_forest', 2), ('boosted_trees', 3))
        AS candidates(algo, precedence) USING (algo)
    ORDER BY qini_coefficient DESC, precedence LIMIT 1)
"""

UPLIFT_BY_DECILE = f"""
SELECT algo, CAST(ceil(10 * score_rank / n) AS INTEGER) AS decile, count(*) AS n_rows,
       avg(uplift_score) AS mean_uplift, avg(target) FILTER (treatment_flg = 1) AS rate_treated,
       avg(target) FILTER (treatment_flg = 0) AS rate_control,
       rate_treated - rate_control AS observed_uplift
FROM ({ranked_predictions_sql()}) GROUP BY 1, 2
"""

MODEL_AGREEMENT = f"""
WITH scores AS (SELECT *, score_rank <= n // 5 AS selected FROM ({ranked_predictions_sql()})),
algos AS (SELECT DISTINCT algo FROM holdout_scores)
SELECT a.algo AS algo_a, other.algo AS algo_b, count(b.client_id) AS n_common,
       count(*) FILTER ((a.uplift_score > 0) = (b.uplift_score > 0)) AS n_same_recommendation,
       count(*) FILTER (a.selected AND b.selected) AS n_both_selected,
       nullif(corr(a.uplift_score, b.uplift_score), 'nan') AS uplift_correlation
FROM scores a JOIN algos other ON a.algo < other.algo
LEFT JOIN scores b ON b.algo = other.algo AND b.client_id = a.client_id
GROUP BY 1, 2
"""
