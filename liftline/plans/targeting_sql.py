"""DuckDB SQL reference queries for the audience planning jobs."""

from liftline.plans.evaluation_sql import PREDICTIONS, ranked_predictions_sql
from liftline.schema import BUDGETS

SELECT_BY_BUDGET = f"""
SELECT algo, client_id, uplift_score, score_rank FROM ({ranked_predictions_sql()}) WHERE score_rank <= n // 5
"""

TOP_CUSTOMERS = f"""
SELECT algo, score_rank, client_id, p_treatment, p_control, uplift_score
FROM ({ranked_predictions_sql()}) WHERE score_rank <= 10
"""

SCORE_SUMMARY = f"""
SELECT algo, count(*) AS n, avg(uplift_score) AS mean_uplift,
       stddev_samp(uplift_score) AS std_uplift, min(uplift_score) AS min_uplift,
       quantile_cont(uplift_score, 0.25) AS q25, quantile_cont(uplift_score, 0.5) AS q50,
       quantile_cont(uplift_score, 0.75) AS q75, max(uplift_score) AS max_uplift
FROM ({PREDICTIONS}) GROUP BY algo
"""

INCREMENTAL_GAIN = " UNION ALL ".join(
    f"""
    SELECT algo, '{audience}' AS audience, count(*) FILTER ({predicate}) AS n_rows,
           count(*) FILTER ({predicate} AND treatment_flg = 1) AS n_treated,
           count(*) FILTER ({predicate} AND treatment_flg = 0) AS n_control,
           count(*) FILTER ({predicate} AND treatment_flg = 1 AND target = 1) AS y_treated,
           count(*) FILTER ({predicate} AND treatment_flg = 0 AND target = 1) AS y_control,
           y_treated - y_control * (n_treated / nullif(n_control, 0)) AS gain
    FROM holdout_scores GROUP BY algo
    """
    for audience, predicate in (
        ("All", "true"),
        ("Include", "p_treatment > p_control"),
        ("Exclude", "p_treatment <= p_control"),
    )
)

RECOMMENDATION_SUMMARY = f"""
SELECT algo, audience AS recommendation, n_rows AS n,
       100 * n_rows / sum(n_rows) OVER (PARTITION BY algo) AS pct
FROM ({INCREMENTAL_GAIN}) WHERE audience <> 'All'
"""

_LABELLED_PREDICTIONS = (
    f"FROM ({PREDICTIONS}) WHERE treatment_flg IN (0, 1) AND target IN (0, 1)"
)

POLICY_VALUE = f"""
WITH shares AS (
    SELECT *, nullif(nullif(avg(treatment_flg) OVER (PARTITION BY algo), 0), 1) AS share
    FROM ({ranked_predictions_sql(_LABELLED_PREDICTIONS)})),
scores AS (
    SELECT algo, n, score_rank, unnest({list(BUDGETS)}) AS budget_pct,
           uplift_score + if(treatment_flg = 1, (target - p_treatment) / share,
                             (p_control - target) / (1 - share)) AS score
    FROM shares),
terms AS (
    SELECT *, n * budget_pct // 100 AS n_selected,
           CAST(score_rank <= n_selected AS INT) * score AS own,
           own - score * (n_selected / n) AS more
    FROM scores)
SELECT algo, budget_pct, n_selected, sum(own) AS gain, sqrt(count(*) * var_samp(own)) AS gain_se,
       sum(more) AS lead, sqrt(count(*) * var_samp(more)) AS lead_se
FROM terms GROUP BY ALL
"""
