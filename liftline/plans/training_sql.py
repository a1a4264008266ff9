"""DuckDB SQL reference queries for the training data."""

from liftline.plans.features_sql import MEMBER_INPUTS
from liftline.schema import NUMERIC_INPUTS

CATEGORY_VOCABULARY = """
SELECT gender, count(*) AS n FROM uplift_train JOIN loyalty_members USING (client_id)
WHERE gender IS NOT NULL GROUP BY gender
"""

UNUSABLE_TRAINING_ROWS = f"""
SELECT labels.*,
       CASE WHEN coalesce(treatment_flg, 2) NOT IN (0, 1) THEN 'treatment_flg'
            WHEN coalesce(target, 2) NOT IN (0, 1) THEN 'target'
            WHEN inputs.client_id IS NULL THEN 'client_id'
            WHEN age IS NULL THEN 'age'
            WHEN tenure_days IS NULL THEN 'tenure_days'
            WHEN recency_days_pre IS NULL THEN 'recency_days_pre' END AS offending_column
FROM uplift_train labels LEFT JOIN ({MEMBER_INPUTS}) inputs ON labels.client_id = inputs.client_id
WHERE offending_column IS NOT NULL
"""

DESIGN_MATRIX = f"""
SELECT client_id, treatment_flg, target,
       list_concat(CAST([{", ".join(NUMERIC_INPUTS)}] AS DOUBLE[]),
                   [CAST(if(gender = g, 1, 0) AS DOUBLE) FOR g IN gender_categories]) AS features,
       gender_categories
FROM (SELECT *, (SELECT coalesce(list(DISTINCT gender ORDER BY gender), [])
                 FROM uplift_train JOIN loyalty_members USING (client_id)
                 WHERE gender IS NOT NULL) AS gender_categories
      FROM uplift_train JOIN ({MEMBER_INPUTS}) USING (client_id))
WHERE treatment_flg IN (0, 1) AND target IN (0, 1)
  AND {" AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_INPUTS)}
"""
