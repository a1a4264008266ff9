"""Descriptive statistics for the campaign experiment, computed before any model is fitted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftline.functions.expressions import named_columns
from liftline.functions.numbers import sample_variance
from liftline.functions.uplift import arm_totals
from liftline.runtime import create_local_df
from liftline.schema import NUMERIC_INPUTS


def filter_valid_labels(cohort: DataFrame) -> DataFrame:
    """Keep the rows whose treatment flag and target are both 0 or 1."""
    return cohort.filter("treatment_flg IN (0, 1) AND target IN (0, 1)")


def count_arm_outcomes(cohort: DataFrame) -> DataFrame:
    """Count the customers in each combination of arm and outcome, excluding nulls."""
    labelled = cohort.dropna(subset=["treatment_flg", "target"])
    return labelled.groupBy("treatment_flg", "target").agg(*named_columns(n="count(*)"))


def response_rates(cohort: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each arm's size and response rate, and the average treatment effect."""
    totals = (
        filter_valid_labels(cohort).groupBy(*by).agg(*named_columns(**arm_totals()))
    )
    return totals.selectExpr(
        *by,
        "n_treated",
        "n_control",
        "try_divide(y_treated, n_treated) AS rate_treated",
        "try_divide(y_control, n_control) AS rate_control",
        "rate_treated - rate_control AS difference",
    )


def compute_covariate_balance(
    inputs: DataFrame, features: Sequence[str] = NUMERIC_INPUTS
) -> DataFrame:
    """Compute each feature's mean per arm and the standardized mean difference between arms."""
    feature_names_df = create_local_df(
        inputs.sparkSession, zip(features), "feature string"
    )
    unpivoted = inputs.unpivot("treatment_flg", list(features), "feature", "value")
    unpivoted = unpivoted.unionByName(feature_names_df, allowMissingColumns=True)
    treated, control = (f"IF(treatment_flg = {flag}, value, NULL)" for flag in (1, 0))
    pooled_stddev = (
        f"sqrt(({sample_variance(treated)} + {sample_variance(control)}) / 2)"
    )
    return unpivoted.groupBy("feature").agg(
        *named_columns(
            n_treated=f"count({treated})",
            n_control=f"count({control})",
            mean_treated=f"avg({treated})",
            mean_control=f"avg({control})",
            std_mean_difference=f"try_divide(avg({treated}) - avg({control}), {pooled_stddev})",
        )
    )
