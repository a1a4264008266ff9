"""Test doubly robust gain estimates on simulated experiments with a known true gain."""

import pytest

from liftline.operators.metrics import with_uplift
from liftline.operators.policy import estimate_policy_value
from liftline.runtime import create_local_df

N_TRIALS, N_CUSTOMERS = 300, 1_000
PREDICTION_SCHEMA = "client_id string, treatment_flg int, target int, p_treatment double, p_control double"


def test_estimates_and_standard_errors_are_robust_to_miscalibration_and_unequal_arms(
    spark,
):
    """Treatment lifts response from 0.3 to 0.6 for the 20% of customers the model ranks first."""
    uniform_expr = "pmod(xxhash64(id, {}), 1000000) / 1e6".format
    trials_df = spark.range(N_TRIALS * N_CUSTOMERS).selectExpr(
        f"id DIV {N_CUSTOMERS} AS trial",
        "string(id) AS client_id",
        f"int({uniform_expr(1)} < 0.7) AS treatment_flg",
        f"int({uniform_expr(2)} < IF(id % 5 = 0 AND treatment_flg = 1, 0.6, 0.3)) AS target",
        "IF(id % 5 = 0, 0.95D, 0.4D) AS p_treatment",
        "0.1D AS p_control",
    )
    results_pdf = estimate_policy_value(
        with_uplift(trials_df), ["trial"], [20]
    ).toPandas()
    assert len(results_pdf) == N_TRIALS and set(results_pdf.n_selected) == {200}
    for metric, true_value in (("gain", 60), ("lead", 48)):
        estimates = results_pdf[metric]
        std_errors = results_pdf[f"{metric}_se"]
        assert abs(estimates.mean() - true_value) < 3 * estimates.sem()
        assert 0.91 < ((estimates - true_value).abs() < 1.96 * std_errors).mean() < 0.99


def test_estimates_are_null_without_control_customers(spark):
    rows = [("a", 1, 1, 0.6, 0.2), ("b", 1, 0, 0.3, 0.2), ("c", None, 1, 0.9, 0.1)]
    scored_df = with_uplift(
        create_local_df(spark, [*rows, ("d", 0, 1, None, 0.1)], PREDICTION_SCHEMA)
    )
    assert estimate_policy_value(scored_df, budgets=[50, 50]).collect() == [
        (50, 1, None, None, None, None)
    ]
    with pytest.raises(ValueError, match="between 0 and 100"):
        estimate_policy_value(scored_df, budgets=[120])
