"""Test treatment effects per product category against NumPy and known simulated effects."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from liftline.functions.numbers import two_sided_p_value
from liftline.operators import sales_effects
from liftline.plans import experiment, experiment_sql
from liftline.runtime import create_local_df
from tests.support import assert_matches_sql, assert_same_rows

COHORT_SCHEMA = "client_id string, treatment_flg int"
SPEND_SCHEMA = "client_id string, category int, before double, after double"
START = datetime(2024, 3, 9)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_effect_sizes_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    effects_df = experiment.campaign_effect_by_category(spark, data_dir).drop(
        "p_value", "is_discovery"
    )
    assert_matches_sql(effects_df, data_dir, experiment_sql.CATEGORY_EFFECT_SIZES)


def test_p_values_are_accurate_for_extreme_z_scores(spark):
    z_scores_df = create_local_df(
        spark, zip([0.0, 0.3, -1.96, 5.0, 30.0, 1e9, None]), "z double"
    )
    for z, p in z_scores_df.selectExpr("z", two_sided_p_value("z")).collect():
        assert (
            p is None
            if z is None
            else math.isclose(p, math.erfc(abs(z) / 2**0.5), rel_tol=2e-7)
        )


def test_adjustment_recovers_simulated_effects_with_smaller_standard_errors(spark):
    rng = np.random.default_rng(0)
    buyer_effects = np.array([4.0, -4.0, *[0.0] * 10])
    arm = rng.integers(0, 2, 3_000)
    is_buyer = rng.random((len(arm), len(buyer_effects))) < 0.5
    pre_spend = is_buyer * rng.gamma(2, 40, is_buyer.shape)
    post_spend = is_buyer * (
        0.5 * pre_spend
        + rng.normal(0, 5, is_buyer.shape)
        + arm[:, None] * buyer_effects
    )
    rows = [
        (str(i), int(j), pre_spend[i, j], post_spend[i, j])
        for i, j in zip(*is_buyer.nonzero())
    ]
    cohort_df = create_local_df(
        spark, [(str(i), int(flag)) for i, flag in enumerate(arm)], COHORT_SCHEMA
    )
    effects_df = sales_effects.estimate_adjusted_effects(
        create_local_df(spark, rows, SPEND_SCHEMA), cohort_df, ["category"]
    )
    actual = sorted(sales_effects.apply_benjamini_hochberg(effects_df, 0.001).collect())
    assert [row.is_discovery for row in actual] == list(buyer_effects != 0)
    for row, x, y, true_effect in zip(
        actual, pre_spend.T, post_spend.T, buyer_effects / 2, strict=True
    ):
        _, effect, slope = np.linalg.lstsq(
            np.column_stack([np.ones(len(x)), arm, x]), y
        )[0]
        adjusted_by_arm = [(y - slope * x)[arm == flag] for flag in (0, 1)]
        std_error = math.sqrt(
            sum(values.var(ddof=1) / len(values) for values in adjusted_by_arm)
        )
        assert (row.effect, row.slope, row.effect_se) == pytest.approx(
            (effect, slope, std_error)
        )
        assert abs(row.effect - true_effect) < 4 * row.effect_se < row.gap_se


def test_pre_post_spend_deduplicates_lines_and_splits_at_campaign_start(spark):
    after_start = START + timedelta(microseconds=1)
    lines_df = create_local_df(
        spark,
        [
            *[("a", "t1", START, "tea", 1.0, 2.5)] * 3,
            ("a", "t2", after_start, "tea", 1.0, 2.5),
            ("a", "t3", after_start, "tea", 1.0, -1.0),
            ("a", "t4", None, "tea", 1.0, 50.0),
            ("a", "t5", after_start, "tea", 1.0, math.nan),
            ("a", "t5", after_start, "unlisted", None, 7.0),
        ],
        "client_id string, transaction_id string, transaction_datetime timestamp_ntz,"
        " product_id string, product_quantity double, trn_sum_from_iss double",
    )
    products_df = create_local_df(
        spark, [("tea", "drinks")], "product_id string, `top level` string"
    )
    cohort_df = create_local_df(spark, [("a", 1)], COHORT_SCHEMA)
    spend_df = sales_effects.aggregate_pre_post_spend(
        lines_df, products_df, cohort_df, START, "top level"
    )
    assert_same_rows(
        spend_df.collect(), [("a", "drinks", 2.5, 1.5), ("a", None, 0.0, 7.0)]
    )


def test_constant_covariate_has_zero_slope_and_single_customer_arm_has_null_se(spark):
    spend_df = create_local_df(
        spark, [(c, 0, 0.1, y) for c, y in zip("abcd", (3.0, 5, 7, 1))], SPEND_SCHEMA
    )
    cohort_df = create_local_df(spark, zip("abcd", (1, 1, 1, 0)), COHORT_SCHEMA)
    (row,) = sales_effects.estimate_adjusted_effects(spend_df, cohort_df).collect()
    assert (row.slope, row.gap, row.effect, row.effect_se, row.p_value) == (
        0,
        4,
        4,
        None,
        None,
    )


def test_benjamini_hochberg_applies_step_up_rule_and_treats_ties_equally(spark):
    p_values_df = create_local_df(
        spark, zip([0.02, 0.03, 0.03, 0.9, None, None, None]), "p_value double"
    )
    discoveries = (
        sales_effects.apply_benjamini_hochberg(p_values_df)
        .filter("is_discovery")
        .collect()
    )
    assert sorted(row.p_value for row in discoveries) == [0.02, 0.03, 0.03]
    with pytest.raises(ValueError, match="between 0 and 1"):
        sales_effects.apply_benjamini_hochberg(p_values_df, 5)
