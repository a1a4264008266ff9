"""Estimate a campaign's effect on sales by product category and test it for significance.

Spend varies far more between customers than any campaign changes it. Part of that variance is
explained by a customer's pre-period spend on the same products. Adjusting for it (CUPED) keeps the
estimate unbiased and reduces its standard error (Deng, Xu, Kohavi and Walker, 2013). With many
categories, some differences look significant by chance, so the false discovery rate is controlled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from liftline.functions.expressions import with_columns, named_columns, quoted
from liftline.functions.numbers import (
    normalize_double_key,
    double_literal,
    exact_sum,
    two_sided_p_value,
)
from liftline.functions.times import timestamp_literal
from liftline.operators.combine import bloom_semi_join
from liftline.operators.ranking import with_rank
from liftline.schema import ARMS, LINE_COLUMNS, require_columns

FALSE_DISCOVERY_RATE = 0.05

_LINE_DEDUP_COLUMNS = (
    "client_id",
    "transaction_id",
    "transaction_datetime",
    *LINE_COLUMNS,
)


def aggregate_pre_post_spend(
    lines_df: DataFrame,
    products_df: DataFrame,
    cohort_df: DataFrame,
    start: datetime | None,
    category_col: str,
) -> DataFrame:
    """Sum spend ``before`` and ``after`` the start time, per customer and product category.

    Duplicate or redelivered line items count once, and those without a timestamp are dropped.
    Unknown products fall in the null category. A Bloom filter drops most rows outside the cohort as
    they are read. The rest are shuffled on all columns to avoid skew from high-volume customers.
    """
    require_columns(lines_df, _LINE_DEDUP_COLUMNS, "purchases")
    require_columns(products_df, ["product_id", category_col], "products")
    cohort_lines_df = bloom_semi_join(
        lines_df.select(*_LINE_DEDUP_COLUMNS), cohort_df.select("client_id")
    )
    amount_exprs = {
        name: normalize_double_key(name)
        for name in ("product_quantity", "trn_sum_from_iss")
    }
    deduped_df = with_columns(
        cohort_lines_df.filter("transaction_datetime IS NOT NULL"), **amount_exprs
    ).distinct()
    categorized_df = deduped_df.join(
        products_df.select("product_id", quoted(category_col)), "product_id", "left"
    )

    def spend_expr(operator: str) -> str:
        in_period = f"transaction_datetime {operator} {timestamp_literal(start)}"
        return f"nvl({exact_sum('trn_sum_from_iss', in_period)}, 0)"

    grouped = categorized_df.groupBy("client_id", quoted(category_col))
    return grouped.agg(*named_columns(before=spend_expr("<="), after=spend_expr(">")))


def estimate_adjusted_effects(
    spend_df: DataFrame, cohort_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the treatment effect on spend ``after`` per group, adjusted for spend ``before``.

    ``spend_df`` has at most one row per customer and group. Customers without a row have zero spend
    and affect means and variances only through the arm sizes. ``gap`` is the treatment mean minus
    the control mean. ``effect`` is ``gap`` minus ``slope`` times the pre-period difference. The
    slope is fitted within arms, and is 0 if pre-period spend has no variance. The estimates are null
    if an arm is empty, and their standard errors are null if an arm has a single customer.
    ``p_value`` is null if the standard error is null or zero.
    """
    require_columns(cohort_df, ["client_id", "treatment_flg"], "the experiment")
    assignments_df = cohort_df.select("client_id", "treatment_flg").filter(
        "treatment_flg IN (0, 1)"
    )
    counts_df = assignments_df.selectExpr(
        *(f"count_if(treatment_flg = {flag})" for flag in ARMS.values())
    )
    arm_sizes = {arm: f"{size}D" for arm, size in zip(ARMS, counts_df.first())}
    moments = {
        f"{arm}_{k}": sql
        for arm in ARMS
        for k, sql in _moment_exprs(arm, arm_sizes[arm]).items()
    }
    by = [quoted(name) for name in by]
    grouped = spend_df.join(assignments_df, "client_id").groupBy(*by)
    moments_df = grouped.agg(*named_columns(n_buyers="count_if(after > 0)", **moments))

    def standard_error_expr(slope: str) -> str:
        residual_ss = (
            "greatest({0}_yy - 2 * {1} * {0}_xy + {1} * {1} * {0}_xx, 0)".format
        )
        variance_terms = (
            f"try_divide({residual_ss(arm, slope)}, {n} * ({n} - 1))"
            for arm, n in arm_sizes.items()
        )
        return f"sqrt({' + '.join(variance_terms)})"

    slope = "nvl(try_divide(treatment_xy + control_xy, treatment_xx + control_xx), 0)"
    effects_df = with_columns(moments_df, slope=slope).select(
        *by,
        "n_buyers",
        *named_columns(
            spend_treated="treatment_y",
            spend_control="control_y",
            gap="treatment_y - control_y",
            gap_se=standard_error_expr("0"),
            slope="slope",
            effect="treatment_y - control_y - slope * (treatment_x - control_x)",
            effect_se=standard_error_expr("slope"),
        ),
    )
    return with_columns(
        effects_df, p_value=two_sided_p_value("try_divide(effect, effect_se)")
    )


def apply_benjamini_hochberg(
    tests_df: DataFrame, fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add ``is_discovery``, controlling the false discovery rate at ``fdr``.

    Uses the Benjamini-Hochberg (1995) procedure: find the largest ``p_value`` that is at most
    ``fdr * rank / n`` and flag all p-values up to it. Rows with a null p-value do not count as tests.
    """
    if not 0 < fdr < 1:
        raise ValueError("the false discovery rate must lie between 0 and 1")
    ranked_df = with_rank(
        with_columns(tests_df, _tested="p_value IS NOT NULL"), ["p_value"], ["_tested"]
    )
    meets_threshold = f"p_value <= {double_literal(fdr)} * rank / n_ranked"
    p_value_cutoff = (
        ranked_df.filter(meets_threshold).selectExpr("max(p_value)").first()[0]
    )
    flagged_df = with_columns(
        ranked_df, is_discovery=f"(p_value <= {double_literal(p_value_cutoff)}) IS TRUE"
    )
    return flagged_df.drop("_tested", "rank", "n_ranked")


def _moment_exprs(arm: str, arm_size: str) -> dict[str, str]:
    """Build SQL for an arm's mean pre (x) and post (y) spend and centered sums of products."""
    mask_to_arm = f"IF(treatment_flg = {ARMS[arm]}, {{}}, NULL)".format
    values = {"x": mask_to_arm("before"), "y": mask_to_arm("after")}
    moments = {
        name: f"try_divide(nvl({exact_sum(v)}, 0), {arm_size})"
        for name, v in values.items()
    }
    for name in ("xx", "xy", "yy"):
        left, right = map(values.get, name)
        # Add the covariance within buyers to the between-group term for buyers vs. zero spenders.
        within = f"covar_pop({left}, {right}) * int(min({left}) < max({left}))"
        between = f"avg({left}) * avg({right}) * try_divide({arm_size} - count({left}), {arm_size})"
        moments[name] = f"nvl(count({left}) * ({within} + {between}), 0)"
    return moments
