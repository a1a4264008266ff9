"""Daily difference in mean spend between the treatment and control arms of an experiment.

Before the campaign, a balanced experiment shows no difference beyond its standard error. After the
campaign starts, the cumulative difference is the incremental revenue per treated customer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from liftline.functions.expressions import with_columns, named_columns, over
from liftline.functions.numbers import exact_sum
from liftline.functions.times import elapsed_days, timestamp_literal
from liftline.runtime import materialize
from liftline.schema import ARMS, require_columns


def build_spend_timeline(
    receipts: DataFrame, cohort: DataFrame, start: datetime | None
) -> DataFrame:
    """Return one row per ``day_offset`` with purchases; day 1 is the 24 hours after ``start``.

    Each arm's mean spend is taken over all its customers, counting non-buyers as 0. ``gap`` is the
    treated mean minus the control mean, and ``gap_se`` is its standard error. ``total_gap`` and
    ``total_se`` are the equivalents for cumulative spend from day 1, and are null before day 1. The
    mean is null for an empty arm, and the standard error is null if an arm has only one customer.

    Zero-spend rows are never materialized: means and variances account for them via the arm sizes.
    """
    require_columns(cohort, ["client_id", "treatment_flg"], "the experiment")
    arm_sizes = cohort.selectExpr(
        *(f"count_if(treatment_flg = {flag})" for flag in ARMS.values())
    )
    n_treated, n_control = arm_sizes.first()
    offset_expr = (
        f"int(-{elapsed_days('transaction_datetime', timestamp_literal(start))})"
    )
    dated_receipts = with_columns(receipts, day_offset=offset_expr).filter(
        "day_offset IS NOT NULL"
    )
    spend_expr = f"nvl({exact_sum('purchase_sum')}, 0)"
    daily_spend = dated_receipts.groupBy("client_id", "day_offset").agg(
        *named_columns(spend=spend_expr)
    )
    daily_spend = materialize(
        daily_spend.join(
            cohort.select("client_id", "treatment_flg"), "client_id", "left"
        )
    )

    # Forward-fill each customer's cumulative spend from one purchase day until the next.
    end_offset = daily_spend.selectExpr("nvl(max(day_offset), 0) + 1").first()[0]
    window = over(["client_id"], "day_offset")
    cumulative_spend = daily_spend.filter(
        "day_offset >= 1 AND treatment_flg IS NOT NULL"
    ).selectExpr(
        "treatment_flg",
        f"sum(spend) {window} AS spend",
        f"sequence(day_offset, lead(day_offset, 1, {end_offset}) {window} - 1) AS held",
    )
    totals = _compare_daily_spend(
        with_columns(cumulative_spend, day_offset="explode(held)"), n_treated, n_control
    )
    totals = totals.selectExpr("day_offset", "gap AS total_gap", "gap_se AS total_se")
    return _compare_daily_spend(daily_spend, n_treated, n_control).join(
        totals, "day_offset", "left"
    )


def _compare_daily_spend(
    daily_spend: DataFrame, n_treated: int, n_control: int
) -> DataFrame:
    """Compare the arms' mean ``spend`` per day, counting customers without a row as 0."""
    means, squared_errors = [], []
    for flag, size in zip(ARMS.values(), (f"{n_treated}D", f"{n_control}D")):
        arm_spend = f"IF(treatment_flg = {flag}, spend, NULL)"
        # Total sum of squares: within buyers, plus between buyers and zero-spend customers.
        between_term = f"pow(avg({arm_spend}), 2) * try_divide({size} - count({arm_spend}), {size})"
        sum_of_squares = (
            f"nvl(count({arm_spend}) * (var_pop({arm_spend}) + {between_term}), 0)"
        )
        means.append(f"try_divide(nvl({exact_sum(arm_spend)}, 0), {size})")
        squared_errors.append(f"try_divide({sum_of_squares}, {size} * ({size} - 1))")
    return daily_spend.groupBy("day_offset").agg(
        *named_columns(
            n_treated=f"{n_treated}L",
            n_control=f"{n_control}L",
            spend_treated=means[0],
            spend_control=means[1],
            gap=" - ".join(means),
            gap_se=f"sqrt({' + '.join(squared_errors)})",
        )
    )
