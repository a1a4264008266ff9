"""Doubly robust evaluation of a model's targeting policy against random targeting.

Each customer is observed in only one arm. The doubly robust score accounts for the counterfactual:
it is the predicted uplift, corrected by the observed arm's residual divided by that arm's
propensity (Dudik, Langford and Li, 2011). In a randomised experiment, its sum over any audience is
an unbiased estimate of that audience's incremental conversions, even if the predictions are wrong.
Better predictions only reduce the standard error, which is derived from the same sums without
resampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftline.functions.expressions import with_columns, named_columns, over
from liftline.functions.uplift import budget_size
from liftline.operators.experiment import filter_valid_labels
from liftline.operators.ranking import rank_by_uplift
from liftline.operators.targeting import make_budget_segments
from liftline.schema import BUDGETS


def estimate_policy_value(
    scored: DataFrame, by: Sequence[str] = (), budgets: Sequence[int] = BUDGETS
) -> DataFrame:
    """Estimate the ``gain`` in conversions from treating the whole audience, per group and budget.

    ``lead`` is that gain minus the expected gain of a random audience of the same size. Both have a
    standard error, which treats the ranking as fixed. Predictions must be out-of-sample. Rows
    without a valid arm, outcome or score are excluded and do not count towards the budget size.
    Estimates are null for a group with an empty arm.
    """
    if not budgets or not all(0 <= budget <= 100 for budget in budgets):
        raise ValueError("there must be budgets, each between 0 and 100")
    residual_expr = (
        "IF(treatment_flg = 1, target - p_treatment, p_control - target) AS miss"
    )
    valid_df = filter_valid_labels(scored).filter(
        "NOT isnan(uplift_score) AND uplift_score IS NOT NULL"
    )
    residuals = valid_df.selectExpr(
        *by, "client_id", "treatment_flg", "uplift_score", residual_expr
    )
    segment_expr = make_budget_segments(budgets)
    segmented = with_columns(
        rank_by_uplift(residuals, by, segment_expr), band=segment_expr("score_rank")
    )

    # The score is linear in the inverse propensity weight, so rows can be aggregated before the
    # weights are known.
    segment_totals = segmented.groupBy(*by, "n_ranked", "band", "treatment_flg").agg(
        *named_columns(
            first_rank="min(score_rank)",
            n="count(*)",
            u="sum(uplift_score)",
            m="sum(miss)",
            uu="sum(uplift_score * uplift_score)",
            um="sum(uplift_score * miss)",
            mm="sum(miss * miss)",
        )
    )
    weighted = with_columns(
        segment_totals, w=f"nullif(n_ranked / sum(n) {over([*by, 'treatment_flg'])}, 1)"
    )
    per_budget = with_columns(
        weighted, budget_pct=f"explode(array({', '.join(map(str, set(budgets)))}))"
    )
    with_audience_size = with_columns(
        per_budget, n_selected=budget_size("n_ranked", "budget_pct")
    )
    is_selected = "int(first_rank <= n_selected)"
    estimate_exprs = _weighted_total_exprs("gain", is_selected) | _weighted_total_exprs(
        "lead", f"({is_selected} - n_selected / n_ranked)"
    )
    return with_audience_size.groupBy(*by, "budget_pct", "n_selected").agg(
        *named_columns(**estimate_exprs)
    )


def _weighted_total_exprs(name: str, factor: str) -> dict[str, str]:
    """Build aggregates for the sum of scores weighted by ``factor``, and for its standard error."""
    total = f"sum({factor} * (u + w * m))"
    sum_squares = f"sum(pow({factor}, 2) * (uu + 2 * w * um + w * w * mm))"
    variance = f"try_divide(sum(n) * {sum_squares} - pow({total}, 2), sum(n) - 1)"
    return {name: total, f"{name}_se": f"sqrt(abs({variance}))"}
