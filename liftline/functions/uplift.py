"""Uplift formulas over ``treatment_flg``, ``target``, ``p_treatment`` and ``p_control``."""

from __future__ import annotations

INCLUDE = "Include"
EXCLUDE = "Exclude"

UPLIFT = "p_treatment - p_control"

# Recommend only customers with strictly positive uplift. Unscored customers are excluded.
IS_RECOMMENDED = "coalesce(nanvl(uplift_score, NULL) > 0, false)"
RECOMMENDATION = f"IF({IS_RECOMMENDED}, '{INCLUDE}', '{EXCLUDE}')"

# Predicates for each arm's size and conversions. Rows with any other flag are in neither arm.
ARM_TOTALS = {
    "n_treated": "treatment_flg = 1",
    "n_control": "treatment_flg = 0",
    "y_treated": "treatment_flg = 1 AND target = 1",
    "y_control": "treatment_flg = 0 AND target = 1",
}

# Incremental conversions in the treatment arm, from the arm totals; null without control rows.
GAIN = "y_treated - y_control * try_divide(n_treated, n_control)"


def arm_totals(weight: str = "1") -> dict[str, str]:
    """Build the aggregates for the four arm totals, weighting each row by ``weight``."""
    return {
        name: f"coalesce(sum(IF({condition}, {weight}, 0)), 0)"
        for name, condition in ARM_TOTALS.items()
    }


def budget_size(n_rows: str, budget_pct: str | int) -> str:
    """Compute how many of ``n_rows`` customers the budget covers, rounded down."""
    return f"(({n_rows}) * {budget_pct} DIV 100)"
