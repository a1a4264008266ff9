"""Missing-value handling and deterministic arithmetic for doubles."""

from __future__ import annotations

# Amounts are summed in units of 1/10,000, which covers cents, tenths of points and grams.
_FIXED_POINT_SCALE = "10000D"

# The Chebyshev fit to the complementary error function in Press et al., "Numerical Recipes".
_ERFC_COEFFICIENTS = (
    "-1.26551223 1.00002368 0.37409196 0.09678418 -0.18628806"
    " 0.27886807 -1.13520398 1.48851587 -0.82215223 0.17087277"
).split()


def nan_to_null(value: str) -> str:
    """Replace NaN with null, so that aggregates skip it and comparisons do not rank it highest."""
    return f"nanvl({value}, NULL)"


def normalize_double_key(value: str) -> str:
    """Normalize a double for use as a key: NaN becomes null and -0.0 becomes 0.0."""
    return f"({nan_to_null(value)} + 0D)"


def double_literal(value: float | None) -> str:
    """Build a full-precision double literal, or a typed null for ``None``."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def exact_sum(value: str, where: str | None = None) -> str:
    """Build a fixed-point sum, independent of row order and partitioning and as fast as a double sum.

    Values with up to four decimal places are scaled to integers, which doubles add exactly for
    totals up to 9e11. Higher-precision values are not rounded and are summed as ordinary doubles.
    """
    scaled = f"({value}) * {_FIXED_POINT_SCALE}"
    units = f"IF(rint({scaled}) / {_FIXED_POINT_SCALE} = ({value}), rint({scaled}), {scaled})"
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"(sum({units}){filter_clause} / {_FIXED_POINT_SCALE})"


def ceil_div(dividend: str, divisor: str | int) -> str:
    """Divide non-negative integers, rounding up."""
    return f"((({dividend}) + ({divisor}) - 1) DIV ({divisor}))"


def percentage(part: str, total: str) -> str:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return f"try_divide(100D * ({part}), {total})"


def sample_variance(value: str) -> str:
    """Compute the sample variance, forced to 0 for constants as merging moments can add float error."""
    return f"(var_samp({value}) * CAST(min({value}) < max({value}) AS INT))"


def two_sided_p_value(z: str) -> str:
    """Compute the two-sided standard normal p-value of ``z``, accurate to seven digits."""
    t = f"(1 / (1 + abs({z}) / sqrt(8)))"
    series = " + ".join(
        f"{coef}D * pow({t}, {n})" for n, coef in enumerate(_ERFC_COEFFICIENTS)
    )
    return f"({t} * exp(least({series} - pow({z}, 2) / 2, 0)))"
