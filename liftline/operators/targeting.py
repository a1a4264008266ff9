"""Audience selection and offline evaluation of targeting policies on observed outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from liftline.functions.expressions import (
    with_columns,
    named_columns,
    explode_structs,
    aggregate_per_value,
    over,
    named_struct,
)
from liftline.functions.numbers import percentage
from liftline.functions.uplift import (
    EXCLUDE,
    GAIN,
    INCLUDE,
    IS_RECOMMENDED,
    RECOMMENDATION,
    arm_totals,
    budget_size,
)
from liftline.operators.combine import join_null_safe
from liftline.operators.metrics import select_evaluation_columns
from liftline.operators.ranking import (
    Segments,
    make_quantile_segments,
    exact_quantile_expr,
    rank_by_uplift,
    rank_by_value,
)
from liftline.operators.sampling import N_DRAWS, aggregate_random_audiences
from liftline.operators.tiers import QUARTILES, SKETCH_ACCURACY, TIER_LABELS
from liftline.runtime import (
    materialize_lookup_table,
    run_parallel,
    ensure_min_partitions,
)
from liftline.schema import BUDGETS, SEED

AUDIENCE_PCT = 20
TOP_CUSTOMERS = 10


def with_recommendation(scored: DataFrame) -> DataFrame:
    """Add ``recommendation``: Include for an uplift strictly above 0, else Exclude."""
    return with_columns(scored, recommendation=RECOMMENDATION)


def make_budget_segments(budgets: Sequence[int]) -> Segments:
    """Build ranking segments with a boundary at each budget's audience size."""
    sizes = [budget_size("n_ranked", budget) for budget in budgets]
    return lambda rank: " + ".join(f"int({rank} > {size})" for size in sizes)


def select_by_budget(
    scored: DataFrame, by: Sequence[str] = (), budget_pct: int = AUDIENCE_PCT
) -> DataFrame:
    """Return the top ``budget_pct`` percent of scored customers by uplift, with their rank.

    The size is exact, so zero and negative uplifts are selected if they rank high enough.
    """
    size = budget_size("n_ranked", budget_pct)
    candidates = scored.filter("uplift_score IS NOT NULL")
    ranked = rank_by_uplift(candidates, by, lambda rank: f"least({rank}, {size} + 1)")
    return ranked.filter(f"score_rank <= {size}").drop("n_ranked")


def with_min_budget(scored: DataFrame, budgets: Sequence[int] = BUDGETS) -> DataFrame:
    """Add ``budget_pct``: the smallest budget whose audience includes the customer."""
    cases = (
        f"WHEN score_rank <= {budget_size('n_ranked', b)} THEN {b}"
        for b in sorted(budgets)
    )
    ranked = rank_by_uplift(scored, (), make_budget_segments(budgets))
    return with_columns(ranked, budget_pct=f"CASE {' '.join(cases)} END").drop(
        "score_rank", "n_ranked"
    )


def select_top_customers(
    scored: DataFrame, by: Sequence[str] = (), k: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top ``k`` customers by uplift in each group. Intended for small ``k``.

    For ``k`` up to ``windowGroupLimitThreshold``, Spark also applies the limit before the shuffle,
    so each task emits at most ``k`` rows per group. For larger audiences use ``select_by_budget``.
    """
    ranked = with_columns(
        scored, score_rank=f"row_number() {over(by, 'uplift_score DESC, client_id')}"
    )
    return with_columns(
        ranked.filter(f"score_rank <= {k}"), score_rank="CAST(score_rank AS BIGINT)"
    )


def summarize_recommendations(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count included and excluded customers, always returning two rows per group."""
    counts = scored.groupBy(*by).agg(
        *named_columns(total="count(*)", yes=f"count_if({IS_RECOMMENDED})")
    )
    structs = [
        named_struct(recommendation=f"'{label}'", n=n, pct=percentage(n, "total"))
        for label, n in ((INCLUDE, "yes"), (EXCLUDE, "total - yes"))
    ]
    return counts.selectExpr(*by, explode_structs(structs))


def summarize_scores(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of non-null uplifts."""
    scores = scored.filter("uplift_score IS NOT NULL").select(
        *by, "client_id", "uplift_score"
    )
    ranked = rank_by_value(
        scores, "uplift_score", by, make_quantile_segments(QUARTILES.values())
    )
    return summarize_ranked(ranked, "rank - 1", by)


def summarize_ranked(
    ranked: DataFrame, position: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``summarize_scores`` statistics for scores that are already ranked.

    Requires ``n_ranked``; ``position`` is a SQL expression for the 0-based ascending rank.
    """
    return ranked.groupBy(*by).agg(
        *named_columns(
            n="count(uplift_score)",
            mean_uplift="avg(uplift_score)",
            std_uplift="stddev_samp(uplift_score)",
            min_uplift="min(uplift_score)",
            **{
                name: exact_quantile_expr("uplift_score", position, p)
                for name, p in QUARTILES.items()
            },
            max_uplift="max(uplift_score)",
        )
    )


def count_recommendations_by_tier(scored: DataFrame) -> DataFrame:
    """Count total and included customers in each of the four value tiers."""
    included_count = f"count_if({{rows}} AND {IS_RECOMMENDED})"
    tiers_expr = aggregate_per_value(
        "ltv_cluster",
        TIER_LABELS,
        n_customers="count_if({rows})",
        n_included=included_count,
        pct_of_included=percentage(included_count, f"count_if({IS_RECOMMENDED})"),
    )
    return scored.selectExpr(tiers_expr)


def find_changed_decisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return customers whose recommendation or value tier differs between two scoring runs."""
    joined = old.alias("old").join(new.alias("new"), "client_id")
    is_unchanged = "old.recommendation <=> new.recommendation AND old.ltv_cluster <=> new.ltv_cluster"
    output_cols = ("uplift_score", "recommendation", "ltv_cluster")
    exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in output_cols
        for side in ("old", "new")
    ]
    return joined.filter(f"NOT ({is_unchanged})").selectExpr("client_id", *exprs)


def compute_incremental_gain(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute incremental conversions from targeting all, only included, or only excluded customers."""
    audiences = {
        "All": "true",
        INCLUDE: IS_RECOMMENDED,
        EXCLUDE: f"NOT {IS_RECOMMENDED}",
    }
    structs = [
        named_struct(
            audience=f"'{name}'",
            n_rows=f"count_if({condition})",
            **arm_totals(f"int({condition})"),
        )
        for name, condition in audiences.items()
    ]
    totals = scored.groupBy(*by).agg(
        *named_columns(audiences=f"array({', '.join(structs)})")
    )
    return with_columns(totals.selectExpr(*by, "inline(audiences)"), gain=GAIN)


def compute_ranked_gain(
    scored: DataFrame, by: Sequence[str] = (), budgets: Sequence[int] = BUDGETS
) -> DataFrame:
    """Compute incremental conversions from targeting the highest-uplift customers at each budget."""
    structs = []
    for budget in budgets:
        is_selected = f"score_rank <= {budget_size('n_ranked', budget)}"
        totals = arm_totals(f"int({is_selected})")
        structs.append(
            named_struct(
                budget_pct=budget, n_selected=f"count_if({is_selected})", **totals
            )
        )
    grouped = rank_by_uplift(
        select_evaluation_columns(scored, by), by, make_budget_segments(budgets)
    ).groupBy(*by)
    totals = grouped.agg(*named_columns(budgets=f"array({', '.join(structs)})"))
    per_budget = totals.selectExpr(*by, "inline(budgets)")
    return per_budget.selectExpr(*by, "budget_pct", "n_selected", f"{GAIN} AS gain")


def compute_random_baseline(
    outcomes: DataFrame,
    by: Sequence[str] = (),
    budgets: Sequence[int] = BUDGETS,
    n_draws: int = N_DRAWS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the mean and population stddev of the gain from random targeting at each budget.

    Draws without control rows have an undefined gain and are skipped.
    """
    draws = aggregate_random_audiences(
        outcomes, arm_totals(), by, budgets, n_draws, seed
    )
    return draws.groupBy(*by, "budget_pct", "n_selected").agg(
        *named_columns(
            n_draws=f"CAST(count({GAIN}) AS INT)",
            gain_mean=f"avg({GAIN})",
            gain_std=f"stddev_pop({GAIN})",
        )
    )


def budget_sweep(
    scored: DataFrame,
    budgets: Sequence[int] = BUDGETS,
    n_draws: int = N_DRAWS,
    seed: int = SEED,
) -> DataFrame:
    """Compare ranked and random targeting at each budget, using one model's stored predictions."""
    ranked_gain, baseline = run_parallel(
        scored.sparkSession,
        lambda: compute_ranked_gain(scored, (), budgets),
        lambda: compute_random_baseline(
            ensure_min_partitions(scored), (), budgets, n_draws, seed
        ),
    )
    return ranked_gain.join(
        baseline.drop("n_selected"), "budget_pct", "left"
    ).selectExpr(
        "budget_pct",
        "n_selected",
        "gain AS incremental_gain_uplift",
        "gain_mean AS incremental_gain_random_mean",
        "gain_std AS incremental_gain_random_std",
        f"{percentage('gain - gain_mean', 'abs(gain_mean)')} AS improvement_pct",
    )


def estimate_budget_cutoffs(
    scored: DataFrame,
    by: Sequence[str] = ("algo",),
    budgets: Sequence[int] = BUDGETS,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Estimate each budget's uplift cutoff with a quantile sketch and count the rows that meet it.

    Takes two scans, without sorting or shuffling the input rows.
    """
    percentiles = ", ".join(f"{(100 - budget) / 100}D" for budget in budgets)
    cutoffs = scored.groupBy(*by).agg(
        *named_columns(
            cutoffs=f"percentile_approx(uplift_score, array({percentiles}), {accuracy})"
        )
    )
    cutoff_cols = [expr(f"cutoffs[{i}] AS cutoff_{i}") for i in range(len(budgets))]
    with_cutoffs = join_null_safe(
        scored, materialize_lookup_table(cutoffs.select(*by, *cutoff_cols)), by
    )
    structs = [
        named_struct(
            budget_pct=budget,
            n_rows="count(*)",
            score_cutoff=f"max(cutoff_{i})",
            n_above=f"count_if(uplift_score > cutoff_{i})",
            n_at_or_above=f"count_if(uplift_score >= cutoff_{i})",
        )
        for i, budget in enumerate(budgets)
    ]
    counts = with_cutoffs.groupBy(*by).agg(
        *named_columns(budgets=f"array({', '.join(structs)})")
    )
    return counts.selectExpr(*by, "inline(budgets)")
