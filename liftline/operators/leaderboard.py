"""Model comparison: ranking by Qini coefficient, best-model selection and pairwise agreement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, lit

from liftline.functions.expressions import (
    with_columns,
    named_columns,
    explode_structs,
    named_struct,
    text_literal,
)
from liftline.functions.numbers import sample_variance
from liftline.functions.uplift import budget_size
from liftline.operators.metrics import compute_qini_areas
from liftline.operators.ranking import rank_by_uplift
from liftline.operators.targeting import AUDIENCE_PCT, make_budget_segments
from liftline.runtime import collect_bounded, create_local_df

# Models eligible for the campaign. Ties are broken in favour of the earlier entry.
CANDIDATE_ALGOS = ("logistic_regression", "random_forest", "boosted_trees")
AUTOML_ALGO = "automl"

PREDICTION_COLUMNS = (
    "client_id",
    "algo",
    "treatment_flg",
    "target",
    "uplift_score",
    "p_treatment",
    "p_control",
)

_AGREEMENT_SCHEMA = (
    "algo_a string, algo_b string, n_common long, n_same_recommendation long,"
    " n_both_selected long, uplift_correlation double"
)


def with_leaderboard_rank(quality: DataFrame) -> DataFrame:
    """Rank a table with one row per model by Qini coefficient. Ties share a rank."""
    return with_columns(
        quality, board_rank="rank() OVER (ORDER BY qini_coefficient DESC)"
    )


def select_best_algo(
    quality: DataFrame, candidates: Sequence[str] = CANDIDATE_ALGOS
) -> str | None:
    """Return the candidate with the highest Qini coefficient, or ``None`` if none was evaluated."""
    precedence = array_position(lit(list(candidates)), col("algo"))
    best = (
        quality.filter(precedence > 0)
        .orderBy(desc("qini_coefficient"), precedence)
        .first()
    )
    return best.algo if best else None


def filter_predictions_by_algo(scored: DataFrame, algo: str | None) -> DataFrame:
    """Return one model's predictions, or no rows if ``algo`` is ``None``."""
    return scored.filter(col("algo") == lit(algo)).selectExpr(*PREDICTION_COLUMNS)


def select_best_predictions(
    scored: DataFrame, candidates: Sequence[str] = CANDIDATE_ALGOS
) -> DataFrame:
    """Return the predictions of the candidate with the highest Qini coefficient."""
    quality = compute_qini_areas(scored.filter(col("algo").isin(*candidates)), ["algo"])
    return filter_predictions_by_algo(scored, select_best_algo(quality, candidates))


def compute_model_agreement(
    scored: DataFrame, budget_pct: int = AUDIENCE_PCT
) -> DataFrame:
    """Compute customer, recommendation and audience overlap and score correlation per model pair.

    Scores are pivoted to one row per customer, which avoids a self-join.
    """
    algo_rows = collect_bounded(scored.select("algo").distinct(), "models")
    algo_literals = [
        text_literal(algo) for algo in sorted(row.algo for row in algo_rows)
    ]
    if len(algo_literals) < 2:
        return create_local_df(scored.sparkSession, [], _AGREEMENT_SCHEMA)

    scores = scored.select("algo", "client_id", "uplift_score")
    ranked = rank_by_uplift(scores, ["algo"], make_budget_segments([budget_pct]))
    is_selected = f"score_rank <= {budget_size('n_ranked', budget_pct)}"
    pivot_exprs = {}
    for i, algo in enumerate(algo_literals):
        pivot_exprs[f"uplift_{i}"] = f"max(uplift_score) FILTER (WHERE algo = {algo})"
        pivot_exprs[f"selected_{i}"] = (
            f"bool_or({is_selected}) FILTER (WHERE algo = {algo})"
        )
    pivoted = ranked.groupBy("client_id").agg(*named_columns(**pivot_exprs))

    algo_a_structs = [
        named_struct(algo_a=algo, uplift=f"uplift_{i}", selected=f"selected_{i}")
        for i, algo in enumerate(algo_literals[:-1])
    ]
    agreement_exprs = ", ".join(
        _agreement_agg_expr(algo_literals[i], i) for i in range(1, len(algo_literals))
    )
    per_model = pivoted.selectExpr("*", explode_structs(algo_a_structs)).groupBy(
        "algo_a"
    )
    pair_metrics = per_model.agg(*named_columns(figures=f"array({agreement_exprs})"))
    return pair_metrics.selectExpr("algo_a", "inline(figures)").filter(
        "algo_a < algo_b"
    )


def _agreement_agg_expr(algo: str, algo_index: int) -> str:
    """Build aggregates that compare ``uplift`` and ``selected`` with a model's pivoted columns."""
    uplift_a = f"IF(uplift_{algo_index} IS NULL, NULL, uplift)"
    uplift_b = f"IF(uplift IS NULL, NULL, uplift_{algo_index})"
    stddev_product = (
        f"sqrt({sample_variance(uplift_a)}) * sqrt({sample_variance(uplift_b)})"
    )
    return named_struct(
        algo_b=algo,
        n_common=f"count({uplift_a})",
        n_same_recommendation=f"count_if((uplift > 0) = (uplift_{algo_index} > 0))",
        n_both_selected=f"count_if(selected AND selected_{algo_index})",
        uplift_correlation=f"try_divide(covar_samp({uplift_a}, {uplift_b}), {stddev_product})",
    )
