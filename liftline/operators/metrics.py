"""Uplift model evaluation metrics: per-arm AUC, Qini curves and decile tables.

The input is a table of predictions: ``client_id``, ``treatment_flg``, ``target``, ``p_treatment``,
``p_control`` and ``uplift_score``. Each group of the ``by`` columns, such as a model or a fold, is
evaluated independently. All metrics are exact. Curves and deciles sort only the rows near their
cut points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftline.functions.expressions import with_columns, named_columns, over
from liftline.functions.numbers import ceil_div
from liftline.functions.uplift import ARM_TOTALS, GAIN, UPLIFT, arm_totals
from liftline.operators.ranking import hierarchical_bucket_exprs, rank_by_uplift
from liftline.runtime import run_parallel
from liftline.schema import require_columns

QINI_BINS = 20
QUALITY_COLUMNS = ("auc_treatment", "auc_control", "qini_coefficient", "mean_uplift")


def with_uplift(predictions: DataFrame) -> DataFrame:
    """Add ``uplift_score``, the predicted change in purchase probability under treatment."""
    require_columns(predictions, ["p_treatment", "p_control"], "the predictions")
    return with_columns(predictions, uplift_score=UPLIFT)


def validate_scores(scored: DataFrame) -> None:
    """Raise a ``ValueError`` if the input is empty or any uplift score is null or NaN."""
    n_rows, n_valid_scores = scored.selectExpr(
        "count(*)", "count(nanvl(uplift_score, NULL))"
    ).first()
    if n_rows == 0:
        raise ValueError("there are no predictions to evaluate")
    if n_valid_scores < n_rows:
        raise ValueError(
            f"uplift_score is null or NaN in {n_rows - n_valid_scores} rows"
        )


def select_evaluation_columns(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select only the columns needed to evaluate a ranking."""
    return scored.selectExpr(
        *by, "client_id", "treatment_flg", "target", "uplift_score"
    )


def compute_arm_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC of each arm's model on that arm's rows; null if a class is absent.

    AUC is the fraction of positive-negative pairs that are ranked correctly, ties counting half.
    Rows are counted per score, then rolled up into progressively coarser buckets. Each level adds
    the pairs that span its sub-buckets, so one scan suffices and only aggregates are shuffled.
    """
    arm_keys = [*by, "treatment_flg"]
    grouped_by_score = scored.groupBy(
        *arm_keys, *named_columns(score="IF(treatment_flg = 1, p_treatment, p_control)")
    )
    score_counts = grouped_by_score.agg(
        *named_columns(n="count(*)", buyers="double(count_if(target = 1))")
    )
    coarse, fine, _ = hierarchical_bucket_exprs("score")
    buckets = with_columns(
        score_counts, pairs="buyers * (n - buyers) / 2", coarse=coarse, fine=fine
    )
    for *parent_keys, order_col in (
        ["coarse", "fine", "score"],
        ["coarse", "fine"],
        ["coarse"],
    ):
        negatives_below = f"sum(n - buyers) {over([*arm_keys, *parent_keys], order_col)} - (n - buyers)"
        grouped_by_parent = with_columns(
            buckets, pairs=f"pairs + buyers * ({negatives_below})"
        ).groupBy(*arm_keys, *parent_keys)
        buckets = grouped_by_parent.agg(
            *named_columns(n="sum(n)", buyers="sum(buyers)", pairs="sum(pairs)")
        )

    def auc_expr(flag: int) -> str:
        concordance = "try_divide(pairs, buyers * (n - buyers))"
        return f"max({concordance}) FILTER (WHERE treatment_flg = {flag})"

    arm_sizes = arm_totals("n")
    return buckets.groupBy(*by).agg(
        *named_columns(
            n_treated=arm_sizes["n_treated"],
            n_control=arm_sizes["n_control"],
            auc_treatment=auc_expr(1),
            auc_control=auc_expr(0),
        )
    )


def qini_curve(
    scored: DataFrame, by: Sequence[str] = (), n_bins: int = QINI_BINS
) -> DataFrame:
    """Compute incremental conversions in the top ``n_top`` rows, and the random baseline.

    Cut points fall at every multiple of ``n // n_bins`` rows and at ``n``; the origin is excluded.
    """
    validate_scores(scored)
    curve = _build_qini_curve(scored, by, n_bins)
    return curve.select(*by, "n_top", "fraction", "gain", "gain_random")


def qini_coefficient(
    scored: DataFrame, by: Sequence[str] = (), n_bins: int = QINI_BINS
) -> DataFrame:
    """Compute the area between the Qini curve and the random baseline, from the first cut point.

    It is not normalised and grows with the row count, so only compare models on the same rows.
    """
    validate_scores(scored)
    return compute_qini_areas(scored, by, n_bins)


def compute_qini_areas(
    scored: DataFrame, by: Sequence[str], n_bins: int = QINI_BINS
) -> DataFrame:
    """Compute ``qini_coefficient`` without validating the scores. Empty input returns no rows."""
    return integrate_qini_curve(_build_qini_curve(scored, by, n_bins), by)


def qini_step_expr(n_rows: str, n_bins: int) -> str:
    """Build SQL for the number of rows between consecutive cut points of a Qini curve."""
    return f"greatest({n_rows} DIV {n_bins}, 1)"


def compute_qini_points(cumulative_totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Convert the arm totals of the top ``n_top`` of ``n_ranked`` rows into Qini curve points."""
    points = with_columns(
        cumulative_totals, fraction="n_top / n_ranked", gain=f"coalesce({GAIN}, 0D)"
    )
    return with_columns(
        points, gain_random=f"fraction * max_by(gain, n_top) {over([*by, 'n_ranked'])}"
    )


def integrate_qini_curve(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the area between a Qini curve and the random baseline by the trapezoidal rule."""
    window = over([*by, "n_ranked"], "n_top")
    width = f"fraction - lag(fraction) {window}"
    height = f"(gain - gain_random + lag(gain - gain_random) {window}) / 2"
    trapezoids = with_columns(curve, strip=f"({width}) * {height}").groupBy(
        *by, "n_ranked"
    )
    areas = trapezoids.agg(
        *named_columns(
            n_points="CAST(count(*) AS INT)",
            qini_coefficient="coalesce(sum(strip), 0D)",
        )
    )
    return areas.withColumnRenamed("n_ranked", "n_rows")


def compute_model_quality(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's row count, per-arm AUC, Qini coefficient and mean uplift."""
    aucs, qinis = run_parallel(
        scored.sparkSession,
        lambda: compute_arm_auc(scored, by),
        lambda: compute_qini_areas(scored, by),
    )
    means = scored.groupBy(*by).agg(*named_columns(mean_uplift="avg(uplift_score)"))
    all_metrics = aucs.unionByName(qinis, True).unionByName(means, True)
    return all_metrics.groupBy(*by).agg(
        *named_columns(
            **{name: f"max({name})" for name in ("n_rows", *QUALITY_COLUMNS)}
        )
    )


def compute_uplift_by_decile(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare predicted and observed uplift per decile. Decile 1 has the highest scores."""

    def decile_expr(rank: str) -> str:
        return f"CAST({ceil_div(f'10 * {rank}', 'n_ranked')} AS INT)"

    ranked = rank_by_uplift(select_evaluation_columns(scored, by), by, decile_expr)
    treated_rate, control_rate = (
        f"avg(target) FILTER (WHERE treatment_flg = {flag})" for flag in (1, 0)
    )
    deciles = with_columns(ranked, decile=decile_expr("score_rank")).groupBy(
        *by, "decile"
    )
    return deciles.agg(
        *named_columns(
            n_rows="count(*)",
            mean_uplift="avg(uplift_score)",
            rate_treated=treated_rate,
            rate_control=control_rate,
            observed_uplift=f"{treated_rate} - {control_rate}",
        )
    )


def _build_qini_curve(scored: DataFrame, by: Sequence[str], n_bins: int) -> DataFrame:
    step = qini_step_expr("n_ranked", n_bins)

    def next_cut_point_expr(rank: str) -> str:
        return f"least({ceil_div(rank, step)} * {step}, n_ranked)"

    ranked = rank_by_uplift(
        select_evaluation_columns(scored, by), by, next_cut_point_expr
    )
    binned = with_columns(ranked, n_top=next_cut_point_expr("score_rank"))
    bin_totals = binned.groupBy(*by, "n_ranked", "n_top").agg(
        *named_columns(**arm_totals())
    )
    cumulative_window = over([*by, "n_ranked"], "n_top")
    return compute_qini_points(
        with_columns(
            bin_totals,
            **{name: f"sum({name}) {cumulative_window}" for name in ARM_TOTALS},
        ),
        by,
    )
