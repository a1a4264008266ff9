"""Campaign audience and budget planning jobs based on logged validation predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline.operators import policy, targeting
from liftline.operators.leaderboard import select_best_predictions
from liftline.operators.metrics import select_evaluation_columns
from liftline.plans import inputs, outputs
from liftline.runtime import materialize, run_parallel, ensure_min_partitions
from liftline.sources.workspace import Workspace

SWEEP_SCHEMA = (
    "budget_pct int, n_selected long, incremental_gain_uplift double,"
    " incremental_gain_random_mean double, incremental_gain_random_std double,"
    " improvement_pct double"
)

_MODEL_KEYS = ("algo",)


def select_by_budget(
    spark: SparkSession, data_dir: str, budget_pct: int = targeting.AUDIENCE_PCT
) -> DataFrame:
    """Select the highest-uplift customers within the budget for each model."""
    scores_df = inputs.load_holdout_predictions(spark, data_dir).select(
        "algo", "client_id", "uplift_score"
    )
    return targeting.select_by_budget(scores_df, _MODEL_KEYS, budget_pct)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the highest predicted uplift for each model."""
    top_df = targeting.select_top_customers(
        inputs.load_holdout_predictions(spark, data_dir), _MODEL_KEYS
    )
    return top_df.select(
        "algo", "score_rank", "client_id", "p_treatment", "p_control", "uplift_score"
    )


def recommendation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers that each model would include and exclude."""
    return targeting.summarize_recommendations(
        inputs.load_holdout_predictions(spark, data_dir), _MODEL_KEYS
    )


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, of each model's uplift scores."""
    return targeting.summarize_scores(
        inputs.load_holdout_predictions(spark, data_dir), _MODEL_KEYS
    )


def incremental_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental conversions for the All, Include and Exclude audiences."""
    return targeting.compute_incremental_gain(
        inputs.load_holdout_predictions(spark, data_dir), _MODEL_KEYS
    )


def policy_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gain and lift over random targeting per model and budget, with standard errors."""
    return policy.estimate_policy_value(
        inputs.load_holdout_predictions(spark, data_dir), _MODEL_KEYS
    )


def random_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean and standard deviation of the gain from random targeting per budget."""
    predictions_df = inputs.load_holdout_predictions(spark, data_dir)
    return targeting.compute_random_baseline(
        ensure_min_partitions(predictions_df), _MODEL_KEYS
    )


def approx_budget_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score cutoff for each budget, to select customers without a full ranking."""
    return targeting.estimate_budget_cutoffs(
        inputs.load_holdout_predictions(spark, data_dir), _MODEL_KEYS
    )


def budget_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare uplift-ranked with random targeting at eight budgets, for the best model."""
    best_df = select_best_predictions(inputs.load_holdout_predictions(spark, data_dir))
    # Repartition to avoid skew: one model's rows may be concentrated in a few of the log's files.
    repartitioned_df = materialize(
        select_evaluation_columns(best_df).repartition("client_id")
    )
    return store_budget_sweep(Workspace.open(spark, out_dir), repartitioned_df)


def store_budget_sweep(out: Workspace, predictions_df: DataFrame) -> DataFrame:
    """Write one model's budget sweep to CSV and to a report that includes the overall gain."""
    sweep_df = materialize(
        targeting.budget_sweep(predictions_df).coalesce(1).sort("budget_pct")
    )
    overall_gain_df = targeting.compute_incremental_gain(predictions_df).filter(
        "audience = 'All'"
    )
    sections = {
        "Gain of the whole validation set": overall_gain_df,
        "Gain by budget": sweep_df,
    }
    run_parallel(
        out.spark,
        lambda: out.write_csv(outputs.SWEEP_CSV, sweep_df),
        lambda: out.write_report(outputs.SWEEP_REPORT, "Budget sweep", sections),
    )
    return sweep_df
