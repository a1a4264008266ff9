"""Jobs that evaluate and compare models on their logged validation predictions."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from liftline.operators import bootstrap, leaderboard, metrics
from liftline.operators.tiers import join_tiers
from liftline.plans import inputs, outputs
from liftline.runtime import materialize, run_parallel
from liftline.sources.reports import Section
from liftline.sources.versioned import VersionedTable
from liftline.sources.workspace import Workspace

logger = logging.getLogger(__name__)

_MODEL_GROUP_KEYS = ("algo",)


def arm_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of each model's treatment and control classifiers on their own arms."""
    return metrics.compute_arm_auc(
        inputs.load_holdout_predictions(spark, data_dir), _MODEL_GROUP_KEYS
    )


def qini_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Qini curve of incremental conversions and its random baseline."""
    return metrics.qini_curve(
        inputs.load_holdout_predictions(spark, data_dir), _MODEL_GROUP_KEYS
    )


def qini_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area between each model's Qini curve and the random baseline."""
    return metrics.qini_coefficient(
        inputs.load_holdout_predictions(spark, data_dir), _MODEL_GROUP_KEYS
    )


def qini_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval per Qini coefficient to tell real differences from noise."""
    return bootstrap.bootstrap_qini(
        inputs.load_holdout_predictions(spark, data_dir), _MODEL_GROUP_KEYS
    )


def uplift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed uplift by score decile for each model."""
    return metrics.compute_uplift_by_decile(
        inputs.load_holdout_predictions(spark, data_dir), _MODEL_GROUP_KEYS
    )


def model_quality_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each model within each value tier."""
    predictions = inputs.load_holdout_predictions(spark, data_dir)
    tiered_df = materialize(
        join_tiers(predictions, inputs.load_member_tiers(spark, data_dir))
    )
    return metrics.compute_model_quality(tiered_df, ["algo", "ltv_cluster"])


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between models on which customers to contact."""
    return leaderboard.compute_model_agreement(
        inputs.load_holdout_predictions(spark, data_dir)
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank all models by Qini coefficient and write the leaderboard table and report."""
    leaderboard_df = materialize(_compute_holdout_quality(spark, data_dir))
    write_comparison(Workspace.open(spark, out_dir), leaderboard_df)
    return leaderboard.with_leaderboard_rank(leaderboard_df)


def best_model_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the validation predictions of the candidate with the highest Qini coefficient."""
    best_df = leaderboard.select_best_predictions(
        inputs.load_holdout_predictions(spark, data_dir)
    )
    return Workspace.open(spark, out_dir).write_table(
        outputs.VALIDATION_PREDICTIONS, best_df
    )


def leaderboard_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the leaderboard without the AutoML model, then insert and update its row via upsert."""
    out = Workspace.open(spark, out_dir)
    quality_df = materialize(_compute_holdout_quality(spark, data_dir))
    is_automl = col("algo") == leaderboard.AUTOML_ALGO
    get_leaderboard_table(out).replace(
        quality_df.filter(~is_automl).withColumn("revision", lit(1))
    )
    for revision in (2, 3):
        upsert_board(
            out, quality_df.filter(is_automl).withColumn("revision", lit(revision))
        )
    return get_leaderboard_table(out).read()


def get_leaderboard_table(out: Workspace) -> VersionedTable:
    """Return the workspace's leaderboard table, which has one row per model."""
    return VersionedTable(out.folder(outputs.LEADERBOARD), _MODEL_GROUP_KEYS)


def write_comparison(
    out: Workspace,
    leaderboard_df: DataFrame,
    details: Mapping[str, Section] | None = None,
) -> None:
    """Overwrite the comparison report and the leaderboard table that downstream jobs update."""
    run_parallel(
        out.spark,
        lambda: get_leaderboard_table(out).replace(leaderboard_df),
        lambda: write_comparison_report(out, leaderboard_df, details),
    )


def upsert_board(out: Workspace, rows: DataFrame) -> bool:
    """Upsert rows into the leaderboard. Log a warning and return False if it does not exist."""
    table = get_leaderboard_table(out)
    if not table.exists():
        logger.warning("there is no model comparison in %s to update", out.root)
        return False
    table.upsert(rows)
    return True


def write_comparison_report(
    out: Workspace,
    leaderboard_df: DataFrame,
    details: Mapping[str, Section] | None = None,
) -> None:
    """Write the leaderboard report, highest Qini coefficient first, followed by any details."""
    ranked_df = leaderboard.with_leaderboard_rank(leaderboard_df).orderBy(
        "board_rank", "algo"
    )
    sections = {"Models by Qini coefficient": ranked_df, **(details or {})}
    out.write_report(outputs.COMPARISON_REPORT, "Model comparison", sections)


def _compute_holdout_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    quality_df = metrics.compute_model_quality(
        inputs.load_holdout_predictions(spark, data_dir), _MODEL_GROUP_KEYS
    )
    return quality_df.drop("n_rows")
