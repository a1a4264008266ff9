"""Explainability jobs for the deployed forest models.

If ``bundle_dir`` is given, jobs load that model bundle instead of the forests in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from liftline.functions.uplift import IS_RECOMMENDED
from liftline.models.forests import ForestPair
from liftline.models.response import compute_response_curves
from liftline.operators import reasons, targeting
from liftline.operators.sampling import sample_exact
from liftline.plans import inputs, outputs
from liftline.runtime import materialize
from liftline.sources.tables import read_table
from liftline.sources.workspace import Workspace

N_EXAMPLES = 3
_SAMPLE_TASKS = 4


def arm_attributions(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Compute exact feature attributions for each scored customer's probabilities and uplift."""
    cohort = read_table(spark, data_dir, "uplift_test")
    forests, customers = _load_scoring_inputs(spark, data_dir, bundle_dir, cohort)
    return reasons.explode_attributions(
        forests.explain(customers), forests.encoding.feature_names
    )


def top_reasons(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Return the five features with the largest impact on each scored customer's uplift."""
    cohort = read_table(spark, data_dir, "uplift_test")
    forests, customers = _load_scoring_inputs(spark, data_dir, bundle_dir, cohort)
    return reasons.explode_top_features(forests.give_reasons(customers))


def leading_reasons_by_tier(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Count recommended customers by value tier and top reason."""
    forests, cohort = inputs.load_forests_and_customers(
        spark, data_dir, bundle_dir, inputs.unlabelled_inputs
    )
    recommended_df = (
        forests.score(cohort).filter(IS_RECOMMENDED).selectExpr(*cohort.columns)
    )
    return reasons.count_top_reasons_by_tier(forests.give_reasons(recommended_df))


def explained_campaign_audience(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle_dir: str | None = None,
    budget_pct: int = targeting.AUDIENCE_PCT,
) -> DataFrame:
    """Write the audience for a budget, with each customer's value tier and top five reasons.

    All customers are scored, but attributions are computed only for those selected.
    """
    forests, cohort = inputs.load_forests_and_customers(
        spark, data_dir, bundle_dir, inputs.unlabelled_inputs
    )
    scores_df = materialize(forests.score(cohort).select("client_id", "uplift_score"))
    selected_df = targeting.select_by_budget(scores_df, (), budget_pct).select(
        "client_id", "score_rank"
    )
    explained_df = forests.give_reasons(cohort.join(selected_df, "client_id"))
    audience_df = targeting.with_recommendation(explained_df).select(
        "client_id",
        "score_rank",
        "uplift_score",
        "recommendation",
        "ltv_cluster",
        "top_features",
    )
    return Workspace.open(spark, out_dir).write_table(outputs.AUDIENCE, audience_df)


def global_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Report global feature importance for each arm and for uplift, on all validation customers."""
    cohort = inputs.load_holdout_customers(spark, data_dir)
    forests, customers = _load_scoring_inputs(spark, data_dir, bundle_dir, cohort)
    return write_feature_importance(
        Workspace.open(spark, out_dir), forests, forests.explain(customers)
    )


def sampled_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Estimate feature importance from a random sample of 5,000 validation customers."""
    forests, input_builder = inputs.load_forests_and_customers(
        spark, data_dir, bundle_dir, inputs.ModelInputBuilder.open
    )
    scorable_df = forests.encoding.complete_rows(input_builder.card_inputs())
    population_df = inputs.load_holdout_customers(spark, data_dir).join(
        scorable_df, "client_id", "semi"
    )
    sample_df = sample_exact(materialize(population_df))
    encoded_df = forests.encoding.transform(input_builder.cohort_inputs(sample_df))
    explained_df = explain_sample(forests, encoded_df)
    importance_df = write_feature_importance(
        Workspace.open(spark, out_dir), forests, explained_df
    )
    return importance_df.withColumnRenamed("n_customers", "n_sampled").drop(
        "importance_rank"
    )


def uplift_response_curves(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Compute the partial dependence of uplift and recommendations on each model input."""
    cohort = read_table(spark, data_dir, "uplift_test")
    return compute_response_curves(
        *_load_scoring_inputs(spark, data_dir, bundle_dir, cohort)
    )


def write_feature_importance(
    out: Workspace, forests: ForestPair, explained_df: DataFrame
) -> DataFrame:
    """Aggregate attributions into feature importance and write it to CSV, most important first."""
    importance_df = reasons.compute_global_importance(
        explained_df, forests.encoding.feature_names
    )
    ranked_df = materialize(importance_df.orderBy("importance_rank"))
    out.write_csv(outputs.IMPORTANCE_CSV, ranked_df)
    return ranked_df


def explain_sample(forests: ForestPair, encoded_df: DataFrame) -> DataFrame:
    """Compute attributions for an encoded sample, using few partitions to keep batches full."""
    repartitioned_df = encoded_df.select("client_id", "features").repartition(
        _SAMPLE_TASKS, "client_id"
    )
    return forests.explain_encoded(repartitioned_df)


def write_example_report(out: Workspace, customers: DataFrame) -> None:
    """Write a report of the scores and ``top_features`` of three customers sampled by ID hash."""
    sample_df = materialize(customers.orderBy(xxhash64("client_id")).limit(N_EXAMPLES))
    scores_df = sample_df.select(
        "client_id", "p_treatment", "p_control", "uplift_score"
    )
    sections = {
        "Scores": scores_df.orderBy("client_id"),
        "Reasons": reasons.explode_top_features(sample_df).orderBy(
            "client_id", "reason_rank"
        ),
    }
    out.write_report(outputs.EXAMPLE_REPORT, "Example explanations", sections)


def _load_scoring_inputs(
    spark: SparkSession, data_dir: str, bundle_dir: str | None, cohort: DataFrame
) -> tuple[ForestPair, DataFrame]:
    """Load the forests and the cohort's model inputs, dropping rows with missing inputs."""
    forests, input_builder = inputs.load_forests_and_customers(
        spark, data_dir, bundle_dir, inputs.ModelInputBuilder.open
    )
    return forests, forests.encoding.complete_rows(input_builder.cohort_inputs(cohort))
