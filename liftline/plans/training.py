"""Jobs that train, compare, tune and cross-validate T-learner (two-model) uplift estimators."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from liftline.functions.expressions import named_columns
from liftline.models import search, tlearner
from liftline.models.encoding import (
    ENCODING_FILE,
    FeatureEncoding,
    count_gender_values,
    with_first_invalid_column,
)
from liftline.models.learners import Learner, get_default_learner
from liftline.models.tlearner import TLearner, TLearnerModel
from liftline.operators import leaderboard, sampling
from liftline.operators.combine import union_shards
from liftline.operators.members import join_members
from liftline.operators.metrics import QUALITY_COLUMNS, compute_model_quality
from liftline.plans import inputs, outputs
from liftline.plans.evaluation import (
    write_comparison,
    get_leaderboard_table,
    upsert_board,
    write_comparison_report,
)
from liftline.runtime import (
    create_local_df,
    map_parallel,
    materialize,
    run_parallel,
    ensure_min_partitions,
)
from liftline.schema import ARMS
from liftline.sources.tables import read_table, read_tables
from liftline.sources.workspace import Workspace

logger = logging.getLogger(__name__)

_LABEL_COLUMNS = ("client_id", "treatment_flg", "target")
_SCORE_COLUMNS = ("p_treatment", "p_control", "uplift_score")
_TRAIN_FILTER = "split = 'train'"
_VALIDATION_FILTER = "split = 'validation'"


class EncodedDataset(NamedTuple):
    """Labelled rows with a ``features`` column, and the encoding used to build it."""

    rows: DataFrame
    encoding: FeatureEncoding


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled members per gender value, to detect unexpected values before encoding."""
    members_df, labels_df = read_tables(
        spark, data_dir, "loyalty_members", "uplift_train"
    )
    return count_gender_values(members_df.join(labels_df, "client_id", "semi"))


def unusable_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled rows that are invalid for training, each with its first invalid column."""
    labels_df = read_table(spark, data_dir, "uplift_train")
    return _find_invalid_rows(
        join_members(
            labels_df, inputs.ModelInputBuilder.open(spark, data_dir).card_inputs()
        )
    )


def design_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode the labelled cohort as feature vectors, with a gender vocabulary fitted on it."""
    out = Workspace.open(spark, out_dir)
    encoded_df, encoding = encode_cohort(
        out, materialize(inputs.load_labelled_inputs(spark, data_dir))
    )
    categories = lit(list(encoding.gender_categories)).cast("array<string>")
    return encoded_df.withColumn("gender_categories", categories)


def tlearner_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each labelled customer's uplift with one logistic regression per arm."""
    return _fit_and_score(spark, data_dir, out_dir, "logistic_regression")


def tlearner_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each labelled customer's uplift with one random forest per arm."""
    return _fit_and_score(spark, data_dir, out_dir, "random_forest")


def tlearner_boosted(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each labelled customer's uplift with one gradient-boosted model per arm."""
    return _fit_and_score(spark, data_dir, out_dir, "boosted_trees")


def logistic_coefficients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each arm's regularized logistic regression coefficients, fit on all labelled rows."""
    out = Workspace.open(spark, out_dir)
    dataset = encode_cohort(
        out, materialize(inputs.load_labelled_inputs(spark, data_dir))
    )
    return tlearner.fit_logistic_coefficients(dataset.rows)


def train_and_compare_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    algos: Sequence[str] = leaderboard.CANDIDATE_ALGOS,
) -> DataFrame:
    """Train one T-learner per algorithm on a shared split and compare them.

    Saves the models, the comparison and the best model's validation predictions.
    """
    learners = [get_default_learner(algo) for algo in algos]
    out = Workspace.open(spark, out_dir)
    return compare_models(out, _create_split_from_raw(out, data_dir), learners)


def automl_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seconds: float = search.SEARCH_SECONDS,
) -> DataFrame:
    """Search model families and hyperparameters per arm, and add the result to the leaderboard."""
    out = Workspace.open(spark, out_dir)
    return search_models(out, _create_split_from_raw(out, data_dir), seconds)


def cross_validated_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate the random forest T-learner to check metric stability across folds."""
    out = Workspace.open(spark, out_dir)
    dataset = encode_cohort(
        out, materialize(inputs.load_labelled_inputs(spark, data_dir))
    )
    return cross_validate(dataset, get_default_learner("random_forest"))


def explain_trained_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the random forest T-learner, and compute SHAP values for validation rows."""
    out = Workspace.open(spark, out_dir)
    dataset = _create_split_from_raw(out, data_dir)
    model = _fit_for_scoring(out, dataset, get_default_learner("random_forest"))
    forests = model.forests
    encoded_df = ensure_min_partitions(dataset.rows)
    shap_df = forests.explain_encoded(encoded_df.filter(_VALIDATION_FILTER))
    return shap_df.unionByName(
        model.transform(encoded_df.filter(_TRAIN_FILTER)), True
    ).select(
        *_LABEL_COLUMNS,
        "split",
        "p_treatment",
        "p_control",
        *(lit(forests.base_value(arm)).alias(f"base_{arm}") for arm in ARMS),
        "shap_treatment",
        "shap_control",
    )


def get_model_dir(out: Workspace, algo: str) -> Workspace:
    """Return the directory where the T-learner for ``algo`` is saved."""
    return out.folder(f"{outputs.MODELS}/{algo}")


def encode_cohort(out: Workspace, cohort_df: DataFrame) -> EncodedDataset:
    """Encode a materialized cohort's valid rows, and save the encoding and the excluded rows."""
    encoding, n_excluded = run_parallel(
        out.spark,
        lambda: FeatureEncoding.fit(cohort_df),
        lambda: out.write_table(
            outputs.EXCLUDED_ROWS, _find_invalid_rows(cohort_df)
        ).count(),
    )
    logger.info(
        "set aside %d labelled rows; see %s",
        n_excluded,
        out.path(outputs.EXCLUDED_ROWS),
    )
    out.folder(outputs.MODELS).write_json(ENCODING_FILE, encoding.to_dict())
    encoded_df = encoding.transform(
        with_first_invalid_column(cohort_df).filter("offending_column IS NULL")
    )
    return EncodedDataset(encoded_df.select(*_LABEL_COLUMNS, "features"), encoding)


def create_and_save_split(out: Workspace, cohort_df: DataFrame) -> EncodedDataset:
    """Encode a materialized cohort and save one train/validation split for all models to share."""
    encoded_df, encoding = encode_cohort(out, cohort_df)
    split_df = sampling.stratified_split(encoded_df).select(
        *encoded_df.columns, "split"
    )
    return EncodedDataset(out.write_table(outputs.SPLIT_DESIGN, split_df), encoding)


def load_split(out: Workspace) -> EncodedDataset:
    """Load the split saved to the workspace by ``create_and_save_split``."""
    encoding = FeatureEncoding.from_dict(
        out.folder(outputs.MODELS).read_json(ENCODING_FILE)
    )
    return EncodedDataset(out.read_table(outputs.SPLIT_DESIGN), encoding)


def fit_and_save(
    out: Workspace, dataset: EncodedDataset, learner: Learner
) -> TLearnerModel:
    """Fit a T-learner on the training split and save it under the learner's family name."""
    model = TLearner(learner, dataset.encoding).fit(dataset.rows.filter(_TRAIN_FILTER))
    model.save(get_model_dir(out, learner.family))
    return model


def compare_models(
    out: Workspace, dataset: EncodedDataset, learners: Sequence[Learner]
) -> DataFrame:
    """Run ``train_and_compare_models`` on an existing split, fitting the learners in parallel."""

    def fit_and_predict(learner: Learner) -> DataFrame:
        scored_df = _score_validation_set(
            _fit_for_scoring(out, dataset, learner), dataset
        )
        return scored_df.withColumn("algo", lit(learner.family))

    predictions_df = union_shards(map_parallel(out.spark, fit_and_predict, learners))
    metrics_df = materialize(compute_model_quality(predictions_df, ["algo"]))
    best_algo = leaderboard.select_best_algo(
        metrics_df, [learner.family for learner in learners]
    )
    best_df = leaderboard.filter_predictions_by_algo(predictions_df, best_algo)
    leaderboard_df = metrics_df.drop("n_rows")
    n_train, *_ = run_parallel(
        out.spark,
        dataset.rows.filter(_TRAIN_FILTER).count,
        lambda: out.write_table(outputs.VALIDATION_PREDICTIONS, best_df),
        lambda: write_comparison(
            out, leaderboard_df, _build_excluded_rows_section(out)
        ),
    )
    return metrics_df.select(
        "algo",
        *named_columns(n_train=f"{n_train}L", n_validation="n_rows"),
        *QUALITY_COLUMNS,
        (col("algo") == best_algo).alias("is_best"),
    )


def search_models(out: Workspace, dataset: EncodedDataset, seconds: float) -> DataFrame:
    """Run ``automl_search`` on an existing split, using only training rows for model selection."""
    train_df = dataset.rows.filter(_TRAIN_FILTER)
    tlearner.validate_arm_sizes(train_df)

    def tune_arm(arm: str) -> search.SearchResult:
        return search.tune_arm_model(tlearner.filter_arm(train_df, arm), seconds)

    results = dict(zip(ARMS, map_parallel(out.spark, tune_arm, ARMS)))
    model = TLearnerModel(
        {arm: result.model for arm, result in results.items()}, dataset.encoding
    )
    model.save(get_model_dir(out, leaderboard.AUTOML_ALGO))
    scored_df = _score_validation_set(model, dataset).withColumn(
        "algo", lit(leaderboard.AUTOML_ALGO)
    )
    metrics_df = materialize(compute_model_quality(scored_df, ["algo"]).drop("n_rows"))
    summary_df = _build_search_summary(results, metrics_df)
    if upsert_board(out, metrics_df):
        sections = {
            **_build_excluded_rows_section(out),
            f"Search within {seconds:g} seconds an arm": summary_df,
        }
        write_comparison_report(out, get_leaderboard_table(out).read(), sections)
    return summary_df


def cross_validate(
    dataset: EncodedDataset, learner: Learner, n_folds: int = sampling.N_FOLDS
) -> DataFrame:
    """Run stratified k-fold cross-validation of a T-learner and return per-fold metrics.

    Fitting a forest caches several values per row and tree, so parallelism is capped at the
    number of folds needed to keep all cores busy.
    """
    folds_df = materialize(sampling.assign_stratified_folds(dataset.rows, n_folds))
    spark = folds_df.sparkSession
    n_rows = folds_df.count()
    n_per_arm = (n_rows - n_rows // n_folds) // len(ARMS)
    max_parallel_folds = learner.fits_to_fill(
        spark.sparkContext.defaultParallelism, n_per_arm
    )

    def fit_and_predict(fold: int) -> DataFrame:
        model = TLearner(learner, dataset.encoding).fit(
            folds_df.filter(f"fold != {fold}")
        )
        scored_df = model.transform(folds_df.filter(f"fold = {fold}"))
        return materialize(scored_df.select("fold", *_LABEL_COLUMNS, *_SCORE_COLUMNS))

    predictions_df = union_shards(
        map_parallel(spark, fit_and_predict, range(1, n_folds + 1), max_parallel_folds)
    )
    metrics_df = compute_model_quality(predictions_df, ["fold"]).withColumnRenamed(
        "n_rows", "n_validation"
    )
    count_columns = named_columns(
        n_rows=f"{n_rows}L", n_train=f"{n_rows} - n_validation"
    )
    return metrics_df.select("fold", *count_columns, "n_validation", *QUALITY_COLUMNS)


def _find_invalid_rows(cohort_df: DataFrame) -> DataFrame:
    flagged_df = with_first_invalid_column(cohort_df).select(
        *_LABEL_COLUMNS, "offending_column"
    )
    return flagged_df.filter("offending_column IS NOT NULL")


def _create_split_from_raw(out: Workspace, data_dir: str) -> EncodedDataset:
    return create_and_save_split(
        out, materialize(inputs.load_labelled_inputs(out.spark, data_dir))
    )


def _fit_for_scoring(
    out: Workspace, dataset: EncodedDataset, learner: Learner
) -> TLearnerModel:
    return fit_and_save(out, dataset, learner).with_saved_trees(
        get_model_dir(out, learner.family)
    )


def _fit_and_score(
    spark: SparkSession, data_dir: str, out_dir: str | None, algo: str
) -> DataFrame:
    out = Workspace.open(spark, out_dir)
    dataset = _create_split_from_raw(out, data_dir)
    model = _fit_for_scoring(out, dataset, get_default_learner(algo))
    return model.transform(ensure_min_partitions(dataset.rows)).drop("features")


def _score_validation_set(model: TLearnerModel, dataset: EncodedDataset) -> DataFrame:
    scored_df = model.transform(
        ensure_min_partitions(dataset.rows.filter(_VALIDATION_FILTER))
    )
    return materialize(scored_df.select(*_LABEL_COLUMNS, *_SCORE_COLUMNS))


def _build_excluded_rows_section(out: Workspace) -> dict[str, DataFrame]:
    counts_df = (
        out.read_table(outputs.EXCLUDED_ROWS).groupBy("offending_column").count()
    )
    return {"Labelled rows that could not be trained on": counts_df}


def _build_search_summary(
    results: dict[str, search.SearchResult], metrics_df: DataFrame
) -> DataFrame:
    metrics = metrics_df.first()
    rows = [
        (
            arm,
            result.n_rows,
            result.best.learner.family,
            json.dumps(result.best.learner.settings),
            [trial.auc for trial in result.trials],
            result.best.auc,
            metrics[f"auc_{arm}"],
            metrics.qini_coefficient,
            metrics.mean_uplift,
        )
        for arm, result in results.items()
    ]
    return create_local_df(
        metrics_df.sparkSession,
        rows,
        "arm string, n_train long, family string, settings string, trial_aucs array<double>,"
        " search_auc double, validation_auc double, qini_coefficient double, mean_uplift double",
    )
