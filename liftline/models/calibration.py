"""Calibration of a model's probabilities against the purchase rates of a later experiment.

A model from an earlier campaign may still rank customers correctly while being miscalibrated by a
different amount in each arm. The predicted uplift then has the wrong sign for many customers.
Isotonic regression preserves each arm's ranking and re-estimates its rates.
"""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from liftline.functions.expressions import with_columns, named_columns
from liftline.functions.numbers import nan_to_null
from liftline.functions.uplift import EXCLUDE, INCLUDE
from liftline.models.tlearner import filter_arm
from liftline.operators.experiment import filter_valid_labels
from liftline.runtime import map_parallel, materialize
from liftline.schema import ARMS, require_columns

# Both calibration curves have long flat segments. Where their rates are equal, floating-point
# error must not determine the recommendation.
NEGLIGIBLE_UPLIFT = 1e-9


class ArmCalibration(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits an isotonic (non-decreasing least-squares) regression of ``target`` on score per arm.

    Each curve interpolates linearly between training scores and is constant outside their range.
    The fitted pipeline adds ``calibrated_treatment`` and ``calibrated_control``, which are null for
    a null score or an arm without customers, and then applies ``CalibratedDecision``.

    Customers are first aggregated by distinct score. Each task pools one range of scores, so only
    the few remaining segments of each range need to be merged.
    """

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        required_cols = ["treatment_flg", "target", "p_treatment", "p_control"]
        require_columns(dataset, required_cols, "the scored experiment")
        arm_score = nan_to_null("double(IF(treatment_flg = 1, p_treatment, p_control))")
        scored = with_columns(filter_valid_labels(dataset), score=arm_score)
        by_score = scored.groupBy("treatment_flg", "score")
        rates = materialize(
            by_score.agg(*named_columns(rate="avg(target)", n="count(*)"))
        ).dropna()
        calibrators = map_parallel(
            dataset.sparkSession, lambda arm: _fit_isotonic_regression(rates, arm), ARMS
        )
        return PipelineModel([*calibrators, CalibratedDecision()])


class CalibratedDecision(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``calibrated_uplift`` and derives ``recommendation`` from it."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        raw_uplift = "calibrated_treatment - calibrated_control"
        uplift = f"IF(abs({raw_uplift}) <= {NEGLIGIBLE_UPLIFT}, 0D, {raw_uplift})"
        decision = f"IF({uplift} > 0, '{INCLUDE}', '{EXCLUDE}')"
        return with_columns(dataset, calibrated_uplift=uplift, recommendation=decision)


def _fit_isotonic_regression(rates: DataFrame, arm: str) -> Transformer:
    arm_rates = filter_arm(rates, arm).withColumnRenamed("score", f"p_{arm}")
    output_col = f"calibrated_{arm}"
    if arm_rates.isEmpty():
        return SQLTransformer(
            statement=f"SELECT *, double(NULL) AS {output_col} FROM __THIS__"
        )
    regression = IsotonicRegression(
        featuresCol=f"p_{arm}", labelCol="rate", weightCol="n", predictionCol=output_col
    )
    return regression.fit(arm_rates)
