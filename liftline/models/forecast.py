"""Forecasts of a member's future spend and repeat-purchase probability from RFM features.

Both use generalised linear models, which MLlib fits in a few passes. The spend model predicts a
multiplier on a member's baseline spend rather than the amount itself. A shared card with thousands
of receipts therefore has no more weight than any regular customer, yet still gets a forecast at
its own scale.
"""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from liftline.functions.expressions import with_columns
from liftline.functions.numbers import double_literal
from liftline.operators.habits import RECENT_DAYS
from liftline.runtime import materialize, run_parallel

# Features of cards with more receipts are scaled down to this count, to prevent extrapolation.
_MAX_RECEIPTS = 100
# Cap on a member's sample weight (receipts per horizon) in the spend model.
_MAX_WEIGHT = 10
_REG_PARAM = 1e-4


class PurchaseHistoryFeatures(
    Transformer, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds ``features`` and each member's per-horizon baselines, ``usual_visits`` and ``usual_spend``.

    The baselines use additive smoothing, with one extra typical receipt and one extra horizon per
    member. This stabilises short histories and provides a prior for members with no history.
    """

    horizon = Param(
        Params._dummy(), "horizon", "the days to predict", TypeConverters.toInt
    )
    basket = Param(
        Params._dummy(), "basket", "a typical receipt's total", TypeConverters.toFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        avg_basket = double_literal(self.getOrDefault(self.basket))
        n_horizons = (
            f"(nvl(days_since_first, 0) / {self.getOrDefault(self.horizon)} + 2)"
        )
        baselines = with_columns(
            dataset,
            usual_visits=f"(n_receipts + 1) / {n_horizons}",
            usual_spend=f"(greatest(spend, 0) + {avg_basket}) / {n_horizons}",
        )
        count_cols = ("n_receipts", *(f"n_last_{days}" for days in RECENT_DAYS))
        scale = f"{_MAX_RECEIPTS} / greatest(n_receipts, {_MAX_RECEIPTS})"
        features = (
            *(f"log1p({count_col} * {scale})" for count_col in count_cols),
            "double(n_receipts = 0)",
            "log1p(nvl(days_since_last, 0))",
            f"ln(usual_visits * {scale})",
            f"tanh(ln(usual_spend / usual_visits / {avg_basket}) / 2)",
        )
        return baselines.withColumn(
            "features", array_to_vector(array(*map(expr, features)))
        )


class ValueForecaster(Estimator):
    """Fits both models on ``build_rfm_features`` rows whose ``horizon`` days have elapsed.

    The fitted pipeline adds ``p_return`` and ``expected_spend``. The latter is never negative: net
    spend is clipped to zero for a member whose refunds exceed their purchases.
    """

    def __init__(self, horizon: int) -> None:
        super().__init__()
        self.horizon = horizon

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        avg_basket = (
            dataset.filter("spend > 0").selectExpr("avg(spend / n_receipts)").first()[0]
        )
        featurizer = PurchaseHistoryFeatures()._set(
            horizon=self.horizon, basket=avg_basket or 1.0
        )
        train_df = materialize(
            featurizer.transform(dataset).selectExpr(
                "features",
                "double(returned) AS returned",
                "greatest(next_spend, 0) / usual_spend AS ratio",
                f"least(usual_visits, {_MAX_WEIGHT}) AS weight",
            )
        )
        models = run_parallel(
            dataset.sparkSession,
            lambda: _fit_regressor(train_df, "returned", "p_return", family="binomial"),
            lambda: _fit_regressor(
                train_df, "ratio", "factor", family="poisson", weightCol="weight"
            ),
        )
        rescale_sql = "SELECT * EXCEPT (factor), factor * usual_spend AS expected_spend FROM __THIS__"
        return PipelineModel(
            [featurizer, *models, SQLTransformer(statement=rescale_sql)]
        )


def _fit_regressor(
    train_df: DataFrame, label_col: str, prediction_col: str, **glm_params: str
) -> Transformer:
    """Fit a GLM, falling back to a constant model if the label is constant or there are no rows."""
    min_label, max_label = train_df.agg(F.min(label_col), F.max(label_col)).first()
    if min_label == max_label:
        constant = double_literal(min_label or 0)
        return SQLTransformer(
            statement=f"SELECT *, {constant} AS {prediction_col} FROM __THIS__"
        )
    regression = GeneralizedLinearRegression(
        labelCol=label_col,
        predictionCol=prediction_col,
        regParam=_REG_PARAM,
        **glm_params,
    )
    return regression.fit(train_df)
