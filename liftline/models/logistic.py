"""L2-regularised logistic regression on unscaled features, solved with Newton's method.

Spend, line and point totals are nearly collinear, and a single shared card can be a 1000x outlier.
On such data MLlib's L-BFGS needs hundreds of passes and may not converge at all. With a few dozen
features the exact Hessian is small, and Newton's method converges in about ten passes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from liftline.functions.expressions import with_columns, named_columns
from liftline.functions.numbers import double_literal
from liftline.runtime import collect_columns

# Convergence tolerance: stop when a step's predicted relative decrease in the objective is smaller.
_TOLERANCE = 1e-12

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LogisticModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted logistic model. ``transform`` adds the probability of label 1 as ``prediction``."""

    intercept = Param(
        Params._dummy(), "intercept", "log odds at zero", TypeConverters.toFloat
    )
    weights = Param(
        Params._dummy(), "weights", "one per feature", TypeConverters.toListFloat
    )
    objective = Param(
        Params._dummy(), "objective", "its minimised value", TypeConverters.toFloat
    )
    iterations = Param(
        Params._dummy(), "iterations", "steps tried", TypeConverters.toInt
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = map(double_literal, self.getOrDefault(self.weights))
        terms = [f"{weight} * _values[{index}]" for index, weight in enumerate(weights)]
        margin = " + ".join([double_literal(self.getOrDefault(self.intercept)), *terms])
        array_df = dataset.withColumn("_values", vector_to_array("features"))
        return with_columns(array_df, prediction=f"1 / (1 + exp(-({margin})))").drop(
            "_values"
        )


class _ObjectiveState(NamedTuple):
    """The objective, gradient and Hessian at the given coefficients (intercept first)."""

    coefficients: np.ndarray
    objective: float
    gradient: np.ndarray
    hessian: np.ndarray


class NewtonLogistic(Estimator):
    """Estimator minimising the summed log loss of ``label`` plus ``sum(weights**2) / (2 * C)``."""

    def __init__(self, C: float, maxIter: int) -> None:
        super().__init__()
        self.penalty = 1 / C
        self.max_iterations = maxIter

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        train_df = dataset.select(vector_to_array("features").alias("x"), "label")
        best = self._evaluate(train_df, np.zeros(len(train_df.first().x) + 1))
        step_size, iterations = 1.0, 0
        while iterations < self.max_iterations:
            step = step_size * _compute_newton_step(best)
            if -best.gradient @ step <= _TOLERANCE * best.objective:
                break
            trial = self._evaluate(train_df, best.coefficients + step)
            best, step_size = (
                (trial, 1.0)
                if trial.objective < best.objective
                else (best, step_size / 2)
            )
            iterations += 1
        intercept, *weights = best.coefficients.tolist()
        return LogisticModel()._set(
            intercept=intercept,
            weights=weights,
            objective=best.objective,
            iterations=iterations,
        )

    def _evaluate(
        self, train_df: DataFrame, coefficients: np.ndarray
    ) -> _ObjectiveState:
        """Compute the objective and its derivatives in one pass, using per-partition sums."""
        dim = len(coefficients)
        partial_sums_df = train_df.mapInArrow(
            lambda batches: _compute_loss_terms(batches, coefficients),
            "position long, value double",
        )
        totals_df = partial_sums_df.groupBy("position").agg(
            *named_columns(value="sum(value)")
        )
        totals = collect_columns(totals_df, "derivatives", 1 + dim + dim**2)
        terms = totals["value"][np.argsort(totals["position"])]
        penalty = np.diag([0.0] + [self.penalty] * (dim - 1))
        return _ObjectiveState(
            coefficients,
            float(terms[0] + coefficients @ penalty @ coefficients / 2),
            terms[1 : dim + 1] + penalty @ coefficients,
            terms[dim + 1 :].reshape(dim, dim) + penalty,
        )


def _compute_newton_step(state: _ObjectiveState) -> np.ndarray:
    """Solve for the Newton step, using diagonal preconditioning to normalise feature scales."""
    scale = np.sqrt(state.hessian.diagonal())
    scaled_hessian = state.hessian / np.outer(scale, scale)
    return (
        -np.linalg.lstsq(scaled_hessian, state.gradient / scale, rcond=None)[0] / scale
    )


def _compute_loss_terms(
    batches: Iterator[pa.RecordBatch], coefficients: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's log loss, gradient and Hessian, flattened into a single vector."""
    dim = len(coefficients)
    terms = np.zeros(1 + dim + dim**2)
    for batch in batches:
        x = np.insert(
            batch["x"].flatten().to_numpy().reshape(-1, dim - 1), 0, 1.0, axis=1
        )
        sign = 2 * batch["label"].to_numpy() - 1
        margin = sign * (x @ coefficients)
        loss = np.logaddexp(0, -margin)
        error_prob = np.exp(-np.logaddexp(0, margin))
        hessian = (x.T * (error_prob * np.exp(-loss))) @ x
        terms += np.concatenate(
            [[loss.sum()], -(sign * error_prob) @ x, hessian.ravel()]
        )
    yield pa.record_batch({"position": np.arange(len(terms)), "value": terms})
