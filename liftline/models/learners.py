"""Base learners that estimate purchase probability for a single experiment arm."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from liftline.models.logistic import NewtonLogistic
from liftline.runtime import MAX_PARALLEL_ACTIONS, materialize
from liftline.schema import SEED

_FOREST_FAMILIES = ("random_forest", "extra_trees")
_MAX_PARTITION_ROWS = 250_000


@dataclass(frozen=True)
class Learner:
    """A model family and its hyperparameters: MLlib params, plus ``C`` for logistic models."""

    family: str
    settings: Mapping[str, Any]
    seed: int = SEED

    def estimator(self, n_rows: int) -> Estimator:
        """Build the estimator for an arm with ``n_rows`` training rows."""
        params = dict(self.settings)
        if self.family == "logistic_regression":
            return NewtonLogistic(**params)
        if self.family == "l1_logistic":
            # C is defined against the summed log loss, whereas MLlib minimises the mean.
            reg_param = 1 / (params.pop("C") * n_rows)
            return LogisticRegression(regParam=reg_param, elasticNetParam=1.0, **params)
        if self.family in _FOREST_FAMILIES:
            # On 0/1 targets, variance picks the same splits as Gini impurity. MLlib's classifier
            # would merge sibling leaves that predict the same class and lose their probabilities.
            return RandomForestRegressor(
                bootstrap=self.family == "random_forest",
                cacheNodeIds=True,
                seed=self.seed,
                **params,
            )
        if self.family == "boosted_trees":
            return GBTClassifier(seed=self.seed, **params)
        raise ValueError(f"unknown model family: {self.family}")

    def fit(self, df: DataFrame, n_rows: int) -> Model:
        """Fit a model that predicts ``target`` from ``features`` on one arm's ``n_rows`` rows.

        MLlib's sampling depends on partitioning and row order, so the input is first repartitioned
        and sorted by ``client_id``. This makes the fit deterministic across clusters and retries.
        """
        partitioned_df = df.repartition(self._partitions(n_rows), "client_id")
        train_df = partitioned_df.sortWithinPartitions("client_id").select(
            array_to_vector("features").alias("features"),
            expr("double(target) AS label"),
        )
        return self.estimator(n_rows).fit(materialize(train_df))

    def fits_to_fill(self, n_cores: int, n_rows: int) -> int:
        """Return the number of concurrent fits of ``n_rows`` rows that keeps all cores busy."""
        return min(
            math.ceil(n_cores / max(self._partitions(n_rows), 1)), MAX_PARALLEL_ACTIONS
        )

    def _partitions(self, n_rows: int) -> int:
        """Return a partition count that balances scan parallelism against aggregation overhead.

        A forest evaluates every tree for each row on every pass, so it gets more partitions.
        """
        rows_per_merge = 1_000 if self.family in _FOREST_FAMILIES else 5_000
        return math.ceil(
            max(math.sqrt(n_rows / rows_per_merge), n_rows / _MAX_PARTITION_ROWS)
        )


# Default hyperparameters for the three learners compared on every campaign.
DEFAULT_PARAMS = {
    "logistic_regression": {"C": 1.0, "maxIter": 1000},
    "random_forest": {
        "numTrees": 300,
        "maxDepth": 8,
        "minInstancesPerNode": 50,
        "featureSubsetStrategy": "sqrt",
    },
    "boosted_trees": {
        "maxIter": 300,
        "maxDepth": 4,
        "stepSize": 0.05,
        "subsamplingRate": 0.8,
        "featureSubsetStrategy": "0.8",
    },
}


def get_default_learner(algo: str) -> Learner:
    """Return the learner for ``algo`` with its default hyperparameters."""
    if algo not in DEFAULT_PARAMS:
        raise ValueError(
            f"unknown algo {algo!r}; choose from {', '.join(DEFAULT_PARAMS)}"
        )
    return Learner(algo, DEFAULT_PARAMS[algo])


def with_probability(model: Model, df: DataFrame, output_col: str) -> DataFrame:
    """Add the purchase probability that ``model`` predicts from ``features`` as ``output_col``."""
    vector_df = df.withColumns(
        {"_x": col("features"), "features": array_to_vector("features")}
    )
    scored_df = model.transform(vector_df).withColumn("features", col("_x"))
    is_classifier = model.hasParam("probabilityCol")
    probability = (
        vector_to_array("probability")[1] if is_classifier else col("prediction")
    )
    return scored_df.select(*df.columns, probability.alias(output_col))
