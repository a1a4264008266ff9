"""Time-budgeted model selection and hyperparameter tuning for one arm, scored by AUC.

Each model family is first evaluated with inexpensive hyperparameters. Hill climbing then evaluates
the untried neighbours of the best trial in parallel, until none improves on it or time runs out.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.ml import Model
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

from liftline.models.learners import Learner, with_probability
from liftline.operators.sampling import stratified_split
from liftline.runtime import map_parallel, materialize
from liftline.schema import SEED

SEARCH_SECONDS = 120

SearchSpace = Mapping[str, Mapping[str, Sequence[Any]]]

# Hyperparameter grid per family, with values in ascending order. The search starts at the middle
# values. MLlib does not support random split thresholds, so extra trees are approximated by
# training on all rows (no bootstrap) with few candidate thresholds.
SEARCH_SPACE: SearchSpace = {
    "l1_logistic": {
        "C": (0.01, 0.03, 0.1, 0.3, 1.0),
        "maxIter": (100,),
        "tol": (1e-4,),
    },
    "random_forest": {
        "numTrees": (25, 50, 100, 200),
        "maxDepth": (4, 6, 8, 10),
        "minInstancesPerNode": (5, 20, 50),
        "featureSubsetStrategy": ("sqrt", "0.4", "0.7"),
    },
    "boosted_trees": {
        "maxIter": (15, 30, 60, 120),
        "maxDepth": (2, 3, 4),
        "stepSize": (0.05, 0.1, 0.2),
        "subsamplingRate": (0.8,),
    },
    "extra_trees": {
        "numTrees": (25, 50, 100, 200),
        "maxDepth": (4, 6, 8, 10),
        "minInstancesPerNode": (5, 20, 50),
        "maxBins": (4, 8, 16),
        "featureSubsetStrategy": ("sqrt",),
    },
}


class Trial(NamedTuple):
    """A learner and its AUC on the validation set."""

    learner: Learner
    auc: float


class SearchResult(NamedTuple):
    """All trials in order, the best trial, and its model refitted on all ``n_rows`` rows."""

    trials: list[Trial]
    best: Trial
    model: Model
    n_rows: int


def tune_arm_model(
    df: DataFrame,
    seconds: float = SEARCH_SECONDS,
    space: SearchSpace = SEARCH_SPACE,
    seed: int = SEED,
) -> SearchResult:
    """Tune a model on one arm's training data, holding out 25% for validation.

    The result is deterministic unless the time budget cuts the search short.
    """
    deadline = time.monotonic() + seconds
    examples_df = df.select("client_id", "treatment_flg", "target", "features")
    split_df = materialize(stratified_split(examples_df, seed=seed))
    train_df = split_df.filter("split = 'train'")
    validation_df = split_df.filter("split = 'validation'")
    n_train, n_rows = split_df.selectExpr(
        "count_if(split = 'train')", "count(*)"
    ).first()

    def run_trial(learner: Learner) -> Trial:
        scored_df = with_probability(
            learner.fit(train_df, n_train), validation_df, "chance"
        )
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="chance", labelCol="target", numBins=0
        )
        return Trial(learner, evaluator.evaluate(scored_df))

    def run_trial_before_deadline(learner: Learner) -> Trial | None:
        return run_trial(learner) if time.monotonic() < deadline else None

    spark = df.sparkSession
    trials = map_parallel(
        spark,
        run_trial,
        [_get_initial_learner(family, space, seed) for family in space],
    )
    best = None
    while (top_trial := max(trials, key=lambda trial: trial.auc)) is not best:
        best, evaluated = top_trial, [trial.learner for trial in trials]
        candidates = [
            learner
            for learner in _iter_neighbours(best.learner, space)
            if learner not in evaluated
        ]
        trials += filter(
            None, map_parallel(spark, run_trial_before_deadline, candidates)
        )
    return SearchResult(trials, best, best.learner.fit(split_df, n_rows), n_rows)


def _get_initial_learner(family: str, space: SearchSpace, seed: int) -> Learner:
    params = {
        name: values[(len(values) - 1) // 2] for name, values in space[family].items()
    }
    return Learner(family, params, seed)


def _iter_neighbours(learner: Learner, space: SearchSpace) -> Iterator[Learner]:
    """Yield the learners one grid step away in a single hyperparameter, larger values first."""
    for step in (1, -1):
        for name, values in space[learner.family].items():
            index = values.index(learner.settings[name]) + step
            if 0 <= index < len(values):
                params = {**learner.settings, name: values[index]}
                yield Learner(learner.family, params, learner.seed)
