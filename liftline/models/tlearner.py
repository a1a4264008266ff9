"""T-learner uplift estimator: separate purchase models for the treatment and control arms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame

from liftline.functions.expressions import named_columns, string_at, named_struct
from liftline.models.encoding import ENCODING_FILE, FeatureEncoding
from liftline.models.forests import ForestPair
from liftline.models.learners import Learner, get_default_learner, with_probability
from liftline.models.logistic import LogisticModel
from liftline.models.persistence import FolderPersistence
from liftline.operators.combine import union_shards
from liftline.operators.metrics import with_uplift
from liftline.runtime import create_local_df, map_parallel
from liftline.schema import ARMS
from liftline.sources.workspace import Workspace

MODEL_TYPES_FILE = "model_kinds.json"
_MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (
        LogisticModel,
        LogisticRegressionModel,
        RandomForestRegressionModel,
        GBTClassificationModel,
    )
}


class TLearnerModel(Model, FolderPersistence):
    """One fitted model per arm. ``transform`` scores every row's ``features`` with both."""

    def __init__(
        self,
        models: Mapping[str, Model],
        encoding: FeatureEncoding,
        forests: ForestPair | None = None,
    ) -> None:
        super().__init__()
        self.models = dict(models)
        self.encoding = encoding
        self.forests = forests

    def with_saved_trees(self, workspace: Workspace) -> TLearnerModel:
        """Return a model that scores with the trees saved in ``workspace``, if both are forests.

        MLlib traverses all trees one row at a time, and large forests do not fit in the CPU cache.
        Vectorised traversal of one tree at a time produces the same scores much faster.
        """
        if not all(
            isinstance(self.models[arm], RandomForestRegressionModel) for arm in ARMS
        ):
            return self
        forests = ForestPair.from_table(*load_saved_trees(workspace))
        return TLearnerModel(self.models, self.encoding, forests)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.forests is not None:
            return self.forests.score_encoded(dataset)
        for arm in ARMS:
            dataset = with_probability(self.models[arm], dataset, f"p_{arm}")
        return with_uplift(dataset)

    def save_data(self, workspace: Workspace) -> None:
        """Save both models in MLlib format, along with their feature encoding and model types."""

        def save_arm(arm: str) -> None:
            self.models[arm].write().overwrite().save(workspace.path(arm))

        map_parallel(workspace.spark, save_arm, ARMS)
        workspace.write_json(ENCODING_FILE, self.encoding.to_dict())
        workspace.write_json(
            MODEL_TYPES_FILE, {arm: type(self.models[arm]).__name__ for arm in ARMS}
        )

    @classmethod
    def load_data(cls, workspace: Workspace) -> TLearnerModel:
        """Load a saved model pair, or raise ``FileNotFoundError`` listing all missing artifacts."""
        missing = [
            name
            for name in (*ARMS, ENCODING_FILE, MODEL_TYPES_FILE)
            if not workspace.has(name)
        ]
        if missing:
            raise FileNotFoundError(
                f"the model in {workspace.root} lacks: {', '.join(missing)}"
            )
        type_names = workspace.read_json(MODEL_TYPES_FILE)
        models = {
            arm: _MODEL_TYPES[type_names[arm]].load(workspace.path(arm)) for arm in ARMS
        }
        return cls(
            models, FeatureEncoding.from_dict(workspace.read_json(ENCODING_FILE))
        )


class TLearner(Estimator):
    """Fits the same base learner on the treatment and control arms in parallel."""

    def __init__(self, learner: Learner, encoding: FeatureEncoding) -> None:
        super().__init__()
        self.learner = learner
        self.encoding = encoding

    def _fit(self, dataset: DataFrame) -> TLearnerModel:
        arm_sizes = validate_arm_sizes(dataset)
        models = map_parallel(
            dataset.sparkSession,
            lambda arm: self.learner.fit(filter_arm(dataset, arm), arm_sizes[arm]),
            ARMS,
        )
        return TLearnerModel(dict(zip(ARMS, models)), self.encoding)


def filter_arm(df: DataFrame, arm: str) -> DataFrame:
    """Filter to the treatment or control arm. Rows with any other flag belong to neither."""
    return df.filter(f"treatment_flg = {ARMS[arm]}")


def count_outcomes(df: DataFrame) -> dict[str, list[int]]:
    """Return ``[non-buyers, buyers]`` counts for each arm."""
    count_expr = "count_if(treatment_flg = {} AND target = {})".format
    agg_exprs = {
        arm: f"array({count_expr(flag, 0)}, {count_expr(flag, 1)})"
        for arm, flag in ARMS.items()
    }
    return df.agg(*named_columns(**agg_exprs)).first().asDict()


def validate_arm_sizes(df: DataFrame) -> dict[str, int]:
    """Return each arm's row count, or raise ``ValueError`` if an arm is missing either class."""
    counts = count_outcomes(df)
    invalid_arms = [arm for arm in ARMS if not all(counts[arm])]
    if invalid_arms:
        raise ValueError(
            f"cannot train without both outcomes in arm: {', '.join(invalid_arms)}"
        )
    return {arm: sum(counts[arm]) for arm in ARMS}


def fit_logistic_coefficients(df: DataFrame) -> DataFrame:
    """Fit a regularised logistic model on all rows of each arm; single-class arms get nulls.

    ``objective`` is the summed log loss plus half the sum of squared weights.
    """
    counts = count_outcomes(df)

    def fit_arm(arm: str) -> tuple:
        n_rows = sum(counts[arm])
        if not all(counts[arm]):
            return arm, n_rows, None, None, None, None
        model = get_default_learner("logistic_regression").fit(
            filter_arm(df, arm), n_rows
        )
        param_names = ("objective", "intercept", "weights", "iterations")
        return arm, n_rows, *map(model.getOrDefault, param_names)

    return create_local_df(
        df.sparkSession,
        map_parallel(df.sparkSession, fit_arm, ARMS),
        "arm string, n_rows long, objective double, intercept double, weights array<double>,"
        " n_iterations int",
    )


def load_saved_trees(workspace: Workspace) -> tuple[DataFrame, FeatureEncoding]:
    """Load a saved forest pair as a trees table and feature encoding, in the bundle format."""
    if set(workspace.read_json(MODEL_TYPES_FILE).values()) != {
        RandomForestRegressionModel.__name__
    }:
        raise ValueError(f"the models in {workspace.root} are not forests")
    encoding = FeatureEncoding.from_dict(workspace.read_json(ENCODING_FILE))
    # MLlib node IDs start at 0 for the root. Leaves use -1 as a sentinel for split and children.
    node_expr = named_struct(
        feature=string_at(encoding.feature_names, "split.featureIndex"),
        threshold="get(split.leftCategoriesOrThreshold, 0)",
        left_child="nullif(leftChild, -1)",
        right_child="nullif(rightChild, -1)",
        cover="impurityStats[0]",
        p_buy="prediction",
    )
    nodes_df = union_shards(
        workspace.read_table(f"{arm}/data").selectExpr(
            f"2L * treeID + {flag} AS tree_id", f"'{arm}' AS arm", "nodeData.*"
        )
        for arm, flag in ARMS.items()
    )
    sorted_nodes_expr = (
        f"sort_array(collect_list(struct(id, {node_expr} AS node))).node"
    )
    return (
        nodes_df.groupBy("tree_id", "arm").agg(*named_columns(nodes=sorted_nodes_expr)),
        encoding,
    )
