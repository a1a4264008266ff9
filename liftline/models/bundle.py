"""The model bundle used for scoring: both forests, feature order and tier thresholds in one folder."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame

from liftline.functions.expressions import with_columns, quoted
from liftline.functions.uplift import RECOMMENDATION
from liftline.models.encoding import ENCODING_FILE, FeatureEncoding
from liftline.models.forests import ForestPair
from liftline.models.persistence import FolderPersistence
from liftline.operators.reasons import N_REASONS, with_top_features
from liftline.operators.requests import validate_requests
from liftline.operators.targeting import with_recommendation
from liftline.operators.tiers import TierThresholds
from liftline.schema import require_columns
from liftline.sources.versioned import publish_release, get_latest_release
from liftline.sources.workspace import Workspace

THRESHOLDS_FILE = "ltv_thresholds.json"
_TREES_DIR = "forest_trees"

_BUNDLE_ARTIFACTS = {
    "treatment forest": f"{_TREES_DIR}/arm=treatment",
    "control forest": f"{_TREES_DIR}/arm=control",
    "feature order": ENCODING_FILE,
    "tier thresholds": THRESHOLDS_FILE,
}

# Requests do not include lifetime spend, so this column is used as a proxy.
REQUEST_VALUE_COLUMN = "total_revenue_pre"

RESPONSE_COLUMNS = (
    "request_id",
    "is_valid",
    "error",
    "uplift_score",
    "p_treatment",
    "p_control",
    "recommendation",
    "ltv_proxy",
    "ltv_cluster",
    "top_features",
)


def save_bundle(
    folder: Workspace,
    trees: DataFrame,
    encoding: FeatureEncoding,
    thresholds: TierThresholds,
) -> None:
    """Write a table of trees and its metadata in the format that ``Bundle.load`` reads."""
    folder.write_table(_TREES_DIR, trees, partition_by=["arm"])
    folder.write_json(ENCODING_FILE, encoding.to_dict())
    folder.write_json(THRESHOLDS_FILE, thresholds.to_dict())


def publish_bundle(
    folder: Workspace,
    trees: DataFrame,
    encoding: FeatureEncoding,
    thresholds: TierThresholds,
) -> None:
    """Atomically replace a folder's bundle by staging it and committing with a single rename."""
    publish_release(
        folder, lambda release: save_bundle(release, trees, encoding, thresholds)
    )


class Bundle(Model, FolderPersistence):
    """A forest pair with the thresholds that assign new customers to value tiers.

    As a pipeline stage, it adds the scores, ``recommendation`` and ``ltv_cluster`` to a batch or
    streaming DataFrame of model inputs, plus ``top_features`` if ``numReasons`` is positive.
    """

    valueCol = Param(
        Params._dummy(), "valueCol", "what decides the tier", TypeConverters.toString
    )
    numReasons = Param(
        Params._dummy(), "numReasons", "reasons per row", TypeConverters.toInt
    )

    _DEFAULTS = {"valueCol": "ltv_proxy", "numReasons": 0}

    def __init__(
        self, forests: ForestPair, thresholds: TierThresholds, **params: str | int
    ) -> None:
        super().__init__()
        self.forests = forests
        self.thresholds = thresholds
        self._setDefault(**self._DEFAULTS)
        self.setParams(**params)

    def setParams(self, **params: str | int) -> Bundle:
        """Set Params by name."""
        return self._set(**params)

    def save_data(self, folder: Workspace) -> None:
        """Write the bundle's four artifacts."""
        trees = self.forests.to_table(folder.spark)
        save_bundle(folder, trees, self.forests.encoding, self.thresholds)

    @classmethod
    def load_data(cls, folder: Workspace) -> Bundle:
        """Load the latest published or saved bundle, or raise an error listing all missing artifacts."""
        folder = get_latest_release(folder)
        missing = [
            artifact
            for artifact, path in _BUNDLE_ARTIFACTS.items()
            if not folder.has(path)
        ]
        if missing:
            raise FileNotFoundError(
                f"the bundle in {folder.root} lacks: {', '.join(missing)}"
            )
        encoding = FeatureEncoding.from_dict(folder.read_json(ENCODING_FILE))
        forests = ForestPair.from_table(folder.read_table(_TREES_DIR), encoding)
        return cls(forests, TierThresholds.from_dict(folder.read_json(THRESHOLDS_FILE)))

    def answer_requests(
        self, requests: DataFrame, value_col: str = REQUEST_VALUE_COLUMN
    ) -> DataFrame:
        """Score requests with a ``RequestScorer`` for this bundle and return ``RESPONSE_COLUMNS``."""
        scorer = RequestScorer(self.forests, self.thresholds, valueCol=value_col)
        return scorer.transform(requests).selectExpr(*RESPONSE_COLUMNS)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        value_col = self.getOrDefault(self.valueCol)
        require_columns(dataset, [value_col], "the customers")
        scored = with_recommendation(self._score(dataset))
        return scored.withColumn(
            "ltv_cluster", self.thresholds.classify(quoted(value_col))
        )

    def _score(self, inputs: DataFrame, only: str = "true") -> DataFrame:
        n_reasons = self.getOrDefault(self.numReasons)
        feature_names = self.forests.encoding.feature_names
        if n_reasons < 1:
            return self.forests.score(inputs, only)
        return with_top_features(
            self.forests.explain(inputs, only), feature_names, n_reasons
        )


class RequestScorer(Bundle):
    """A pipeline stage that validates, scores, explains and assigns a tier to each raw request.

    An invalid request gets an ``error`` and null outputs. Any saved bundle can be loaded as this stage.
    """

    _DEFAULTS = {"valueCol": REQUEST_VALUE_COLUMN, "numReasons": N_REASONS}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        responses = with_columns(
            self._score(validate_requests(dataset), only="is_valid"),
            recommendation=f"IF(is_valid, {RECOMMENDATION}, NULL)",
            ltv_proxy=f"IF(is_valid, {quoted(self.getOrDefault(self.valueCol))}, NULL)",
        )
        return responses.withColumn("ltv_cluster", self.thresholds.classify())
