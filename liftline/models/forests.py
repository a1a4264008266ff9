"""A pair of random forests, one per arm, that scores and explains batch and streaming DataFrames.

Forests are serialized as a table with one row per tree: ``tree_id``, ``arm`` and ``nodes``, an array
of (feature, threshold, left_child, right_child, cover, p_buy) with the root first.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from liftline.functions.expressions import with_columns, string_array
from liftline.models import tree_math
from liftline.models.encoding import FeatureEncoding
from liftline.models.tree_math import Tree
from liftline.operators.metrics import with_uplift
from liftline.operators.reasons import with_top_features
from liftline.runtime import CollectLimit, collect_columns
from liftline.schema import ARMS, require_columns

# Forests are sent to every executor. At 48 bytes per node, the default keeps them under 100 MB.
MAX_NODES = CollectLimit("spark.liftline.maxForestNodes", 2_000_000)

# Coalesce batches up to this many feature values to amortize building the SHAP lookup tables.
_EXPLAINED_VALUES = 600_000

# Pickle by value so that executors need only NumPy and PyArrow, not an installed copy of the library.
cloudpickle.register_pickle_by_value(tree_math)


@dataclass(frozen=True)
class ForestPair:
    """The treatment and control forests, and their feature encoding."""

    trees: Mapping[str, Sequence[Tree]]
    encoding: FeatureEncoding

    @classmethod
    def from_table(cls, table: DataFrame, encoding: FeatureEncoding) -> ForestPair:
        """Load both forests from a table of trees, or raise an error listing the arms with no trees."""
        trees = read_trees(table, encoding)
        missing = [f"{arm} forest" for arm in ARMS if not trees[arm]]
        if missing:
            raise ValueError(f"missing {', '.join(missing)}")
        return cls(trees, encoding)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the forests to the table that ``from_table`` reads, with sequential tree IDs."""
        arms = [arm for arm in ARMS for _ in self.trees[arm]]
        trees = [tree for arm in ARMS for tree in self.trees[arm]]
        all_nodes = Tree(*map(np.concatenate, zip(*trees)))
        splits = {
            "feature": np.array(self.encoding.feature_names, object)[all_nodes.feature],
            "threshold": all_nodes.threshold,
            "left_child": all_nodes.left.astype(np.int32),
            "right_child": all_nodes.right.astype(np.int32),
        }
        is_leaf = all_nodes.left == all_nodes.right
        fields = {
            name: pc.if_else(is_leaf, None, values) for name, values in splits.items()
        }
        nodes = pa.record_batch(
            {**fields, "cover": all_nodes.cover, "p_buy": all_nodes.value}
        )
        offsets = np.cumsum([0, *(len(tree.value) for tree in trees)], dtype=np.int32)
        nodes_per_tree = pa.ListArray.from_arrays(offsets, nodes.to_struct_array())
        table = pa.table(
            {"tree_id": np.arange(len(trees)), "arm": arms, "nodes": nodes_per_tree}
        )
        return spark.createDataFrame(table)

    def base_value(self, arm: str) -> float:
        """Return an arm's SHAP base value: its probability before any feature contributions."""
        return tree_math.base_value(self.trees[arm])

    def score(self, inputs: DataFrame, only: str = "true") -> DataFrame:
        """Add ``features``, ``p_treatment``, ``p_control`` and ``uplift_score`` without a shuffle.

        Rows that are missing a numeric input, or fail the SQL predicate ``only``, get null scores.
        """
        return self.score_encoded(self.encoding.transform(inputs), only)

    def score_encoded(self, encoded: DataFrame, only: str = "true") -> DataFrame:
        """Like ``score``, for rows that already have a ``features`` column."""
        return self._apply(encoded, only, explain=False)

    def explain(self, inputs: DataFrame, only: str = "true") -> DataFrame:
        """Score the rows and add each feature's exact Shapley value for each arm.

        ``shap_treatment`` and ``shap_control`` each sum to the arm's probability minus its base value.
        """
        return self.explain_encoded(self.encoding.transform(inputs), only)

    def explain_encoded(self, encoded: DataFrame, only: str = "true") -> DataFrame:
        """Like ``explain``, for rows that already have a ``features`` column."""
        return self._apply(encoded, only, explain=True)

    def give_reasons(self, inputs: DataFrame, only: str = "true") -> DataFrame:
        """Run ``explain`` and add ``top_features``: the five with the largest effect on uplift."""
        return with_top_features(
            self.explain(inputs, only), self.encoding.feature_names
        )

    def _apply(self, encoded: DataFrame, only: str, explain: bool) -> DataFrame:
        output_types = {f"p_{arm}": "double" for arm in ARMS}
        if explain:
            output_types |= {f"shap_{arm}": "array<double>" for arm in ARMS}
        evaluate_udf = arrow_udf(
            _make_batch_evaluator(
                self.trees, len(self.encoding.feature_names), explain
            ),
            ", ".join(f"{name} {dtype}" for name, dtype in output_types.items()),
        )
        evaluated = encoded.withColumn(
            "_forests", evaluate_udf(expr(f"IF({only}, features, NULL)"))
        )
        unpacked = with_columns(
            evaluated, **{name: f"_forests.{name}" for name in output_types}
        )
        return with_uplift(unpacked.drop("_forests"))


def read_trees(table: DataFrame, encoding: FeatureEncoding) -> dict[str, list[Tree]]:
    """Collect each arm's trees in ``tree_id`` order, up to ``MAX_NODES`` nodes in total."""
    require_columns(table, ["tree_id", "arm", "nodes"], "forest_trees")
    feature_names = string_array(encoding.feature_names)
    nodes_df = table.selectExpr(
        "arm", "tree_id", "posexplode(nodes) AS (position, node)"
    ).selectExpr(
        "arm",
        "tree_id",
        "position",
        f"coalesce(array_position({feature_names}, node.feature), 1) - 1 AS feature",
        "coalesce(node.threshold, 0D) AS threshold",
        "bigint(coalesce(node.left_child, position)) AS left",
        "bigint(coalesce(node.right_child, position)) AS right",
        "node.cover",
        "node.p_buy AS value",
    )
    nodes = collect_columns(nodes_df, "forest nodes", MAX_NODES)
    if (nodes["feature"] < 0).any():
        raise ValueError(
            "the forests split on a feature that is not in the feature order"
        )
    order = np.lexsort((nodes["position"], nodes["tree_id"]))
    forests = {}
    for arm in ARMS:
        arm_rows = order[nodes["arm"][order] == arm]
        rows_per_tree = np.split(
            arm_rows, np.flatnonzero(nodes["position"][arm_rows] == 0)
        )[1:]
        forests[arm] = [
            Tree(*(nodes[name][rows] for name in Tree._fields))
            for rows in rows_per_tree
        ]
    return forests


def _make_batch_evaluator(
    forests: Mapping[str, Sequence[Tree]], n_features: int, explain: bool
):
    """Build the iterator UDF that maps a task's batches of feature vectors to batches of results."""

    def coalesce_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buffered, n_rows = [], 0
        for vectors in batches:
            buffered.append(vectors)
            n_rows += len(vectors)
            if n_rows * n_features >= _EXPLAINED_VALUES:
                yield pa.concat_arrays(buffered)
                buffered, n_rows = [], 0
        if buffered:
            yield pa.concat_arrays(buffered)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        boxes_by_arm = {
            arm: tree_math.build_leaf_boxes(trees)
            for arm, trees in forests.items()
            if explain
        }
        for vectors in coalesce_batches(batches) if explain else batches:
            columns = vectors.flatten().to_numpy().reshape(-1, n_features).T.copy()
            results = {
                f"p_{arm}": pa.array(tree_math.predict_mean_leaf_value(trees, columns))
                for arm, trees in forests.items()
            }
            offsets = np.arange(0, columns.size + 1, n_features, dtype=np.int32)
            for arm, leaf_boxes in boxes_by_arm.items():
                shap_values = tree_math.compute_shapley_values(
                    leaf_boxes, columns
                ).T.ravel()
                results[f"shap_{arm}"] = pa.ListArray.from_arrays(offsets, shap_values)
            # Null vectors were skipped above; a null index gives them a null result.
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            indices = pa.array(is_valid.cumsum() - 1, mask=~is_valid)
            yield pa.StructArray.from_arrays(
                list(results.values()), list(results)
            ).take(indices)

    return evaluate
