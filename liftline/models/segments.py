"""Interpretable customer segmentation by campaign response, using one shallow uplift tree.

Unlike the trees in a forest pair, this tree is trained on both arms. It picks the split with the
largest difference in treatment effect between its children, in standard errors (Su et al.,
"Subgroup Analysis via Recursive Partitioning", 2009). Features are binned once at exact quantiles.
Each tree level then needs one aggregation, whose size depends on the feature count, not row count.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from liftline.functions.expressions import with_columns, named_columns, text_literal
from liftline.functions.numbers import ceil_div, double_literal
from liftline.functions.uplift import ARM_TOTALS, arm_totals
from liftline.models.encoding import FeatureEncoding
from liftline.operators.experiment import filter_valid_labels
from liftline.operators.ranking import compute_order_statistics
from liftline.runtime import collect_bounded, collect_columns, materialize
from liftline.schema import require_columns

RULE_TYPE = "array<struct<feature:string,op:string,threshold:double>>"


class SegmentModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``segment``, ``rule`` and ``train_uplift`` to raw model inputs or encoded features.

    Segments are numbered from 1 in descending order of uplift. A customer with complete inputs
    matches exactly one rule; customers with missing inputs get nulls.
    """

    encoding = Param(
        Params._dummy(), "encoding", "the feature order and gender categories"
    )
    rules = Param(
        Params._dummy(), "rules", "each segment's features, operators and thresholds"
    )
    uplifts = Param(
        Params._dummy(), "uplifts", "each segment's uplift on the training rows"
    )

    def describe(self) -> list[str]:
        """Return each segment's rule as a human-readable string."""
        return [
            " and ".join(
                "{feature} {op} {threshold:.12g}".format(**cond) for cond in rule
            )
            or "all"
            for rule in self.getOrDefault(self.rules)
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoding = FeatureEncoding.from_dict(self.getOrDefault(self.encoding))
        rules = self.getOrDefault(self.rules)
        index_of = encoding.feature_names.index
        paths = [
            [
                _SplitCondition(index_of(c["feature"]), c["op"], c["threshold"])
                for c in r
            ]
            for r in rules
        ]
        encoded_df = (
            dataset if "features" in dataset.columns else encoding.transform(dataset)
        )
        return with_columns(
            with_columns(
                encoded_df, segment=f"1 + {_path_index_expr(paths, 'features')}"
            ),
            rule=f"{_array_literal(rules, RULE_TYPE)}[segment - 1]",
            train_uplift=f"{_array_literal(self.getOrDefault(self.uplifts), 'double')}[segment - 1]",
        )


class UpliftSegmenter(Estimator):
    """Fits a ``SegmentModel`` on ``features``, ``treatment_flg`` and ``target``.

    A rule has at most ``max_depth`` conditions, and each segment has at least ``min_arm_rows`` rows
    per arm. If no split satisfies this, the result is a single segment with an empty rule. Ties
    between splits are broken by lowest feature index, then lowest threshold.
    """

    def __init__(
        self,
        encoding: FeatureEncoding,
        max_depth: int = 3,
        min_arm_rows: int = 50,
        n_bins: int = 32,
    ) -> None:
        super().__init__()
        if max_depth < 1 or min_arm_rows < 1 or n_bins < 2:
            raise ValueError("a tree needs a level, a row in each arm, and two bins")
        self.encoding = encoding
        self.max_depth = max_depth
        self.min_arm_rows = min_arm_rows
        self.n_bins = n_bins

    def _fit(self, dataset: DataFrame) -> SegmentModel:
        require_columns(
            dataset, ["treatment_flg", "target", "features"], "the training rows"
        )
        train_df = filter_valid_labels(dataset).filter("features IS NOT NULL")
        thresholds = self._cuts(train_df)
        feature_names = self.encoding.feature_names
        bin_index_expr = f"size(filter({_array_literal(thresholds, 'array<double>')}[at], cut -> cut < value))"
        bins_expr = f"transform(features, (value, at) -> {bin_index_expr}) AS bins"
        leaves = self._grow(
            materialize(train_df.selectExpr("treatment_flg", "target", bins_expr))
        )
        leaves.sort(key=lambda leaf: -(leaf.uplift or 0))
        rules = [
            [
                {
                    "feature": feature_names[idx],
                    "op": op,
                    "threshold": thresholds[idx][bin_idx],
                }
                for idx, op, bin_idx in path
            ]
            for path, _ in leaves
        ]
        uplifts = [leaf.uplift for leaf in leaves]
        return SegmentModel()._set(
            encoding=self.encoding.to_dict(), rules=rules, uplifts=uplifts
        )

    def _cuts(self, df: DataFrame) -> list[list[float]]:
        """Return each feature's sorted, distinct split thresholds, all of them observed values."""
        exploded_df = df.selectExpr("posexplode(features) AS (feature, value)")
        ranks = {
            n: ceil_div(f"{n} * n_population", self.n_bins)
            for n in range(1, self.n_bins)
        }
        # Include the minimum so that a binary feature that is almost always 1 can still be split.
        quantiles_df = compute_order_statistics(
            exploded_df, "value", ["feature"], {0: "1L", **ranks}
        )
        thresholds: list[set[float]] = [set() for _ in self.encoding.feature_names]
        for row in collect_bounded(
            quantiles_df, "thresholds", len(thresholds) * self.n_bins
        ):
            thresholds[row.feature].add(row.value)
        return list(map(sorted, thresholds))

    def _grow(self, binned_df: DataFrame) -> list[_Node]:
        totals = binned_df.agg(*named_columns(**arm_totals())).first()
        leaves, frontier = [], [_Node((), np.array(totals))]
        for _ in range(self.max_depth):
            if not frontier:
                break
            splits = list(
                map(self._split, frontier, self._histograms(binned_df, frontier))
            )
            leaves += [node for node, children in zip(frontier, splits) if not children]
            frontier = [child for children in splits for child in children]
        return leaves + frontier

    def _histograms(self, binned_df: DataFrame, nodes: Sequence[_Node]) -> np.ndarray:
        """Aggregate the four ``ARM_TOTALS`` by node, feature and bin."""
        node_expr = _path_index_expr((node.path for node in nodes), "bins")
        assigned_df = with_columns(binned_df, node=node_expr).filter("node IS NOT NULL")
        exploded_df = assigned_df.selectExpr("*", "posexplode(bins) AS (feature, bin)")
        group_cols = ("node", "feature", "bin")
        shape = (len(nodes), len(self.encoding.feature_names), self.n_bins + 1)
        totals_df = exploded_df.groupBy(*group_cols).agg(*named_columns(**arm_totals()))
        totals = collect_columns(totals_df, "histogram cells", int(np.prod(shape)))
        histograms = np.zeros((*shape, len(ARM_TOTALS)))
        histograms[tuple(map(totals.get, group_cols))] = np.column_stack(
            [totals[name] for name in ARM_TOTALS]
        )
        return histograms

    def _split(self, node: _Node, histogram: np.ndarray) -> list[_Node]:
        """Return the best split's two children, or an empty list if no valid split has any gain."""
        left_totals = histogram.cumsum(axis=1)
        child_totals = np.stack([left_totals, node.totals - left_totals])
        arm_sizes = child_totals[..., :2]
        buyer_counts = child_totals[..., 2:]
        effects = -np.diff(buyer_counts / np.maximum(arm_sizes, 1))[..., 0]
        variance = (1 / np.maximum(arm_sizes, 1)).sum(axis=(0, -1))
        is_valid = arm_sizes.min(axis=(0, -1)) >= self.min_arm_rows
        gain = is_valid * (effects[0] - effects[1]).round(12) ** 2 / variance
        feature_idx, bin_idx = map(int, np.unravel_index(gain.argmax(), gain.shape))
        if not gain[feature_idx, bin_idx]:
            return []
        # The new condition is tighter than any with the same feature and operator, so replace it.
        return [
            _Node(
                (
                    *(cond for cond in node.path if cond[:2] != (feature_idx, op)),
                    _SplitCondition(feature_idx, op, bin_idx),
                ),
                totals,
            )
            for op, totals in zip(("<=", ">"), child_totals[:, feature_idx, bin_idx])
        ]


class _SplitCondition(NamedTuple):
    position: int
    op: str
    bound: float


class _Node(NamedTuple):
    path: tuple[_SplitCondition, ...]
    totals: np.ndarray

    @property
    def uplift(self) -> float | None:
        n_treated, n_control, y_treated, y_control = self.totals.tolist()
        return (
            y_treated / n_treated - y_control / n_control
            if n_treated and n_control
            else None
        )


def _path_index_expr(paths: Iterable[Sequence[_SplitCondition]], array_col: str) -> str:
    """Build SQL for the zero-based index of the path matching ``array_col``, or null if none."""
    cases = []
    for path_idx, path in enumerate(paths):
        conditions = [
            f"{array_col}[{idx}] {op} {double_literal(bound)}"
            for idx, op, bound in path
        ]
        cases.append(
            f"WHEN {' AND '.join(conditions) or f'{array_col} IS NOT NULL'} THEN {path_idx}"
        )
    return f"CASE {' '.join(cases)} END"


def _array_literal(values: Sequence, element_type: str) -> str:
    return f"from_json({text_literal(json.dumps(values))}, 'array<{element_type}>')"
