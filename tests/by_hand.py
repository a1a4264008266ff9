"""Simple, unoptimised reference implementations used to verify the library's complex computations."""

import json
import math
import re
from decimal import Decimal
from functools import cache
from itertools import combinations
from urllib.parse import parse_qsl

import numpy as np

from liftline.schema import GENDERS, MODEL_INPUTS, NUMERIC_INPUTS, POINT_FEATURES

FEATURES = [*NUMERIC_INPUTS, *(f"gender_{gender}" for gender in GENDERS)]

_SHARE_FIELDS = ("share_alcohol_lines", "share_own_trademark_lines")
_FLAG_FIELDS = ("has_redeemed", "is_new_customer")
_COUNT_FIELDS = (
    "age",
    "n_transactions_pre",
    "n_product_lines",
    "n_distinct_products",
    "tenure_days",
)
_INTEGER_BITS = {**dict.fromkeys(_COUNT_FIELDS, 63), **dict.fromkeys(_FLAG_FIELDS, 31)}
_VALID_RANGES = {
    "age": (14, 120),
    **dict.fromkeys(_SHARE_FIELDS + _FLAG_FIELDS, (0, 1)),
    **dict.fromkeys(POINT_FEATURES, (-math.inf, math.inf)),
}


def gain(outcomes):
    """Return the incremental conversions for (flag, target) pairs, or None without control rows."""
    treated = [target for flag, target in outcomes if flag == 1]
    control = [target for flag, target in outcomes if flag == 0]
    return (
        sum(treated) - sum(control) * len(treated) / len(control) if control else None
    )


def compute_qini(outcomes, n_bins=20):
    """Compute the Qini coefficient of ranked (flag, target) pairs."""
    n = len(outcomes)
    cutoffs = [k for k in range(1, n + 1) if k == n or k % max(n // n_bins, 1) == 0]
    gains = {k: gain(outcomes[:k]) or 0 for k in cutoffs}
    excess_gain = {k: gains[k] - k / n * gains[n] for k in cutoffs}
    return sum(
        (b - a) / n * (excess_gain[a] + excess_gain[b]) / 2
        for a, b in zip(cutoffs, cutoffs[1:])
    )


def rank_outcomes(rows):
    """Return the (flag, target) pairs of scored rows, sorted by descending uplift."""
    ranked = sorted(
        rows, key=lambda row: (row["p_control"] - row["p_treatment"], row["client_id"])
    )
    return [(row["treatment_flg"], row["target"]) for row in ranked]


def auc(rows, treatment_flag):
    """Compute one arm's ROC AUC as the fraction of correctly ranked positive/negative pairs."""
    score_col = "p_treatment" if treatment_flag else "p_control"
    positives, negatives = (
        [
            row[score_col]
            for row in rows
            if (row["treatment_flg"], row["target"]) == (treatment_flag, target)
        ]
        for target in (1, 0)
    )
    concordant = sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
    return (
        concordant / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


def logistic_objective(x, y, weights):
    """Compute the summed log loss plus an L2 penalty that excludes the intercept, ``weights[0]``."""
    margins = x @ weights
    return (np.logaddexp(0, margins) - y * margins).sum() + weights[1:] @ weights[
        1:
    ] / 2


def fit_logistic_weights(x, y):
    """Fit the weights that minimise ``logistic_objective`` using damped Newton steps."""
    weights = np.zeros(x.shape[1])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(200):
        probs = np.exp(-np.logaddexp(0, -x @ weights))
        hessian = (x.T * (probs * (1 - probs))) @ x + penalty
        weights -= np.linalg.solve(hessian, x.T @ (probs - y) + penalty @ weights) / 2
    return weights


def encode(inputs):
    """Encode a customer's inputs as 21 named features, or None if a numeric input is missing."""
    numeric = {name: inputs[name] for name in NUMERIC_INPUTS}
    one_hot = {f"gender_{gender}": inputs["gender"] == gender for gender in GENDERS}
    return (
        None
        if None in numeric.values()
        else {k: float(v) for k, v in (numeric | one_hot).items()}
    )


def expected_tree_value(nodes, customer, coalition, node_index=0):
    """Return a tree's expected leaf value, conditioned only on the features in ``coalition``."""
    node = nodes[node_index]
    if node.get("feature") is None:
        return node["p_buy"]
    children = node["left_child"], node["right_child"]
    if node["feature"] in coalition:
        goes_right = customer[node["feature"]] > node["threshold"]
        return expected_tree_value(nodes, customer, coalition, children[goes_right])
    total = sum(
        expected_tree_value(nodes, customer, coalition, child) * nodes[child]["cover"]
        for child in children
    )
    return total / node["cover"]


def predict_probability(forest, customer):
    """Return a customer's leaf value averaged over all trees in the forest."""
    return sum(
        expected_tree_value(nodes, customer, set(customer)) for nodes in forest
    ) / len(forest)


def shapley(forest, customer):
    """Compute each feature's exact Shapley value by enumerating all coalitions for every tree."""
    values = dict.fromkeys(customer, 0.0)
    for nodes in forest:
        split_features = {node.get("feature") for node in nodes} - {None}
        value_fn = cache(
            lambda coalition, nodes=nodes: expected_tree_value(
                nodes, customer, coalition
            )
        )
        for feature in split_features:
            for size in range(len(split_features)):
                weight = 1 / (
                    len(split_features)
                    * math.comb(len(split_features) - 1, size)
                    * len(forest)
                )
                for subset in map(
                    frozenset, combinations(split_features - {feature}, size)
                ):
                    values[feature] += weight * (
                        value_fn(subset | {feature}) - value_fn(subset)
                    )
    return values


def get_top_reasons(forests, customer):
    """Return the top five (feature, contribution, direction) tuples by absolute contribution."""
    treatment, control = (
        shapley(forests[arm], customer) for arm in ("treatment", "control")
    )
    uplift = {feature: treatment[feature] - control[feature] for feature in FEATURES}
    top_features = sorted(FEATURES, key=lambda feature: -abs(uplift[feature]))[:5]
    directions = {True: "increases uplift", False: "decreases uplift"}
    return [
        (feature, uplift[feature], directions[uplift[feature] > 0])
        for feature in top_features
    ]


def count_by_bin(rows, baseline, field):
    """Count rows per gender or, for a numeric field, per decile bin of the baseline."""
    values = [row[field] for row in rows]
    if field == "gender":
        gender_counts = [values.count(gender) for gender in GENDERS]
        return [*gender_counts, len(values) - sum(gender_counts)]
    sorted_baseline = sorted(row[field] for row in baseline)
    edges = [
        sorted_baseline[-(-len(sorted_baseline) * k // 10) - 1] for k in range(1, 10)
    ]
    diffs = np.subtract.outer(np.array(values, float), np.array(edges, float))
    bins = (diffs > 1e-6).sum(axis=1) + (abs(diffs) <= 1e-6).sum(axis=1) // 2
    return np.bincount(bins, minlength=10).tolist()


def parse_request(channel, body):
    """Return a request's typed fields (None if unparseable) and its (field, reason) errors."""
    payload = _parse_body(channel, body)
    if payload is None:
        return None, [("body", "unreadable")]
    optional = {
        *POINT_FEATURES,
        *_SHARE_FIELDS,
        *(_FLAG_FIELDS if channel == "form" else _FLAG_FIELDS[1:]),
    }
    fields, errors = {}, []
    for name in MODEL_INPUTS:
        is_missing = payload.get(name) is None
        value = (
            (0 if name in optional else None)
            if is_missing
            else _cast_field(name, payload[name])
        )
        low, high = _VALID_RANGES.get(name, (0, math.inf))
        if value is None:
            errors.append((name, "missing" if is_missing else "type"))
        elif name != "gender" and not low <= value <= high:
            errors.append((name, "range"))
        fields[name] = value
    return fields, errors


def _parse_body(channel, body):
    if body is None:
        return None
    if channel == "form":
        has_pairs = all("=" in part for part in body.split("&") if part)
        if not has_pairs or re.search("%(?![0-9a-fA-F]{2})", body):
            return None
        return {
            name: text or None for name, text in parse_qsl(body, keep_blank_values=True)
        }
    try:
        payload = json.loads(body, parse_float=Decimal, parse_constant=int)
    except ValueError:
        return None
    return payload if isinstance(payload, dict) else None


def _cast_field(name, value):
    if name == "gender":
        return value if value in GENDERS else None
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    if isinstance(value, str) and not re.fullmatch(decimal_pattern, value):
        return None
    if isinstance(value, (list, dict)) or math.isinf(number := Decimal(value)):
        return None
    if name not in _INTEGER_BITS:
        return float(number)
    is_valid_int = (
        number == number.to_integral_value()
        and -(2 ** _INTEGER_BITS[name]) <= number < 2 ** _INTEGER_BITS[name]
    )
    return int(number) if is_valid_int else None
