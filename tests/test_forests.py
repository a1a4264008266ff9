"""Test forest scoring and Shapley values against brute force over all feature coalitions."""

import random
from collections import defaultdict
from itertools import product
from statistics import fmean

import numpy as np
import pytest

from liftline import runtime
from liftline.models import tree_math
from liftline.models.bundle import Bundle, save_bundle
from liftline.models.encoding import FeatureEncoding
from liftline.models.forests import ForestPair
from liftline.operators.tiers import TierThresholds
from liftline.plans import explanations, outputs, scoring
from liftline.plans.features_sql import MEMBER_INPUTS
from liftline.plans.scoring_sql import CONTACT_LIST
from liftline.schema import NUMERIC_INPUTS
from liftline.sources.tables import read_table
from tests import by_hand
from tests.awkward_data import generate_tree
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    load_forest_nodes,
    settings,
    query_duckdb,
)


def nodes_to_tree(nodes):
    node_rows = [
        (
            by_hand.FEATURES.index(node.get("feature", "age")),
            node.get("threshold", 0.0),
            node.get("left_child", index),
            node.get("right_child", index),
            node["cover"],
            node["p_buy"],
        )
        for index, node in enumerate(nodes)
    ]
    return tree_math.Tree(*map(np.array, zip(*node_rows)))


def encode_scorable_customers(data_dir, cohort_table):
    rows = query_duckdb(
        data_dir, f"FROM ({MEMBER_INPUTS}) SEMI JOIN {cohort_table} USING (client_id)"
    )
    return {
        row["client_id"]: by_hand.encode(row) for row in rows if by_hand.encode(row)
    }


def test_single_split_assigns_all_attribution_to_split_feature():
    nodes = [
        dict(
            feature="age",
            threshold=30.0,
            left_child=1,
            right_child=2,
            cover=100.0,
            p_buy=0.3,
        ),
        dict(cover=75.0, p_buy=0.2),
        dict(cover=25.0, p_buy=0.6),
    ]
    trees = [nodes_to_tree(nodes)]
    columns = np.array([[30.0, 30.5], [0.0, 0.0]])
    assert tree_math.base_value(trees) == pytest.approx(0.3)
    assert tree_math.predict_mean_leaf_value(trees, columns).tolist() == [0.2, 0.6]
    values = tree_math.compute_shapley_values(
        tree_math.build_leaf_boxes(trees), columns
    )
    assert values == pytest.approx(np.array([[-0.1, 0.3], [0.0, 0.0]]))


@pytest.mark.parametrize("depth", [0, 1, 3, 6, 10])
def test_shapley_values_match_brute_force_on_random_trees(depth):
    rng = random.Random(depth)
    forest = [generate_tree(rng, depth, by_hand.FEATURES[:10]) for _ in range(3)]
    trees = [nodes_to_tree(nodes) for nodes in forest]
    columns = np.random.default_rng(depth).choice(
        [0.0, 0.5, 1.0, 30.0, 400.0], (21, 1500)
    )
    boxes = tree_math.build_leaf_boxes(trees)
    values = tree_math.compute_shapley_values(boxes, columns)
    scores = tree_math.predict_mean_leaf_value(trees, columns)
    assert values.sum(axis=0) + tree_math.base_value(trees) == pytest.approx(
        scores, abs=1e-12
    )
    for row in range(3):
        customer = dict(zip(by_hand.FEATURES, columns[:, row].tolist()))
        expected = list(by_hand.shapley(forest, customer).values())
        assert values[:, row] == pytest.approx(expected, abs=1e-12)
        assert scores[row] == pytest.approx(
            by_hand.predict_probability(forest, customer)
        )
    for n_rows in (0, 1, 7, 100):
        batch_values = tree_math.compute_shapley_values(
            boxes, columns[:, :n_rows].copy()
        )
        assert np.array_equal(batch_values, values[:, :n_rows])


def test_grouping_adjacent_leaves_reduces_lookups_and_preserves_values(monkeypatch):
    trees = [nodes_to_tree(generate_tree(random.Random(seed), 8)) for seed in range(10)]
    columns = np.random.default_rng(0).choice([0.0, 0.5, 1.0, 30.0, 400.0], (21, 600))
    grouped_boxes = tree_math.build_leaf_boxes(trees)
    monkeypatch.setattr(tree_math, "_MAX_CELLS", 1)
    per_leaf_boxes = tree_math.build_leaf_boxes(trees)
    assert 3 * len(grouped_boxes) < len(per_leaf_boxes)
    expected = tree_math.compute_shapley_values(per_leaf_boxes, columns)
    assert tree_math.compute_shapley_values(grouped_boxes, columns) == pytest.approx(
        expected, abs=1e-14
    )


def test_concatenating_arrow_batches_preserves_explanations(spark, monkeypatch):
    trees = [nodes_to_tree(generate_tree(random.Random(seed), 5)) for seed in range(4)]
    pair = ForestPair({"treatment": trees[:2], "control": trees[2:]}, FeatureEncoding())
    features_expr = "IF(id % 4 = 0, NULL, array_repeat(double(id), 21)) AS features"
    df = spark.range(0, 50, 1, 1).selectExpr("id", features_expr)
    single_batch_rows = pair.explain_encoded(df).collect()
    monkeypatch.setattr("liftline.models.forests._EXPLAINED_VALUES", 7 * 21)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert pair.explain_encoded(df).collect() == single_batch_rows


def test_attributions_match_reference(spark, awkward_dir):
    forests = load_forest_nodes(awkward_dir)
    expected = []
    for client_id, customer in encode_scorable_customers(
        awkward_dir, "uplift_test"
    ).items():
        treated, control = (
            by_hand.shapley(trees, customer) for trees in forests.values()
        )
        expected += [
            (
                client_id,
                name,
                value,
                treated[name],
                control[name],
                treated[name] - control[name],
            )
            for name, value in customer.items()
        ]
    assert expected
    assert_same_rows(
        explanations.arm_attributions(spark, awkward_dir).collect(), expected
    )


def test_deployed_forest_attributions_sum_to_uplift_minus_base_value(spark, sample_dir):
    sums = (
        explanations.arm_attributions(spark, sample_dir)
        .groupBy("client_id")
        .sum("shap_uplift")
    )
    treated_base, control_base = (
        fmean(by_hand.expected_tree_value(nodes, {}, set()) for nodes in trees)
        for trees in load_forest_nodes(sample_dir).values()
    )
    scores = query_duckdb(
        sample_dir, f"FROM ({CONTACT_LIST}) WHERE uplift_score IS NOT NULL"
    )
    expected = [
        (row["client_id"], row["uplift_score"] - treated_base + control_base)
        for row in scores
    ]
    assert_same_rows(sums.collect(), expected)


def test_top_reasons_match_reference(spark, awkward_dir):
    forests = load_forest_nodes(awkward_dir)
    expected = []
    for client_id, customer in encode_scorable_customers(
        awkward_dir, "uplift_test"
    ).items():
        reasons = by_hand.get_top_reasons(forests, customer)
        expected += [
            (client_id, rank, *reason, 50 * abs(reason[1] / reasons[0][1]))
            for rank, reason in enumerate(reasons, start=1)
        ]
    assert_same_rows(explanations.top_reasons(spark, awkward_dir).collect(), expected)


def test_identical_forests_give_zero_uplift_and_reasons_in_feature_order(spark):
    trees = [nodes_to_tree(generate_tree(random.Random(1), 4))]
    pair = ForestPair({"treatment": trees, "control": trees}, FeatureEncoding())
    customer = {**dict.fromkeys(pair.encoding.numeric_inputs, 1.0), "gender": "X"}
    row = pair.give_reasons(spark.createDataFrame([customer])).first()
    assert row.uplift_score == 0
    assert row.top_features == [
        (name, 0.0, "decreases uplift") for name in by_hand.FEATURES[:5]
    ]


def test_audience_and_top_reasons_by_tier_match_reference(spark, awkward_dir):
    forests = load_forest_nodes(awkward_dir)
    customers = encode_scorable_customers(awkward_dir, "uplift_test")
    expected_audience = []
    groups = defaultdict(list)
    tier_sizes = defaultdict(int)
    for row in query_duckdb(
        awkward_dir, f"FROM ({CONTACT_LIST}) WHERE uplift_score IS NOT NULL"
    ):
        reasons = by_hand.get_top_reasons(forests, customers[row["client_id"]])
        if row["score_rank"] <= len(customers) // 5:
            columns = (
                "client_id",
                "score_rank",
                "uplift_score",
                "recommendation",
                "ltv_cluster",
            )
            expected_audience.append((*(row[name] for name in columns), reasons))
        if row["recommendation"] == "Include":
            feature, contribution, direction = reasons[0]
            groups[row["ltv_cluster"], feature, direction].append(contribution)
            tier_sizes[row["ltv_cluster"]] += 1
    expected_reasons = [
        (*k, len(v), 100 * len(v) / tier_sizes[k[0]], fmean(v))
        for k, v in groups.items()
    ]
    assert expected_audience and expected_reasons
    audience_df = explanations.explained_campaign_audience(spark, awkward_dir)
    assert_same_rows(audience_df.collect(), expected_audience)
    assert_same_rows(
        explanations.leading_reasons_by_tier(spark, awkward_dir).collect(),
        expected_reasons,
    )


def test_global_importance_and_csv_export_match_reference(spark, awkward_dir, out):
    forests = load_forest_nodes(awkward_dir)
    customers = encode_scorable_customers(awkward_dir, "holdout_scores").values()
    treated, control = (
        np.array(
            [list(by_hand.shapley(trees, customer).values()) for customer in customers]
        )
        for trees in forests.values()
    )
    means = np.abs([treated, control, treated - control]).mean(axis=1).T.tolist()
    ranking = sorted(zip(by_hand.FEATURES, means), key=lambda entry: -entry[1][2])
    expected = [
        (name, len(customers), *m, rank) for rank, (name, m) in enumerate(ranking, 1)
    ]
    importance_df = explanations.global_importance(spark, awkward_dir, out.root)
    assert_same_rows(importance_df.collect(), expected)
    exported = read_csv_rows(out.path(outputs.IMPORTANCE_CSV))
    assert [row["feature"] for row in exported] == [name for name, _ in ranking]
    sampled_df = explanations.sampled_importance(spark, awkward_dir)
    assert_same_rows(sampled_df.collect(), [row[:-1] for row in expected])


def test_sampled_importance_approximates_exact_importance(spark, large_dir):
    exact = {
        row.feature: row
        for row in explanations.global_importance(spark, large_dir).collect()
    }
    sampled = explanations.sampled_importance(spark, large_dir).collect()
    assert len(sampled) == 21
    for row in sampled:
        assert row.n_sampled == 5000 < exact[row.feature].n_customers
        assert row[2:] == pytest.approx(exact[row.feature][2:5], rel=0.2)


@pytest.mark.parametrize(
    "job",
    [
        explanations.top_reasons,
        explanations.global_importance,
        explanations.sampled_importance,
        explanations.explained_campaign_audience,
        explanations.uplift_response_curves,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_contact_list_is_exported_in_rank_order_with_report(spark, large_dir, out):
    contacts = scoring.contact_list(spark, large_dir, out.root)
    exported = read_csv_rows(out.path(outputs.CONTACT_CSV))
    assert [int(row["score_rank"]) for row in exported] == list(
        range(1, contacts.count() + 1)
    )
    scores = [float(row["uplift_score"]) for row in exported if row["uplift_score"]]
    with open(out.path(outputs.CONTACT_REPORT), encoding="utf-8") as file:
        report = file.read()
    assert (
        " | ".join(f"{q:.12g}" for q in np.quantile(scores, [0, 0.25, 0.5, 0.75, 1]))
        in report
    )
    assert f"| Include | {sum(score > 0 for score in scores)} |" in report
    assert [row["client_id"] in report for row in exported[:11]] == [True] * 10 + [
        False
    ]


def test_export_preserves_rank_order_with_broadcast_disabled(
    spark, small_dir, out, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_SUMMARY_ROWS", 0)
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        n_rows = scoring.contact_list(spark, small_dir, out.root).count()
    exported = read_csv_rows(out.path(outputs.CONTACT_CSV))
    assert [int(row["score_rank"]) for row in exported] == list(range(1, n_rows + 1))


def test_response_curves_match_brute_force_rescoring(spark, awkward_dir):
    cohort_sql = f"FROM ({MEMBER_INPUTS}) SEMI JOIN uplift_test USING (client_id)"
    cohort = query_duckdb(awkward_dir, cohort_sql)
    customers = list(filter(None, map(by_hand.encode, cohort)))
    forests = load_forest_nodes(awkward_dir)
    expected = []
    for name, decile in product(NUMERIC_INPUTS, range(11)):
        value = sorted(c[name] for c in customers)[
            max(-(-len(customers) * decile // 10), 1) - 1
        ]
        treated, control = (
            np.array(
                [
                    by_hand.predict_probability(trees, {**c, name: value})
                    for c in customers
                ]
            )
            for trees in forests.values()
        )
        means = map(fmean, (treated, control, treated - control))
        expected.append(
            (name, decile, value, len(customers), *means, int(sum(treated > control)))
        )
    assert_same_rows(
        explanations.uplift_response_curves(spark, awkward_dir).collect(), expected
    )


def test_bundle_round_trip_preserves_scores_and_thresholds(spark, awkward_dir, out):
    thresholds = TierThresholds(
        1.0, 2.0, 3.0, ("bronze", "silver", "gold", "it's platinum")
    )
    save_bundle(
        out,
        read_table(spark, awkward_dir, "forest_trees"),
        FeatureEncoding(),
        thresholds,
    )
    assert Bundle.load(out).thresholds == thresholds
    reloaded = scoring.contact_list(spark, awkward_dir, bundle_dir=out.root)
    assert set(reloaded.collect()) == set(
        scoring.contact_list(spark, awkward_dir).collect()
    )


def test_incomplete_bundle_error_lists_all_missing_artifacts(spark, awkward_dir, out):
    trees = read_table(spark, awkward_dir, "forest_trees").filter("arm = 'treatment'")
    out.write_table("forest_trees", trees, partition_by=["arm"])
    with pytest.raises(
        FileNotFoundError, match=": control forest, feature order, tier thresholds"
    ):
        Bundle.load(out)


def test_rejects_invalid_forests(spark, awkward_dir):
    trees = read_table(spark, awkward_dir, "forest_trees")
    with pytest.raises(ValueError, match="treatment forest, control forest"):
        ForestPair.from_table(trees.limit(0), FeatureEncoding())
    with pytest.raises(ValueError, match="not in the feature order"):
        ForestPair.from_table(trees, FeatureEncoding(gender_categories=()))
    with settings(spark, {"spark.liftline.maxForestNodes": "10"}):
        with pytest.raises(
            ValueError, match="at most 10 forest nodes; raise spark.liftline.maxF"
        ):
            ForestPair.from_table(trees, FeatureEncoding())
