"""Tests for uplift segments using a synthetic effect, brute-force search and validation data."""

import random
from collections import defaultdict
from pathlib import Path
from statistics import fmean, pstdev

import pytest

from liftline.models.encoding import FeatureEncoding
from liftline.models.segments import UpliftSegmenter
from liftline.plans import inputs, outputs, segments, training
from liftline.runtime import create_local_df

DESIGN_SCHEMA = "treatment_flg int, target int, features array<double>"
ENCODING = FeatureEncoding((), ("noise", "visits", "age"))


def generate_segmented_rows(n_rows):
    """Yield rows with uplift only where age > 5: positive if visits > 2, otherwise negative."""
    rng = random.Random(0)
    for i in range(n_rows):
        features = [float(rng.randrange(10)) for _ in range(3)]
        effect = (0.5 if features[1] > 2 else -0.4) * (features[2] > 5)
        yield i % 2, int(rng.random() < 0.45 + i % 2 * effect), features


def uplift(rows):
    targets_by_arm = [[row[1] for row in rows if row[0] == flag] for flag in (1, 0)]
    return (
        fmean(targets_by_arm[0]) - fmean(targets_by_arm[1])
        if all(targets_by_arm)
        else None
    )


def matches_rule(rule, features):
    return all(
        (features[name] <= threshold) == (op == "<=") for name, op, threshold in rule
    )


def test_recovers_synthetic_effect_regardless_of_partitioning(spark):
    design_df = create_local_df(spark, generate_segmented_rows(6_000), DESIGN_SCHEMA)
    model, refitted = (
        UpliftSegmenter(ENCODING, 2).fit(df)
        for df in (design_df, design_df.repartition(3))
    )
    best, *_, worst = (set(rule.split(" and ")) for rule in model.describe())
    assert (best, worst) == ({"age > 5", "visits > 2"}, {"age > 5", "visits <= 2"})
    assert refitted.describe() == model.describe()


def test_selects_best_split_that_meets_min_arm_size(spark):
    rows = list(generate_segmented_rows(500))

    def score_split(split):
        children = [
            [r for r in rows if (r[2][split[0]] <= split[1]) == is_left]
            for is_left in (1, 0)
        ]
        arm_sizes = [
            sum(row[0] == flag for row in child)
            for child in children
            for flag in (0, 1)
        ]
        if min(arm_sizes) < 90:
            return 0
        return (uplift(children[0]) - uplift(children[1])) ** 2 / sum(
            1 / size for size in arm_sizes
        )

    feature_idx, threshold = max(
        ((i, value) for i in range(3) for value in range(10)), key=score_split
    )
    model = UpliftSegmenter(ENCODING, 1, 90).fit(
        create_local_df(spark, rows, DESIGN_SCHEMA)
    )
    feature_name = ENCODING.feature_names[feature_idx]
    assert set(model.describe()) == {
        f"{feature_name} <= {threshold}",
        f"{feature_name} > {threshold}",
    }


def test_single_arm_yields_one_segment_with_null_uplift(spark):
    treated_df = create_local_df(
        spark, generate_segmented_rows(400), DESIGN_SCHEMA
    ).filter("treatment_flg = 1")
    segmented_df = UpliftSegmenter(ENCODING).fit(treated_df).transform(treated_df)
    assert [row[3:] for row in segmented_df.collect()] == [(1, [], None)] * 200


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_segment_rules_sizes_and_uplifts_match_assigned_rows(
    spark, request, out, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = segments.uplift_segments(spark, data_dir, out.root).collect()
    design_df, encoding = training.load_split(out)
    feature_names = encoding.feature_names
    features = {
        row.client_id: dict(zip(feature_names, row.features))
        for row in design_df.collect()
    }
    assert sorted(row.client_id for row in rows) == sorted(features)
    summaries = {row.segment: row[-3:] for row in rows}
    outcomes = defaultdict(list)
    for row in rows:
        matched_ids = [
            n
            for n, (rule, *_) in summaries.items()
            if matches_rule(rule, features[row.client_id])
        ]
        assert matched_ids == [row.segment] and len(row.rule) <= 3
        outcomes[row.segment, row.split].append((row.treatment_flg, row.target))
    for segment_id, (rule, *uplifts) in summaries.items():
        train, validation = (
            outcomes[segment_id, "train"],
            outcomes[segment_id, "validation"],
        )
        assert uplifts == pytest.approx([uplift(train), uplift(validation)])
        assert (
            not rule
            or min(sum(row[0] == flag for row in train) for flag in (0, 1)) >= 50
        )
    train_uplifts = [summaries[i + 1][1] for i in range(len(summaries))]
    assert len(summaries) <= 8 and train_uplifts == sorted(train_uplifts, reverse=True)

    saved_model = segments.load_segment_model(out)
    member_rows = saved_model.transform(inputs.member_inputs(spark, data_dir)).collect()
    assert all((row.segment is None) == (row.features is None) for row in member_rows)
    assert {(r.client_id, r.segment) for r in rows} <= {
        (r.client_id, r.segment) for r in member_rows
    }
    if folder == "large_dir":
        report = Path(out.path(outputs.SEGMENT_REPORT)).read_text(encoding="utf-8")
        assert all(rule in report for rule in saved_model.describe())
        mean_uplift = fmean(row.train_uplift for row in rows)
        pooled_outcomes = defaultdict(list)
        for segment_id, (_, train_uplift, _) in summaries.items():
            pooled_outcomes[train_uplift > mean_uplift] += outcomes[
                segment_id, "validation"
            ]
        assert pstdev(row.train_uplift for row in rows) > 0.14
        assert uplift(pooled_outcomes[True]) >= uplift(pooled_outcomes[False]) + 0.05
