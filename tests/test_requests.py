"""Test request parsing, validation and scoring. All request bodies are synthetic."""

import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from liftline.operators.requests import FIELDS, validate_requests
from liftline.plans import requests
from liftline.plans.features_sql import MEMBER_INPUTS
from liftline.plans.training_sql import DESIGN_MATRIX
from liftline.schema import MODEL_INPUTS
from tests import awkward_data, by_hand
from tests.awkward_data import VALID_REQUEST
from tests.support import assert_same_rows, load_forest_nodes, query_duckdb


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def build_expected_results(data_dir):
    return {
        row["request_id"]: (row, *by_hand.parse_request(row["channel"], row["body"]))
        for row in query_duckdb(data_dir, "FROM scoring_requests")
    }


def test_request_fields_match_model_inputs():
    assert tuple(field.name for field in FIELDS) == MODEL_INPUTS


def test_parsing_casts_fields_and_applies_defaults(spark, data_dir):
    expected = build_expected_results(data_dir)
    parsed = requests.request_defaults(spark, data_dir).collect()
    assert len(parsed) == len(expected)
    for row in parsed:
        raw, fields, _ = expected[row.request_id]
        assert row.readable == (fields is not None), raw
        assert dict(zip(MODEL_INPUTS, row[2:])) == (
            fields or dict.fromkeys(MODEL_INPUTS)
        ), raw


def test_validation_lists_all_failures_and_partitions_by_status(spark, data_dir, out):
    expected = build_expected_results(data_dir)
    results = requests.validate_requests(spark, data_dir, out.root).collect()
    assert len(results) == len(expected)
    for row in results:
        raw, _, failures = expected[row.request_id]
        assert row.bad_fields == [field for field, _ in failures], raw
        assert row.is_valid == (not failures) == (row.error is None)
        if failures:
            assert [
                message.split(": ")[0] for message in row.error.split("; ")
            ] == row.bad_fields
    for status, is_valid in (("valid", True), ("rejected", False)):
        stored = (
            out.read_table(f"tables/requests/status={status}")
            .select("request_id")
            .collect()
        )
        assert {row[0] for row in stored} == {
            row[0] for row in results if row[1] == is_valid
        }


def test_failures_are_counted_by_reason(spark, data_dir):
    cases = build_expected_results(data_dir).values()
    channel_counts = Counter(raw["channel"] for raw, _, _ in cases)
    failure_counts = Counter(
        (raw["channel"], *failure) for raw, _, failures in cases for failure in failures
    )
    expected = [
        (*key, n, 100 * n / channel_counts[key[0]]) for key, n in failure_counts.items()
    ]
    assert_same_rows(requests.request_error_counts(spark, data_dir).collect(), expected)


def test_error_message_lists_each_invalid_field_and_rule(spark):
    body = json.dumps({**VALID_REQUEST, "age": 13, "gender": "X", "tenure_days": None})
    raw_df = spark.createDataFrame([("api", body)], "channel string, body string")
    assert validate_requests(raw_df).first().error == (
        "age: must be from 14 to 120; gender: must be one of F, M, U; tenure_days: is required"
    )


def test_rejects_bodies_exceeding_json_parser_limits(spark):
    def make_json_fields(excess):
        return [
            f'"{"n" * (50_000 + excess)}": 1',
            f'"digits": [{"9" * (1_000 + excess)}]',
            f'"deep": {"[" * (998 + excess)}{"]" * (998 + excess)}',
        ]

    body_prefix = json.dumps(VALID_REQUEST)[:-1]
    rows = [
        ("api", f"{body_prefix}, {extra_field}}}")
        for extra_field in make_json_fields(0) + make_json_fields(1)
    ]
    validated_df = validate_requests(
        spark.createDataFrame(rows, "channel string, body string")
    )
    assert [row.bad_fields for row in validated_df.collect()] == [[]] * 3 + [
        ["body"]
    ] * 3


def test_input_drift_matches_reference_psi(spark, data_dir):
    baseline_sql = (
        f"FROM ({MEMBER_INPUTS}) SEMI JOIN ({DESIGN_MATRIX}) USING (client_id)"
    )
    baseline = query_duckdb(data_dir, baseline_sql)
    requests_by_day = defaultdict(list)
    for raw, fields, failures in build_expected_results(data_dir).values():
        if not failures:
            requests_by_day[raw["received_at"].date()].append(fields)
    expected = []
    for field in MODEL_INPUTS:
        baseline_counts = by_hand.count_by_bin(baseline, baseline, field)
        for day, daily_requests in requests_by_day.items():
            request_counts = by_hand.count_by_bin(daily_requests, baseline, field)
            p, q = (
                np.maximum(np.divide(counts, sum(counts)), 1e-4)
                for counts in (baseline_counts, request_counts)
            )
            expected.append(
                (
                    day,
                    field,
                    baseline_counts,
                    request_counts,
                    float((q - p) @ np.log(q / p)),
                )
            )
    assert_same_rows(requests.request_input_drift(spark, data_dir).collect(), expected)


def test_input_drift_is_empty_for_empty_baseline(spark, tmp_path):
    input_dir = awkward_data.write_data_dir(
        tmp_path, {**awkward_data.generate_tables(), "uplift_train": []}
    )
    assert requests.request_input_drift(spark, input_dir).collect() == []


def test_responses_match_brute_force(spark, awkward_dir):
    forests = load_forest_nodes(awkward_dir)
    expected = build_expected_results(awkward_dir)
    responses = requests.score_requests(spark, awkward_dir).collect()
    assert len(responses) == len(expected)
    for row in responses:
        _, fields, failures = expected[row.request_id]
        if failures:
            assert not row.is_valid and row.error and set(row[3:]) == {None}
            continue
        features = by_hand.encode(fields)
        p_treatment, p_control = (
            by_hand.predict_probability(trees, features) for trees in forests.values()
        )
        decision = "Include" if p_treatment > p_control else "Exclude"
        reasons = by_hand.get_top_reasons(forests, features)
        scores = (p_treatment - p_control, p_treatment, p_control)
        assert_same_rows(
            [row[1:]], [(True, None, *scores, decision, 3146.66, "Low", reasons)]
        )


def test_retries_get_identical_responses(spark, large_dir):
    responses = {
        row[0]: row[1:] for row in requests.score_requests(spark, large_dir).collect()
    }
    retries = query_duckdb(
        large_dir,
        "SELECT list(request_id) AS ids FROM scoring_requests"
        " GROUP BY channel, body HAVING count(*) > 1",
    )
    assert retries
    for retry in retries:
        assert all(
            responses[request_id] == responses[retry["ids"][0]]
            for request_id in retry["ids"]
        )


def test_empty_input_returns_no_rows(spark, empty_dir):
    jobs = (
        requests.score_requests,
        requests.validate_requests,
        requests.request_error_counts,
    )
    assert [job(spark, empty_dir).collect() for job in jobs] == [[], [], []]
