"""Test distributed ranks and quantiles against a local sort."""

import math
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from liftline import runtime
from liftline.operators import ranking
from liftline.operators.ranking import (
    make_quantile_segments,
    exact_quantile_expr,
    rank_by_value,
    with_rank,
)
from tests.support import settings

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame skewed by group and value, and expected rows with rank and group size."""
    rng = random.Random(3)
    groups = ["hot"] * 6 + ["cold", "", None]
    values = [0.0] * 5 + [-0.0, -2.5, 1e-300, -1e308, math.inf, None]
    rows = [
        (
            rng.choice(groups),
            rng.choice([rng.choice(values), rng.gauss(0, 0.1)]),
            f"c{i}",
        )
        for i in range(3000)
    ]
    expected = set()
    sorted_rows = sorted(rows, key=lambda row: (repr(row[0]), row[1] is None, row[1:]))
    for _, group_rows in groupby(sorted_rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        expected |= {
            (*row, rank, len(group_rows))
            for rank, row in enumerate(group_rows, start=1)
        }
    return (
        runtime.create_local_df(
            spark, rows, "kind string, value double, client_id string"
        ),
        expected,
    )


@pytest.fixture(params=["small", "large buckets", "many groups"])
def limits(spark, request, monkeypatch):
    """Lower the size limits so that small inputs exercise the large-data code paths."""
    if request.param == "large buckets":
        monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 3)
    if request.param == "many groups":
        monkeypatch.setattr(runtime, "MAX_SUMMARY_ROWS", 2)
    with settings(spark, NO_COALESCING):
        yield


def test_with_rank_and_rank_by_value_match_local_sort(skewed, limits):
    df, expected = skewed
    order_by = [asc_nulls_last("value"), "client_id"]
    assert set(with_rank(df, order_by, ["kind"]).collect()) == expected
    assert set(rank_by_value(df, "value", ["kind"]).collect()) == expected


def test_segments_are_exact_when_ranks_are_approximate(skewed, limits):
    df, expected = skewed
    actual = rank_by_value(
        df, "value", ["kind"], lambda rank: f"{rank} DIV 70"
    ).collect()
    assert len(actual) == len(expected) and set(actual) != expected
    assert {(row[2], row[3] // 70) for row in actual} == {
        (r[2], r[3] // 70) for r in expected
    }


def test_large_group_of_ties_does_not_skew_partitions(spark):
    n_rows = 2 * ranking.MAX_WINDOW_ROWS
    df = spark.range(n_rows).selectExpr(
        "'only' AS kind", "1D AS value", "id AS client_id"
    )
    with settings(spark, NO_COALESCING):
        ranked_df = rank_by_value(df, "value", ["kind"])
        partition_sizes = ranked_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < n_rows / 4
    assert ranked_df.filter("rank != client_id + 1").isEmpty()


@pytest.mark.parametrize("n", [1, 2, 6, 1001])
def test_quantiles_use_linear_interpolation(spark, n):
    values = np.random.default_rng(n).uniform(100, 110, n).round(2).tolist()
    probabilities = [0.0, 0.25, 0.5, 0.75, 0.975, 1.0]
    df = runtime.create_local_df(spark, enumerate(values), "client_id int, x double")
    ranked_df = rank_by_value(df, "x", segments=make_quantile_segments(probabilities))
    actual = ranked_df.selectExpr(
        *(exact_quantile_expr("x", "rank - 1", p) for p in probabilities)
    ).first()
    assert list(actual) == pytest.approx(np.quantile(values, probabilities), rel=1e-12)


@pytest.mark.parametrize("limits", ["small", "many groups"], indirect=True)
def test_order_statistics_match_local_sort(skewed, limits):
    df, _ = skewed
    df = df.union(df.selectExpr("'close'", "1 + value * 1e-9", "client_id"))
    rank_exprs = {k: f"1 + (n_population - 1) * {k} DIV 20" for k in range(21)}
    actual = ranking.compute_order_statistics(
        df, "value", ["kind"], rank_exprs
    ).collect()
    non_null_rows = df.filter("value IS NOT NULL").collect()
    assert len(actual) == 5 * 21
    for row in actual:
        group_values = sorted(
            value for kind, value, _ in non_null_rows if kind == row.kind
        )
        assert (row.value, row.n_population) == (
            group_values[(len(group_values) - 1) * row.point // 20],
            len(group_values),
        )
