"""Tests for the helpers that decide whether to broadcast a DataFrame."""

import pytest

from liftline.llm import frames
from tests.llm.corpus import get_executed_plan
from tests.support import settings


@pytest.mark.parametrize(("n_entries", "is_broadcast"), [(1, True), (1_000, False)])
def test_skips_broadcast_for_few_but_large_rows(
    spark, monkeypatch, n_entries, is_broadcast
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    arrays_df = spark.range(3).selectExpr("id", f"sequence(1, {n_entries}) AS entries")
    materialized_df = frames.materialize_for_join(arrays_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            "Broadcast" in get_executed_plan(spark.range(9).join(materialized_df, "id"))
        ) == is_broadcast
