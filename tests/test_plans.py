"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import timedelta

import pytest

from liftline.functions.expressions import with_columns
from liftline.operators.features import customer_features
from liftline.operators.receipts import dedup_receipts
from liftline.operators.requests import validate_requests
from liftline.operators.totals import products_bought
from liftline.plans import (
    audit,
    evaluation,
    experiment,
    explanations,
    features,
    inputs,
    requests,
    scoring,
    targeting,
)
from liftline.sources.ledger import BatchLog
from liftline.sources.tables import read_table, read_tables
from tests.awkward_data import CUTOFF
from tests.support import settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_features_shuffle_only_pre_aggregated_purchases(spark, awkward_dir, plan_of):
    source_dfs = read_tables(
        spark, awkward_dir, "loyalty_members", "purchases", "products"
    )
    plan = plan_of(customer_features(*source_dfs, CUTOFF))
    exchange_children = re.findall(r"Exchange hashpartitioning.*\n\W*(\w+)", plan)
    assert exchange_children.count("HashAggregate") == 4 and len(exchange_children) <= 5
    assert "LessThanOrEqual(transaction_datetime" in plan
    assert not re.search("store_id|loaded_at|net_weight|Python|Window|NestedLoop", plan)


@pytest.mark.parametrize("reduce_lines", [dedup_receipts, products_bought])
def test_hot_client_id_does_not_skew_partitions(spark, large_dir, reduce_lines):
    skewed_client_id = "IF(pmod(xxhash64(transaction_id), 3) = 0, 'house', client_id)"
    lines_df = with_columns(
        read_table(spark, large_dir, "purchases"), client_id=skewed_client_id
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_ids_df = reduce_lines(lines_df).selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes = [
            size for _, size in partition_ids_df.groupBy("task").count().collect()
        ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.1 * min(
        partition_sizes
    )


def test_products_join_respects_broadcast_threshold(spark, awkward_dir, plan_of):
    assert "BroadcastHashJoin" in plan_of(features.product_mix(spark, awkward_dir))
    with settings(spark, NO_BROADCAST):
        assert "Broadcast" not in plan_of(features.product_mix(spark, awkward_dir))


@pytest.mark.parametrize(
    "job",
    [
        requests.score_requests,
        explanations.top_reasons,
        explanations.arm_attributions,
        scoring.recommended_tier_mix,
        scoring.score_members_from_bundle,
    ],
)
def test_forest_udf_is_evaluated_once_per_row(spark, awkward_dir, plan_of, job):
    plan = plan_of(job(spark, awkward_dir))
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


def test_validity_filter_does_not_repeat_json_parsing(spark, awkward_dir, plan_of):
    validated_df = validate_requests(read_table(spark, awkward_dir, "scoring_requests"))
    plan = plan_of(validated_df.filter("is_valid AND age > 30"))
    assert plan.count("from_json(ArrayType") == plan.count("from_json(StructField") == 1
    assert not re.search("Exchange|Python", plan)


@pytest.mark.parametrize(
    "job", [experiment.stratified_split, experiment.random_selections]
)
def test_sampled_rows_are_not_shuffled(spark, awkward_dir, plan_of, job):
    assert not re.search(
        "Exchange (hash|range|Single)", plan_of(job(spark, awkward_dir))
    )


def test_top_customers_applies_limit_before_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(targeting.top_customers(spark, awkward_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_key_overlap_uses_single_shuffle(spark, awkward_dir, plan_of):
    assert plan_of(audit.key_overlap(spark, awkward_dir)).count("Exchange hash") == 1


def test_cohort_semi_join_is_pushed_below_shuffles(
    spark, awkward_dir, plan_of, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(inputs, "materialize", lambda df: captured_dfs.append(df) or df)
    explanations.sampled_importance(spark, awkward_dir)
    with settings(spark, NO_BROADCAST):
        (plan,) = (plan_of(df.select("*")) for df in captured_dfs)
    for key_pattern in (r"client_id#\d+, product_id", ".*transaction_id"):
        subplan = re.split(rf"Exchange hashpartitioning\({key_pattern}", plan)[1]
        assert re.search("BroadcastHashJoin.*LeftSemi", subplan.split("FileScan")[0])


def test_auc_prunes_client_id_and_scans_once(spark, awkward_dir, plan_of):
    plan = plan_of(evaluation.arm_auc(spark, awkward_dir))
    assert "client_id" not in plan and plan.count("FileScan") == 1


def test_previews_push_down_filter_to_every_scan(spark, awkward_dir, plan_of):
    plan = plan_of(audit.table_previews(spark, awkward_dir))
    assert (
        len(re.findall(r"PushedFilters: \[(Or\()?IsNull", plan))
        == plan.count("FileScan")
        == 5
    )


def test_batch_log_prunes_partitions_outside_date_range(spark, awkward_dir, out):
    receipts_df = dedup_receipts(read_table(spark, awkward_dir, "purchases"))
    batch_log = BatchLog(out, receipts_df.schema, time="transaction_datetime").extended(
        receipts_df
    )
    in_range_df = batch_log.between(CUTOFF - timedelta(days=2), CUTOFF)
    all_files = batch_log.newest().inputFiles()
    expected_files = [
        path for path in all_files if re.search("/day=2024-03-(08|09|10)/", path)
    ]
    assert 0 < len(expected_files) < len(all_files) and sorted(
        in_range_df.inputFiles()
    ) == sorted(expected_files)
