"""Streaming jobs that score and monitor incoming request files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline.functions.expressions import with_columns, named_columns
from liftline.functions.times import truncate_to_hour
from liftline.functions.uplift import IS_RECOMMENDED
from liftline.models.forests import ForestPair
from liftline.operators.requests import validate_requests
from liftline.plans import inputs, outputs
from liftline.runtime import has_enough_partitions
from liftline.sources.tables import get_table_path
from liftline.sources.workspace import Workspace
from liftline.streaming.runner import (
    Pace,
    append_stream,
    read_file_stream,
    upsert_stream,
)

REQUEST_SCHEMA = (
    "request_id long, received_at timestamp_ntz, channel string, body string"
)


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    bundle_dir: str | None = None,
) -> DataFrame:
    """Validate, score and explain incoming requests, appending each response exactly once."""
    bundle = inputs.load_deployed_bundle(spark, data_dir, bundle_dir)
    workspace = Workspace.open(spark, out_dir).folder(f"{outputs.STREAMS}/answers")
    return append_stream(
        bundle.answer_requests(_read_request_stream(spark, data_dir, pace)),
        workspace,
        pace,
    )


def stream_request_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    bundle_dir: str | None = None,
) -> DataFrame:
    """Maintain an hourly table of traffic, rejections, recommendations and uplift per channel."""
    forests = inputs.load_deployed_bundle(spark, data_dir, bundle_dir).forests
    workspace = Workspace.open(spark, out_dir).folder(
        f"{outputs.STREAMS}/request_monitor"
    )
    traffic_df = aggregate_hourly_traffic(
        _read_request_stream(spark, data_dir, pace), forests
    )
    return upsert_stream(traffic_df, ["hour_start", "channel"], workspace, pace)


def aggregate_hourly_traffic(requests_df: DataFrame, forests: ForestPair) -> DataFrame:
    """Score batch or streaming raw requests and aggregate them by hour received and channel."""
    scored_df = forests.score(validate_requests(requests_df), only="is_valid")
    grouped = with_columns(
        scored_df, hour_start=truncate_to_hour("received_at")
    ).groupBy("hour_start", "channel")
    return grouped.agg(
        *named_columns(
            n_requests="count(*)",
            n_rejected="count_if(NOT is_valid)",
            n_included=f"count_if({IS_RECOMMENDED})",
            mean_uplift="avg(uplift_score)",
        )
    )


def _read_request_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    """Read the request stream, repartitioning unless its files provide enough parallelism."""
    path = get_table_path(data_dir, "scoring_requests")
    stream_df = read_file_stream(spark, path, REQUEST_SCHEMA, pace)
    static_df = spark.read.schema(REQUEST_SCHEMA).parquet(path)
    return (
        stream_df
        if has_enough_partitions(static_df)
        else stream_df.repartition("request_id")
    )
