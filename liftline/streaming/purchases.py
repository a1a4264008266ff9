"""Streaming jobs that update receipts and lifetime values from incoming purchase files.

A receipt may be redelivered at any time, so deduplication uses no watermark: Spark's state store
retains every receipt, partitioned by all of its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline.operators.receipts import dedup_receipts, drop_null_client_ids
from liftline.operators.tiers import DEPLOYED_THRESHOLDS, LIFETIME_VALUE, TierThresholds
from liftline.operators.totals import build_lifetime_features
from liftline.plans import outputs
from liftline.schema import POINT_COLUMNS
from liftline.sources.tables import get_table_path
from liftline.sources.workspace import Workspace
from liftline.streaming.runner import (
    Pace,
    append_stream,
    read_file_stream,
    upsert_stream,
)

RECEIPT_SCHEMA = (
    "client_id string, transaction_id string, transaction_datetime timestamp_ntz, "
    + ", ".join(f"{name} double" for name in ("purchase_sum", *POINT_COLUMNS))
)


def stream_receipts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Deduplicate a stream of purchase lines into a table with one row per receipt."""
    workspace = Workspace.open(spark, out_dir).folder(f"{outputs.STREAMS}/receipts")
    return append_stream(
        dedup_receipts(_read_purchase_stream(spark, data_dir, pace)), workspace, pace
    )


def stream_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    thresholds: TierThresholds = DEPLOYED_THRESHOLDS,
) -> DataFrame:
    """Upsert each customer's lifetime value and tier from a stream of purchase lines."""
    workspace = Workspace.open(spark, out_dir).folder(
        f"{outputs.STREAMS}/lifetime_value"
    )
    totals_df = build_lifetime_features(
        dedup_receipts(
            drop_null_client_ids(_read_purchase_stream(spark, data_dir, pace))
        )
    )
    ltv_df = totals_df.selectExpr(
        "client_id",
        "n_transactions_full",
        f"{LIFETIME_VALUE} ltv_proxy",
        "last_purchase_dt_full",
    )
    tiered_df = ltv_df.withColumn("ltv_cluster", thresholds.classify())
    return upsert_stream(tiered_df, ["client_id"], workspace, pace)


def _read_purchase_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return read_file_stream(
        spark, get_table_path(data_dir, "purchases"), RECEIPT_SCHEMA, pace
    )
