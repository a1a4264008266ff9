"""File stream sources and table sinks, checkpointed for exactly-once results across restarts."""

from __future__ import annotations

import re
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from liftline.runtime import create_local_df
from liftline.sources import files
from liftline.sources.versioned import VersionedTable
from liftline.sources.workspace import Workspace

# Late data must not be dropped, so state never expires and has to be kept on disk in RocksDB.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a file stream.

    By default the query processes all available files and stops, and can be resumed later. If
    ``every`` is set to an interval such as "1 minute", it keeps polling for new files.
    """

    files_per_batch: int = 10_000
    every: str | None = None


def read_file_stream(
    spark: SparkSession, path: str, schema: str, trigger_config: Pace
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream with an explicit schema."""
    if files.is_file(spark, path):
        # The file source accepts only directories and globs, so convert the file name to a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    # By default, Spark skips files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def append_stream(
    stream_df: DataFrame, workspace: Workspace, trigger_config: Pace
) -> DataFrame:
    """Append each streamed row exactly once to the table in ``workspace``, and return the table."""
    path = workspace.path("table")
    _run(
        stream_df.writeStream.format("parquet").option("path", path),
        workspace,
        trigger_config,
    )
    return workspace.spark.read.schema(stream_df.schema).parquet(path)


def upsert_stream(
    totals_df: DataFrame,
    key_cols: list[str],
    workspace: Workspace,
    trigger_config: Pace,
) -> DataFrame:
    """Upsert each micro-batch's updated totals into the table in ``workspace``, and return it.

    The rows are running totals rather than increments, so replaying a micro-batch is idempotent.
    """
    table = VersionedTable(workspace.folder("table"), key_cols)
    writer = totals_df.writeStream.outputMode("update")
    _run(
        writer.foreachBatch(lambda batch_df, _batch_id: table.upsert(batch_df)),
        workspace,
        trigger_config,
    )
    return (
        table.read()
        if table.exists()
        else create_local_df(workspace.spark, [], totals_df.schema)
    )


def _run(writer: DataStreamWriter, workspace: Workspace, trigger_config: Pace) -> None:
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", workspace.path("checkpoint")).trigger(
        **trigger
    )
    conf = workspace.spark.conf
    # A query copies the session config on start, so set defaults temporarily. User settings win.
    with _start_lock:
        defaults = {
            name: v
            for name, v in _STATE_STORE_SETTINGS.items()
            if conf.get(name, None) is None
        }
        for name, value in defaults.items():
            conf.set(name, value)
        try:
            query = writer.start()
        finally:
            for name in defaults:
                conf.unset(name)
    try:
        query.awaitTermination()
    finally:
        query.stop()
