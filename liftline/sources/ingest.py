"""Idempotent ingestion of Parquet shards into a single table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from liftline.operators.combine import union_shards
from liftline.sources import files
from liftline.sources.workspace import Workspace


class IngestedTable(NamedTuple):
    """An ingested table, and whether an existing copy was reused."""

    rows: DataFrame
    reused: bool


def ingest_if_missing(
    workspace: Workspace, table_name: str, shard_paths: Sequence[str]
) -> IngestedTable:
    """Return the stored table, ingesting it first if it is missing or incomplete.

    Shards are unioned by column name with all rows unchanged, and are not accessed if a complete
    copy exists. The workspace has the same layout as a data directory, so any job can read it.
    """
    table_path = f"{table_name}.parquet"
    if workspace.has_table(table_path):
        return IngestedTable(workspace.read_table(table_path), reused=True)
    if not shard_paths:
        raise FileNotFoundError(f"table {table_name} has no shards")
    missing_paths = [
        path for path in shard_paths if not files.exists(workspace.spark, path)
    ]
    if missing_paths:
        raise FileNotFoundError(
            f"table {table_name} has no shard at {', '.join(missing_paths)}"
        )
    combined_df = union_shards(
        workspace.spark.read.parquet(path) for path in shard_paths
    )
    return IngestedTable(workspace.write_table(table_path, combined_df), reused=False)
