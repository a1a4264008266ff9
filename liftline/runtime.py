"""Spark execution utilities: checkpointing, bounded collects and parallel actions.

Every multi-row collect in the library goes through this module, which enforces a row limit.
Broadcast hints are only applied to DataFrames that have passed such a check.
"""

from __future__ import annotations

import re
import tempfile
import threading
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maximum row count for a summary to be collected or broadcast.
MAX_SUMMARY_ROWS = 100_000
MAX_PARALLEL_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

_checkpoint_lock = threading.Lock()


class CollectLimit(NamedTuple):
    """A row limit for collects, which the Spark config key ``setting`` can override."""

    setting: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the limit configured for this session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Limit on the number of groups collected, such as strata, models or columns.
MAX_GROUPS = CollectLimit("spark.liftline.maxGroups", 100_000)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    The directory comes from ``spark.checkpoint.dir`` and must be accessible to all executors.
    If no directory is configured, local mode uses a temporary one and other modes raise an error.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder shared by the cluster"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="liftline-")
        if not current_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def collect_bounded(
    df: DataFrame, description: str, max_rows: int | CollectLimit = MAX_GROUPS
) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``max_rows`` rows.

    ``description`` identifies the rows in the error message.
    """
    return _fetch_bounded(
        df, lambda limited_df: limited_df.collect(), description, max_rows
    )


def collect_columns(
    df: DataFrame, description: str, max_rows: int | CollectLimit
) -> dict[str, np.ndarray]:
    """Like ``collect_bounded``, but collect via Arrow and return one NumPy array per column."""
    arrow_table = _fetch_bounded(
        df, lambda limited_df: limited_df.toArrow(), description, max_rows
    )
    return {name: arrow_table[name].to_numpy() for name in arrow_table.column_names}


def _fetch_bounded(
    df: DataFrame,
    fetch: Callable[[DataFrame], Result],
    description: str,
    max_rows: int | CollectLimit,
) -> Result:
    error_hint = ""
    if isinstance(max_rows, CollectLimit):
        error_hint = f"; raise {max_rows.setting} to allow more"
        max_rows = max_rows.value(df.sparkSession)
    rows = fetch(df.limit(max_rows + 1))
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows:,} {description}{error_hint}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of known size from tuples, without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


class MaterializedSummary(NamedTuple):
    """A materialized DataFrame that is expected to be small, and its row count."""

    rows: DataFrame
    n_rows: int

    @classmethod
    def compute(cls, df: DataFrame) -> MaterializedSummary:
        """Collect ``df`` if it has at most ``MAX_SUMMARY_ROWS`` rows; otherwise checkpoint it."""
        arrow_table = df.limit(MAX_SUMMARY_ROWS + 1).toArrow()
        if arrow_table.num_rows <= MAX_SUMMARY_ROWS:
            return cls(
                df.sparkSession.createDataFrame(arrow_table, df.schema),
                arrow_table.num_rows,
            )
        checkpointed_df = materialize(df)
        return cls(checkpointed_df, checkpointed_df.count())

    def for_join(self, condition: str = "true") -> DataFrame:
        """Return the rows matching ``condition``, with a broadcast hint if the summary is small."""
        filtered_df = self.rows.where(condition)
        return (
            broadcast(filtered_df) if self.n_rows <= MAX_SUMMARY_ROWS else filtered_df
        )


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a summary for use in a join, with a broadcast hint if it is small."""
    return MaterializedSummary.compute(df).for_join()


def has_enough_partitions(rows: DataFrame) -> bool:
    """Return whether a scanned or materialized DataFrame has at least one partition per core."""
    return (
        rows.rdd.getNumPartitions() >= rows.sparkSession.sparkContext.defaultParallelism
    )


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core if there are fewer, before expensive per-row work."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if has_enough_partitions(rows) else rows.repartition(n_cores)


def map_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_PARALLEL_ACTIONS,
) -> list[Result]:
    """Run one Spark action per item in a thread pool, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions in parallel and return their results in order."""
    return map_parallel(spark, lambda action: action(), actions)
