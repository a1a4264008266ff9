"""An append-only log of distinct rows, used to deduplicate new data against earlier batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from liftline.functions.times import timestamp_literal
from liftline.operators.combine import find_new_rows
from liftline.runtime import MAX_SUMMARY_ROWS, create_local_df, materialize
from liftline.sources import files
from liftline.sources.versioned import find_compaction_start
from liftline.sources.workspace import Workspace

# Compaction keeps a log at or below this many batches, regardless of the number of appends.
MAX_BATCHES = 8

_NULL_DATE_PARTITION = "undated"
_DAY_PARTITION_PREFIX = "day="


@dataclass(frozen=True)
class BatchLog:
    """A log made up of the listed ``batches`` in a folder. The caller commits the batch list.

    With a ``time`` column, batches are partitioned by day, and only the relevant partitions are
    listed and read. Batches are immutable, so earlier snapshots of the log stay readable.
    """

    folder: Workspace
    schema: StructType
    batches: Sequence[str] = ()
    time: str | None = None

    def extended(self, df: DataFrame) -> BatchLog:
        """Return a new log with the unseen rows appended as a batch. ``df`` must be distinct."""
        existing_log = self._with_room()
        if existing_log.batches:
            df = materialize(df)
            df = find_new_rows(df, existing_log._on_days_of(df))
        return replace(self, batches=[*existing_log.batches, self._write(df)])

    def newest(self) -> DataFrame:
        """Read the latest batch."""
        return self._read(self.batches[-1:])

    def between(self, after: datetime | None, until: datetime | None) -> DataFrame:
        """Read the rows in the time range ``(after, until]``, or no rows if a bound is None."""
        if after is None or until is None:
            return self._read([])
        pruned_df = self._on_days(
            lambda day: str(after.date()) <= day <= str(until.date())
        )
        start = timestamp_literal(after)
        end = timestamp_literal(until)
        return pruned_df.filter(f"{self.time} > {start} AND {self.time} <= {end}")

    def superseded(self) -> list[str]:
        """List the paths of unreferenced batches, left by compaction or by interrupted jobs."""
        names = files.list_names(self.folder.spark, self.folder.root)
        return [self.folder.path(name) for name in names if name not in self.batches]

    def _with_room(self) -> BatchLog:
        """Return an equivalent log, compacting the latest batches if it is at ``MAX_BATCHES``."""
        if len(self.batches) < MAX_BATCHES:
            return self
        start = find_compaction_start(self.folder, self.batches)
        compacted_batch = self._write(self._read(self.batches[start:]))
        return replace(self, batches=[*self.batches[:start], compacted_batch])

    def _write(self, rows: DataFrame) -> str:
        batch = f"batch={uuid.uuid4().hex}"
        if self.time:
            partitioned_df = rows.withColumn(
                "day", _day_partition_expr(self.time)
            ).hint("rebalance", "day")
            partitioned_df.write.partitionBy("day").parquet(self.folder.path(batch))
        else:
            rows.write.parquet(self.folder.path(batch))
        return batch

    def _on_days_of(self, df: DataFrame) -> DataFrame:
        if self.time:
            day_rows = (
                df.select(_day_partition_expr(self.time))
                .distinct()
                .take(MAX_SUMMARY_ROWS + 1)
            )
            if len(day_rows) <= MAX_SUMMARY_ROWS:
                days = {day for (day,) in day_rows}
                return self._on_days(lambda day: day in days)
        return self._read(self.batches)

    def _on_days(self, day_filter: Callable[[str], bool]) -> DataFrame:
        partitions = [
            f"{batch}/{name}"
            for batch in self.batches
            for name in files.list_names(self.folder.spark, self.folder.path(batch))
            if name.startswith(_DAY_PARTITION_PREFIX)
            and day_filter(name.removeprefix(_DAY_PARTITION_PREFIX))
        ]
        return self._read(partitions)

    def _read(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return create_local_df(self.folder.spark, [], self.schema)
        reader = self.folder.spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(self.folder.path, names))


def _day_partition_expr(timestamp_col: str) -> Column:
    return expr(f"coalesce(string(date({timestamp_col})), '{_NULL_DATE_PARTITION}')")
