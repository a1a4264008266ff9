"""A keyed Parquet table that can be updated safely while it is being read.

Parquet files are immutable, and overwriting a table that is also the job's input loses data if the
job fails. Each change is therefore written to a new folder and committed by a small version file
that references it. A failed job leaves the previous version intact. Assumes a single writer.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from liftline.functions.expressions import with_columns, over, quoted
from liftline.operators.combine import join_null_safe, bloom_semi_join, union_shards
from liftline.sources import files
from liftline.sources.workspace import Workspace

_DATA_DIR = "data"
_VERSIONS_DIR = "versions"

# Maximum number of data folders (layers) per version. An upsert beyond it compacts the newest ones.
MAX_LAYERS = 8
# A layer is due for compaction once all later layers together reach this fraction of its size.
COMPACTION_RATIO = 0.5


@dataclass(frozen=True)
class VersionLog:
    """A commit log of atomic, write-once JSON entries, numbered consecutively from 1."""

    folder: Workspace

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, if any, using binary search to avoid listing a long log."""
        low, high = 0, 1
        while self.folder.has(self._name(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self.folder.has(self._name(mid)):
                low = mid
            else:
                high = mid
        return self.folder.read_json(self._name(low)) if low else None

    def append(self, latest: dict[str, Any] | None, **content: Any) -> None:
        """Commit the entry after ``latest``, failing if a concurrent job has already done so."""
        version = latest["number"] + 1 if latest else 1
        text = json.dumps({"number": version, **content})
        files.publish_text(
            self.folder.spark, self.folder.path(self._name(version)), text
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"{_VERSIONS_DIR}/{version:012d}.json"


def publish_release(
    workspace: Workspace, save_fn: Callable[[Workspace], None]
) -> Workspace:
    """Replace a model atomically: save it to a new subfolder, then commit with a single rename.

    Earlier releases are kept because a job may still be loading one. Returns the new subfolder.
    """
    log = VersionLog(workspace)
    release = f"release-{uuid.uuid4().hex}"
    latest = log.latest()
    save_fn(workspace.folder(release))
    log.append(latest, release=release)
    return workspace.folder(release)


def get_latest_release(workspace: Workspace) -> Workspace:
    """Return the latest published release, or the workspace itself if there is none."""
    latest = VersionLog(workspace).latest()
    return workspace.folder(latest["release"]) if latest else workspace


def find_compaction_start(workspace: Workspace, layers: Sequence[str]) -> int:
    """Return the index of the oldest of 2+ layers due for compaction, else the second to last."""
    sizes = [files.size(workspace.spark, workspace.path(name)) for name in layers]
    candidates = (
        i
        for i, size in enumerate(sizes)
        if sum(sizes[i + 1 :]) >= COMPACTION_RATIO * size
    )
    return min([*candidates, len(layers) - 2])


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table stored in ``folder``, with ``key`` as its primary key."""

    folder: Workspace
    key: Sequence[str]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._latest() is not None

    def notes(self) -> dict[str, Any]:
        """Return the latest version's commit metadata, or an empty dict for a new table."""
        latest = self._latest()
        return latest["notes"] if latest else {}

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the latest version. If ``keys`` is given, filter to those keys before shuffling."""
        latest = self._latest()
        if latest is None:
            raise FileNotFoundError(f"there is no table in {self.folder.root}")
        layer_dfs = self._open(latest["layers"], StructType.fromJson(latest["schema"]))
        if keys is None:
            return self._overlay(*layer_dfs)
        keys = keys.select(*self.key)
        prefiltered_df = self._overlay(
            *(bloom_semi_join(layer_df, keys) for layer_df in layer_dfs)
        )
        return join_null_safe(prefiltered_df, keys, self.key, "semi")

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(self._latest(), [self.stage("rows", rows)], rows.schema, notes)

    def upsert(self, rows: DataFrame, **notes: Any) -> None:
        """Replace rows with matching keys and insert the rest. Cost scales with ``rows``.

        Existing columns are kept and new ones are added. Columns missing from a row read as null.
        """
        latest = self._latest()
        schema = _merge_schema(
            StructType.fromJson(latest["schema"]) if latest else rows.schema, rows
        )
        layers = [*(latest["layers"] if latest else []), self.stage("rows", rows)]
        if len(layers) > MAX_LAYERS:
            start = find_compaction_start(self.folder, layers)
            compacted_df = self._overlay(*self._open(layers[start:], schema))
            layers[start:] = [self.stage("rows", compacted_df)]
        self._commit(latest, layers, schema, notes)

    def stage(self, prefix: str, rows: DataFrame) -> str:
        """Write rows to a new subfolder and return its name, for use in the commit metadata."""
        name = f"{_DATA_DIR}/{prefix}-{uuid.uuid4().hex}"
        rows.write.parquet(self.folder.path(name))
        return name

    def read_staged(self, names: Sequence[str]) -> DataFrame:
        """Read subfolders written by ``stage``."""
        return self.folder.spark.read.parquet(*map(self.folder.path, names))

    def superseded(self) -> list[str]:
        """List folders unreferenced by the latest version. Delete them only while no job runs."""
        latest_json = json.dumps(self._latest())
        names = files.list_names(self.folder.spark, self.folder.path(_DATA_DIR))
        return [
            self.folder.path(f"{_DATA_DIR}/{name}")
            for name in names
            if name not in latest_json
        ]

    def _open(self, layers: Sequence[str], schema: StructType) -> list[DataFrame]:
        reader = self.folder.spark.read.schema(schema)
        return [reader.parquet(self.folder.path(name)) for name in layers]

    def _overlay(self, base_df: DataFrame, *delta_dfs: DataFrame) -> DataFrame:
        """Return the latest row per key, deduplicating deltas first so the base is joined once."""
        if not delta_dfs:
            return base_df
        union_df = union_shards(
            with_columns(df, _age=f"{-i}") for i, df in enumerate(delta_dfs)
        )
        ranked_df = with_columns(
            union_df, _age=f"rank() {over(list(map(quoted, self.key)), '_age')}"
        )
        latest_df = (
            ranked_df.filter("_age = 1").drop("_age")
            if len(delta_dfs) > 1
            else delta_dfs[0]
        )
        return join_null_safe(
            base_df, union_df.select(*self.key), self.key, "anti"
        ).unionByName(latest_df)

    def _latest(self) -> dict[str, Any] | None:
        return VersionLog(self.folder).latest()

    def _commit(
        self,
        latest: dict | None,
        layers: list[str],
        schema: StructType,
        notes: dict[str, Any],
    ) -> None:
        log = VersionLog(self.folder)
        log.append(latest, layers=layers, schema=schema.jsonValue(), notes=notes)


def _merge_schema(stored_schema: StructType, rows: DataFrame) -> StructType:
    """Append the new columns of ``rows`` to the stored schema, rejecting any type change."""
    stored_types = {
        field.name: field.dataType.simpleString() for field in stored_schema
    }
    mismatched_cols = [
        name for name, dtype in rows.dtypes if stored_types.get(name, dtype) != dtype
    ]
    if mismatched_cols:
        raise ValueError(
            f"an upsert cannot change the type of: {', '.join(mismatched_cols)}"
        )
    return StructType(
        [
            *stored_schema,
            *(field for field in rows.schema if field.name not in stored_types),
        ]
    )
