"""The output folder of a job: its tables, CSV exports, metadata and reports."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from liftline.runtime import ensure_checkpoint_dir
from liftline.sources import files
from liftline.sources.reports import Section, render_report

logger = logging.getLogger(__name__)

# RFC 4180 quoting, preserving whitespace and embedded line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Workspace:
    """Named outputs under one root directory. Each write overwrites only the named output."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, out_dir: str | None = None) -> Workspace:
        """Open ``out_dir``, defaulting to a new folder under the shared checkpoint directory."""
        if out_dir is None:
            out_dir = f"{ensure_checkpoint_dir(spark)}/liftline-{uuid.uuid4().hex}"
            logger.info("writing outputs to %s", out_dir)
        return cls(spark, str(out_dir).rstrip("/"))

    def path(self, name: str) -> str:
        """Return the full path of an output, which must be strictly inside the workspace."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} does not name something inside the workspace")
        return f"{self.root}/{name}"

    def folder(self, name: str) -> Workspace:
        """Return a workspace rooted at the given subfolder."""
        return Workspace(self.spark, self.path(name))

    def exists(self) -> bool:
        """Return whether the root directory exists."""
        return files.exists(self.spark, self.root)

    def has(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return files.exists(self.spark, self.path(name))

    def has_table(self, name: str) -> bool:
        """Return whether a table was fully written, based on its ``_SUCCESS`` marker."""
        return self.has(f"{name}/_SUCCESS")

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return it read back from storage, truncating its lineage."""
        df.write.parquet(self.path(name), "overwrite", list(partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read_table(self, name: str) -> DataFrame:
        """Read a stored Parquet table."""
        return self.spark.read.parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Export ``df`` as CSV with a header. Part files sorted by name preserve the row order."""
        df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(self.path(name))

    def read_csv(self, name: str, schema: str | StructType) -> DataFrame:
        """Read a CSV export losslessly, failing on a header or value that violates the schema."""
        # Only an unquoted empty field is null. Spark's default nullValue would also match quoted "".
        null_sentinel = uuid.uuid4().hex
        reader = self.spark.read.schema(schema).options(
            **_CSV_OPTIONS,
            nullValue=null_sentinel,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
        return reader.csv(self.path(name))

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON document."""
        files.write_text(
            self.spark, self.path(name), json.dumps(content, indent=2) + "\n"
        )

    def read_json(self, name: str) -> Any:
        """Read a small JSON document."""
        return json.loads(files.read_text(self.spark, self.path(name)))

    def write_report(
        self, name: str, title: str, sections: Mapping[str, Section]
    ) -> None:
        """Write a Markdown report from a mapping of headings to section contents."""
        files.write_text(
            self.spark, self.path(name), render_report(self.spark, title, sections)
        )
        logger.info("%s: see %s", title, self.path(name))
