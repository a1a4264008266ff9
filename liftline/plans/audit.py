"""Data quality audit jobs. Bad data and unreadable tables are reported; Spark errors propagate."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from liftline.operators import coverage, profiling, receipts
from liftline.operators.combine import union_shards
from liftline.operators.requests import check_input_ranges
from liftline.plans import inputs, outputs
from liftline.runtime import collect_bounded, create_local_df, map_parallel
from liftline.sources.reports import render_table
from liftline.sources.tables import RAW_TABLES, read_table, read_tables
from liftline.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Purchases and both cohorts should reference members, and the two cohorts should be disjoint.
KEY_PAIRS = (
    ("loyalty_members", "purchases"),
    ("loyalty_members", "uplift_train"),
    ("loyalty_members", "uplift_test"),
    ("uplift_train", "uplift_test"),
)
KEYED_TABLES = ("loyalty_members", "purchases", "uplift_train", "uplift_test")

# This table intentionally does not exist; it verifies that the audit detects missing tables.
CANARY_TABLE = "absent_table"

_PROFILE_SCHEMA = (
    "table_name string, column_name string, n_rows long, n_cols int, dtype string,"
    " null_pct double, n_unique long"
)

# Spark error conditions for missing files, corrupt files and unsupported schemas.
_LOAD_ERROR_PATTERN = re.compile(
    r"\[(PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|FAILED_READ_FILE|PARQUET_TYPE_\w+)[.\]].*"
)

Finding = TypeVar("Finding")


class _TableAudit(NamedTuple):
    table: DataFrame
    profile: list[tuple]
    text: str


def table_audit(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (*RAW_TABLES, CANARY_TABLE),
) -> DataFrame:
    """Report each raw table's row and column counts, or its load error."""
    shapes, errors = _run_table_checks(
        spark, data_dir, tables, lambda df: (df.count(), len(df.columns))
    )
    return create_local_df(
        spark,
        [(t, t in shapes, *shapes.get(t, (None, None)), errors.get(t)) for t in tables],
        "table_name string, loaded boolean, n_rows long, n_cols int, error string",
    )


def raw_data_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile every raw column and write a report with previews, value counts and key overlap."""
    audits, errors = _run_table_checks(spark, data_dir, RAW_TABLES, _audit_table)
    sections = {
        name: (
            audits[name].text
            if name in audits
            else f"Could not be loaded: {errors[name]}"
        )
        for name in RAW_TABLES
    }
    keyed_dfs = {name: audits[name].table for name in KEYED_TABLES if name in audits}
    pairs = [
        (left, right)
        for left, right in KEY_PAIRS
        if left in keyed_dfs and right in keyed_dfs
    ]
    if pairs:
        sections["Shared customer ids"] = profiling.compute_key_overlap(
            keyed_dfs, pairs
        )
    Workspace.open(spark, out_dir).write_report(
        outputs.AUDIT_REPORT, "Raw data audit", sections
    )
    profile_rows = [
        (name, *row) for name, audit in audits.items() for row in audit.profile
    ]
    return create_local_df(spark, profile_rows, _PROFILE_SCHEMA)


def table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each raw table, sorted by all columns, as numbered JSON."""

    def build_json_preview(table: DataFrame) -> DataFrame:
        explode_expr = (
            "posexplode(sort_array(collect_list(struct(*)))) AS (position, row)"
        )
        preview_df = profiling.preview_table(table, table.columns).selectExpr(
            explode_expr
        )
        json_expr = "to_json(row, map('ignoreNullFields', 'false')) AS row_json"
        return preview_df.selectExpr("position + 1 AS row_number", json_expr)

    return _profile_raw_tables(spark, data_dir, build_json_preview)


def low_cardinality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for every raw column with at most ten distinct values."""
    return _profile_raw_tables(spark, data_dir, profiling.low_cardinality_counts)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and approximate distinct counts per raw column, in one scan per table."""
    return _profile_raw_tables(spark, data_dir, profiling.approx_column_profile)


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer IDs shared between members, purchases and the two cohorts."""
    tables = dict(zip(KEYED_TABLES, read_tables(spark, data_dir, *KEYED_TABLES)))
    return profiling.compute_key_overlap(tables, KEY_PAIRS)


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer ID overlap from sketches, as a quick check before the exact count."""
    tables = dict(zip(KEYED_TABLES, read_tables(spark, data_dir, *KEYED_TABLES)))
    return profiling.estimate_key_overlap(tables, KEY_PAIRS)


def purchase_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the purchase date range, the leakage cutoff, and whether receipt IDs are unique."""
    return receipts.summarize_purchase_window(inputs.load_receipts(spark, data_dir))


def receipt_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List receipt IDs whose line items have conflicting customer, time, total or points values."""
    return receipts.find_receipt_conflicts(inputs.load_receipts(spark, data_dir))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members with no purchases up to the cutoff, and members with no purchases at all."""
    members, purchases = read_tables(spark, data_dir, "loyalty_members", "purchases")
    return coverage.compute_history_coverage(
        members, purchases, receipts.compute_leakage_cutoff(purchases)
    )


def cohort_match_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each cohort who would have missing features."""
    members = read_table(spark, data_dir, "loyalty_members")
    return coverage.check_cohort_membership(
        inputs.load_cohorts(spark, data_dir), members
    )


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per cohort, purchases excluded by the cutoff and later card events that leak."""
    members, purchases = read_tables(spark, data_dir, "loyalty_members", "purchases")
    cutoff = receipts.compute_leakage_cutoff(purchases)
    return coverage.audit_leakage(
        inputs.load_cohorts(spark, data_dir), members, purchases, cutoff
    )


def model_input_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members whose model inputs would fail scoring request validation."""
    return check_input_ranges(inputs.member_inputs(spark, data_dir))


def _profile_raw_tables(
    spark: SparkSession, data_dir: str, profile: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def profile_table(name: str) -> DataFrame:
        return profile(read_table(spark, data_dir, name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )

    return union_shards(map_parallel(spark, profile_table, RAW_TABLES))


def _run_table_checks(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    check: Callable[[DataFrame], Finding],
) -> tuple[dict[str, Finding], dict[str, str]]:
    """Check each table independently and return findings and load errors, keyed by table name."""

    def try_check(name: str) -> tuple[Finding | None, str | None]:
        try:
            return check(read_table(spark, data_dir, name)), None
        except (PySparkException, Py4JJavaError) as error:
            error_match = _LOAD_ERROR_PATTERN.search(str(error))
            if error_match is None:
                raise
            logger.warning("table %s could not be loaded: %s", name, error_match[0])
            return None, error_match[0]

    results = dict(zip(names, map_parallel(spark, try_check, names)))
    findings = {
        name: finding for name, (finding, error) in results.items() if error is None
    }
    return findings, {
        name: error for name, (_, error) in results.items() if error is not None
    }


def _audit_table(table: DataFrame) -> _TableAudit:
    profile = collect_bounded(profiling.profile_columns(table), "columns")
    flag_cols = [
        row.column_name for row in profile if row.n_unique <= profiling.LOW_CARDINALITY
    ]
    counts = collect_bounded(
        profiling.count_column_values(table, flag_cols), "flag values"
    )
    preview_rows = collect_bounded(profiling.preview_table(table), "preview rows")
    header = ("column_name", "dtype", "null_pct", "n_unique")
    parts = [
        f"{profile[0].n_rows:,} rows and {len(profile)} columns.",
        render_table(header, [[row[name] for name in header] for row in profile]),
        "### Preview",
        render_table(table.columns, preview_rows),
        "### Values of flag-like columns",
        render_table(
            ("column_name", "value", "n"), sorted(counts, key=lambda c: (c[0], -c.n))
        ),
    ]
    return _TableAudit(table, profile, "\n\n".join(parts))
