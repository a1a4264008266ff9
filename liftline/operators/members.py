"""Parse loyalty card dates and join member attributes to the campaign cohorts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from liftline.functions.expressions import with_columns
from liftline.functions.times import parse_timestamp
from liftline.operators.combine import union_shards
from liftline.schema import require_columns

# Maps each card date column to the column that flags its parse failures.
CARD_DATES = {
    "first_issue_date": "issue_unreadable",
    "first_redeem_date": "redeem_unreadable",
}


def parse_card_dates(members: DataFrame, strict: bool = False) -> DataFrame:
    """Parse both card dates as timestamps. Unparseable strings become null and are flagged.

    With ``strict``, unparseable strings instead raise a ``ValueError`` that names the column.
    Columns that already have a date or timestamp type are cast without parsing.
    """
    require_columns(members, CARD_DATES, "loyalty_members")
    dtypes = dict(members.dtypes)
    column_exprs = {}
    for date_col, flag_col in CARD_DATES.items():
        is_string = dtypes[date_col] == "string"
        column_exprs[date_col] = (
            parse_timestamp(date_col)
            if is_string
            else f"CAST({date_col} AS TIMESTAMP_NTZ)"
        )
        column_exprs[flag_col] = (
            f"{date_col} IS NOT NULL AND {column_exprs[date_col]} IS NULL"
        )
    parsed = with_columns(members, **column_exprs)
    if strict:
        error_counts = parsed.selectExpr(
            *(f"count_if({flag})" for flag in CARD_DATES.values())
        ).first()
        errors = [
            f"{n} in {date_col}" for date_col, n in zip(CARD_DATES, error_counts) if n
        ]
        if errors:
            raise ValueError(f"unreadable dates: {', '.join(errors)}")
    return parsed


def union_cohorts(cohorts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the cohorts, adding a leading ``cohort`` column with each cohort's name."""
    return union_shards(
        df.select(lit(name).alias("cohort"), "*") for name, df in cohorts.items()
    )


def join_members(cohort: DataFrame, members: DataFrame) -> DataFrame:
    """Left join member columns onto a cohort. Unmatched ids are kept, with nulls."""
    require_columns(cohort, ["client_id"], "the cohort")
    return cohort.join(members, "client_id", "left")
