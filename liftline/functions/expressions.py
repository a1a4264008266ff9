"""Helpers for writing wide projections and aggregations as named SQL expressions.

A SQL string reaches the JVM in one Py4J call, whereas the same expression tree built from
``Column`` objects takes several calls per node.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name for use in an expression."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Build a SQL string literal, escaping special characters."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return f"array({', '.join(map(text_literal, values))})"


def string_at(values: Iterable[str], index: str) -> str:
    """Return the string at a zero-based index, or null if the index is null or out of range."""
    return f"get({string_array(values)}, CAST({index} AS INT))"


def named_columns(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` pairs to aliased columns for ``select`` or ``agg``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection. All expressions resolve against the input columns."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def named_struct(**fields: object) -> str:
    """Build a struct from ``name="expression"`` pairs."""
    return (
        "struct("
        + ", ".join(f"{sql} AS {quoted(name)}" for name, sql in fields.items())
        + ")"
    )


def over(partition_by: Sequence[str], order_by: str | None = None) -> str:
    """Build an ``OVER`` clause for whole partitions or, with ``order_by``, for running totals."""
    clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    if order_by:
        clause += f" ORDER BY {order_by}"
    return f"OVER ({clause})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def explode_structs(structs: list[str]) -> str:
    """Build a generator expression that expands each input row into one row per struct."""
    return f"inline(array({', '.join(structs)}))"


def aggregate_per_value(
    column: str, values: Iterable[str], /, **aggregates: str
) -> str:
    """Build a generator that aggregates to one row per given value, even if absent from the data.

    Each aggregate contains a ``{rows}`` placeholder for the predicate that matches the value's rows.
    """
    return explode_structs(
        [
            named_struct(
                **{column: value},
                **{
                    k: sql.format(rows=f"{column} = {value}")
                    for k, sql in aggregates.items()
                },
            )
            for value in map(text_literal, values)
        ]
    )
