"""Column profiling and key overlap statistics for arbitrary tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from liftline.functions.expressions import (
    with_columns,
    let,
    named_columns,
    explode_structs,
    string_at,
    quoted,
    named_struct,
    text_literal,
)
from liftline.functions.numbers import normalize_double_key, percentage
from liftline.operators.combine import union_shards
from liftline.runtime import create_local_df

LOW_CARDINALITY = 10
PREVIEW_ROWS = 5

# Sketches hold 2**15 entries, for a standard error of 0.6%.
_SKETCH_BITS = 15
# Pre-aggregate partial sketches into this many groups so no single task has to merge them all.
_MERGE_GROUPS = 256


def preview_table(
    table: DataFrame, order: Sequence[str] = (), n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` rows in the given order, or any ``n`` rows without a full scan.

    A first pass over only the leading sort column finds an upper bound for the top rows. The bound
    is pushed down to the scan, which can then skip files and row groups beyond it.
    """
    if not order:
        return table.limit(n)
    sort_col = col(quoted(order[0]))
    if dict(table.dtypes)[order[0]] in ("string", "int", "bigint"):
        upper_bound = (
            table.select(sort_col)
            .orderBy(sort_col)
            .limit(n)
            .agg(F.max(sort_col))
            .first()[0]
        )
        table = table.filter(sort_col.isNull() | (sort_col <= lit(upper_bound)))
    return table.orderBy(*map(quoted, order)).limit(n)


def profile_columns(table: DataFrame) -> DataFrame:
    """Return each column's type, percentage of null or NaN values, and exact distinct count."""
    by_column = _count_values_by_position(table).groupBy("position")
    stats_df = by_column.agg(
        *named_columns(
            n_rows="sum(n)",
            n_null="sum(IF(is_null, n, 0))",
            n_unique="count_if(NOT is_null)",
        )
    )
    schema_df = create_local_df(
        table.sparkSession,
        [(position, *column) for position, column in enumerate(table.dtypes)],
        "position int, column_name string, dtype string",
    )
    return schema_df.join(stats_df, "position", "left").selectExpr(
        "column_name",
        "coalesce(n_rows, 0) AS n_rows",
        f"{len(table.columns)} AS n_cols",
        "dtype",
        f"{percentage('n_null', 'n_rows')} AS null_pct",
        "coalesce(n_unique, 0) AS n_unique",
    )


def count_column_values(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per value in each of ``columns``, including null. Values are returned as strings."""
    if not columns:
        return create_local_df(
            table.sparkSession, [], "column_name string, value_text string, n long"
        )
    counts_df = _count_values_by_position(table.select(*map(quoted, columns)))
    return counts_df.selectExpr(
        f"{string_at(columns, 'position')} AS column_name", "value_text", "n"
    )


def low_cardinality_counts(table: DataFrame, limit: int = LOW_CARDINALITY) -> DataFrame:
    """Return ``count_column_values`` for columns with at most ``limit`` distinct non-null values.

    An approximate distinct count first prunes columns far above the limit, so their values are
    never shuffled. The remaining columns are counted exactly and then checked against the limit.
    """
    normalized_df = _normalise_columns(table)
    approx_count_exprs = [
        f"approx_count_distinct({column}, 0.1)" for column in normalized_df.columns
    ]
    estimates = normalized_df.selectExpr(*approx_count_exprs).first()
    candidate_cols = [
        name for name, n in zip(table.columns, estimates) if n <= 2 * limit + 10
    ]
    counts_df = count_column_values(table, candidate_cols)
    n_values = expr("count(value_text) OVER (PARTITION BY column_name)")
    return (
        counts_df.withColumn("n_values", n_values)
        .filter(f"n_values <= {limit}")
        .drop("n_values")
    )


def approx_column_profile(table: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per column in one scan."""
    normalized_df = _normalise_columns(table)
    partial_aggs = {}
    for i, column in enumerate(normalized_df.columns):
        partial_aggs[f"filled_{i}"] = f"count({column})"
        partial_aggs[f"sketch_{i}"] = (
            f"hll_sketch_agg({_hash_expr(column)}, {_SKETCH_BITS})"
        )
    partial_df = normalized_df.groupBy(_merge_group_column()).agg(
        *named_columns(n="count(*)", **partial_aggs)
    )
    profile_structs = [
        named_struct(
            column_name=text_literal(name),
            n_rows="coalesce(sum(n), 0)",
            n_null=f"coalesce(sum(n - filled_{i}), 0)",
            approx_unique=f"hll_sketch_estimate(hll_union_agg(sketch_{i}))",
        )
        for i, name in enumerate(table.columns)
    ]
    return partial_df.selectExpr(explode_structs(profile_structs))


def compute_key_overlap(
    tables: Mapping[str, DataFrame],
    pairs: Sequence[tuple[str, str]],
    key: str = "client_id",
) -> DataFrame:
    """For each pair of tables, count the exact distinct keys in each table and in their intersection.

    All pairs share one shuffle, which builds a bitmask per key of the tables that contain it.
    """
    bits = {name: 1 << index for index, name in enumerate(tables)}
    tagged_keys_df = union_shards(
        _select_tagged_keys(df, key, bits[name]) for name, df in tables.items()
    )
    bitmasks_df = tagged_keys_df.groupBy("key").agg(*named_columns(tags="bit_or(tag)"))
    overlap_structs = [
        named_struct(
            left_table=text_literal(left),
            right_table=text_literal(right),
            n_left=f"count_if(tags & {bits[left]} > 0)",
            n_right=f"count_if(tags & {bits[right]} > 0)",
            n_overlap=f"count_if(tags & {bits[left]} > 0 AND tags & {bits[right]} > 0)",
        )
        for left, right in pairs
    ]
    return bitmasks_df.selectExpr(explode_structs(overlap_structs))


def estimate_key_overlap(
    tables: Mapping[str, DataFrame],
    pairs: Sequence[tuple[str, str]],
    key: str = "client_id",
) -> DataFrame:
    """Approximate ``compute_key_overlap`` with one theta sketch per table, without shuffling keys."""
    tags = {name: index for index, name in enumerate(tables)}
    tagged_keys_df = union_shards(
        _select_tagged_keys(df, key, tags[name]) for name, df in tables.items()
    )
    partial_df = tagged_keys_df.groupBy("tag", _merge_group_column()).agg(
        *named_columns(sketch=f"theta_sketch_agg(xxhash64(key), {_SKETCH_BITS})")
    )
    sketch_exprs = {
        name: f"theta_union_agg(sketch, {_SKETCH_BITS}) FILTER (WHERE tag = {tag})"
        for name, tag in tags.items()
    }
    overlap_structs = [
        named_struct(
            left_table=text_literal(left),
            right_table=text_literal(right),
            approx_left=f"theta_sketch_estimate({sketch_exprs[left]})",
            approx_right=f"theta_sketch_estimate({sketch_exprs[right]})",
            shared=f"theta_sketch_estimate(theta_intersection({sketch_exprs[left]}, {sketch_exprs[right]}))",
        )
        for left, right in pairs
    ]
    capped_overlap = least("shared", "approx_left", "approx_right")
    estimates_df = partial_df.selectExpr(explode_structs(overlap_structs))
    return estimates_df.withColumn("approx_overlap", capped_overlap).drop("shared")


def _normalise_columns(table: DataFrame) -> DataFrame:
    """Rename columns by position, and normalize NaN to null and -0.0 to 0.0."""
    renamed_df = table.toDF(
        *(f"column_{position}" for position in range(len(table.columns)))
    )
    float_cols = [
        name for name, dtype in renamed_df.dtypes if dtype in ("double", "float")
    ]
    return with_columns(
        renamed_df, **{name: normalize_double_key(name) for name in float_cols}
    )


def _count_values_by_position(table: DataFrame) -> DataFrame:
    """Count rows per column position and value.

    Columns of the same type share an aggregation. Each column is read once, and only its distinct
    values are converted to strings.
    """
    normalized_df = _normalise_columns(table)
    columns_by_type = defaultdict(list)
    for name, dtype in normalized_df.dtypes:
        columns_by_type[dtype].append(name)
    return union_shards(
        normalized_df.unpivot([], names, "name", "value")
        .groupBy("name", "value")
        .count()
        .selectExpr(
            "int(substring_index(name, '_', -1)) AS position",
            f"{_to_string_expr('value', dtype)} AS value_text",
            "value IS NULL AS is_null",
            "count AS n",
        )
        for dtype, names in columns_by_type.items()
    )


def _to_string_expr(value: str, dtype: str) -> str:
    """Build SQL to stringify a value. Doubles use the shortest round-trip form, with no exponent."""
    cast_expr = f"CAST({value} AS STRING)"
    if dtype != "double":
        return cast_expr
    # CAST does not always produce the shortest representation, so try every precision.
    candidates = f"transform(sequence(0, 17), n -> format_string('%.' || n || 'e', abs({value})))"
    shortest_parts = (
        f"split(filter({candidates}, form -> double(form) = abs({value}))[0], 'e')"
    )
    fixed_point_expr = (
        "CASE WHEN whole <= 0 THEN '0.' || repeat('0', -whole) || digits"
        " WHEN whole >= length(digits) THEN rpad(digits, whole, '0') || '.0'"
        " ELSE left(digits, whole) || '.' || substr(digits, whole + 1) END"
    )
    unsigned_expr = let(
        "digits",
        "replace(parts[0], '.')",
        let("whole", "int(parts[1]) + 1", fixed_point_expr),
    )
    signed_expr = (
        f"IF({value} < 0, '-', '') || {let('parts', shortest_parts, unsigned_expr)}"
    )
    return f"IF(abs({value}) < double('Infinity'), {signed_expr}, {cast_expr})"


def _select_tagged_keys(table: DataFrame, key: str, tag: int) -> DataFrame:
    """Select non-null keys with a source tag. Returns no rows if the key column is missing."""
    key_expr = quoted(key) if key in table.columns else "NULL"
    keys_df = table.selectExpr(f"CAST({key_expr} AS STRING) AS key", f"{tag}L AS tag")
    return keys_df.filter("key IS NOT NULL")


def _hash_expr(value: str) -> str:
    return f"IF({value} IS NULL, NULL, xxhash64({value}))"


def _merge_group_column() -> Column:
    return expr(f"spark_partition_id() % {_MERGE_GROUPS}").alias("merge_group")
