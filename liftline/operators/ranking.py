"""Exact ranks and quantiles for groups that are too large for a single task.

A window over a whole group would sort it in one task. ``with_rank`` uses a distributed sort
instead. ``rank_by_value`` avoids most of that sort when only certain rank boundaries matter.
Both read their input more than once, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc_nulls_last, expr

from liftline.functions.expressions import (
    with_columns,
    named_columns,
    explode_structs,
    over,
    quoted,
    named_struct,
)
from liftline.operators.combine import join_null_safe
from liftline.runtime import MaterializedSummary, materialize_lookup_table, materialize

# Maximum number of rows a window may sort in a single task.
MAX_WINDOW_ROWS = 100_000

# Maps a SQL rank expression to a SQL segment number, which must be non-decreasing in the rank.
Segments = Callable[[str], str]


def with_rank(
    rows: DataFrame,
    order: Sequence[str | Column],
    by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Sort and materialize rows, adding a 1-based rank per group and the group size, ``n_ranked``.

    A single range-partitioned sort distributes all groups. Row numbers in each partition are then
    offset by the group's row count in preceding partitions. End ``order`` with a unique column to
    make ranks deterministic and let long runs of ties span partitions. Range boundaries are
    sampled, so the sorted rows must be materialized before they are counted.
    """
    sorted_df = rows.orderBy(*by, *order)
    indexed_df = materialize(
        with_columns(
            sorted_df,
            _part="spark_partition_id()",
            _place="monotonically_increasing_id()",
        )
    )
    partition_stats_df = indexed_df.groupBy(*by, "_part").agg(
        *named_columns(_start="min(_place)", _rows="count(*)")
    )
    offsets_df = materialize_lookup_table(
        _with_offsets(partition_stats_df, by, "_part")
    )
    return join_null_safe(indexed_df, offsets_df, [*by, "_part"]).selectExpr(
        *map(quoted, rows.columns),
        f"_offset + _place - _start + 1 AS {rank}",
        "n_ranked",
    )


def rank_by_value(
    rows: DataFrame,
    value: str,
    by: Sequence[str] = (),
    segments: Segments = str,
    rank: str = "rank",
) -> DataFrame:
    """Rank each group by a numeric value, ascending, nulls last, breaking ties by ``client_id``.

    A histogram gives each bucket's rank range without shuffling the input rows. A bucket contained
    in one of the ``segments`` is not sorted: all its rows get its first rank. Segment assignment is
    therefore always exact, as are the ranks under the default of one segment per rank. Other
    buckets are sorted with a window, or with ``with_rank`` if they are large.
    """
    # Log-scale buckets preserve value order and are under 1% wide for magnitudes of 0.001 and up.
    bucketed_df = with_columns(
        rows, _bucket=f"sign({value}) * rint(128 * log1p(1e3 * abs({value}))) + 0D"
    )
    bucket_keys = [*by, "_bucket"]
    spans = MaterializedSummary.compute(
        _compute_bucket_spans(bucketed_df, by, segments)
    )
    input_cols = [quoted(name) for name in rows.columns]

    def join_spans(condition: str) -> DataFrame:
        return join_null_safe(bucketed_df, spans.for_join(condition), bucket_keys)

    def add_group_rank(df: DataFrame, rank_in_bucket: str) -> DataFrame:
        return df.selectExpr(
            *input_cols, f"_before + {rank_in_bucket} AS {rank}", "_total AS n_ranked"
        )

    row_number_expr = f"row_number() {over(bucket_keys, f'{value}, client_id')}"
    ranked_df = add_group_rank(
        join_spans(f"_is_cut AND _size <= {MAX_WINDOW_ROWS}"), row_number_expr
    )
    ranked_df = ranked_df.union(add_group_rank(join_spans("NOT _is_cut"), "1"))
    is_large = f"_is_cut AND _size > {MAX_WINDOW_ROWS}"
    if spans.rows.filter(is_large).isEmpty():
        return ranked_df
    large_buckets_df = with_rank(
        join_spans(is_large), [expr(value), "client_id"], bucket_keys, "_nth"
    )
    return ranked_df.union(add_group_rank(large_buckets_df, "_nth"))


def rank_by_uplift(
    scored_df: DataFrame, by: Sequence[str] = (), segments: Segments = str
) -> DataFrame:
    """Add ``score_rank`` by descending uplift, using ``rank_by_value``."""
    return rank_by_value(scored_df, "-uplift_score", by, segments, "score_rank")


def sort_by_uplift(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like ``rank_by_uplift``, but all ranks are exact and rows are materialized for cheap reuse."""
    return with_rank(
        scored_df, [desc_nulls_last("uplift_score"), "client_id"], by, "score_rank"
    )


def hierarchical_bucket_exprs(value: str) -> list[str]:
    """Return order-preserving bucket expressions: 1.6% wide, one millionth wide, and the exact value.

    A coarse bucket has 16,384 fine buckets, so one task can sort them regardless of the row count.
    """
    fine_bucket = (
        f"(sign({value}) * rint(1048576 * (746 + coalesce(ln(abs({value})), 0))) + 0D)"
    )
    return [f"(rint({fine_bucket} / 16384) + 0D)", fine_bucket, f"({value} + 0D)"]


def compute_order_statistics(
    rows: DataFrame, value: str, by: Sequence[str], ranks: Mapping[int, str]
) -> DataFrame:
    """Return the exact ``value`` at each ``point``'s rank per group, along with ``n_population``.

    ``ranks`` maps points to SQL expressions over ``n_population``, where rank 1 is the lowest value.
    Three successively finer histograms locate each rank. Input rows are not shuffled, and ties add
    no cost.
    """
    values_df = rows.selectExpr(*by, f"double({value}) AS _value").filter(
        "_value IS NOT NULL"
    )
    points_expr = explode_structs(
        [named_struct(point=point, _rank=rank) for point, rank in ranks.items()]
    )
    keys = [*by, "_outer"]
    parent_expr = "0D"
    targets_df = None
    for bucket_expr in hierarchical_bucket_exprs("_value"):
        bucketed_df = with_columns(values_df, _outer=parent_expr, _cell=bucket_expr)
        if targets_df is not None:
            bucketed_df = join_null_safe(
                bucketed_df, targets_df.select(*keys), keys, "semi"
            )
        counts_df = bucketed_df.groupBy(*keys, "_cell").agg(
            *named_columns(_rows="count(*)")
        )
        histogram_df = _with_offsets(counts_df, keys, "_cell")
        if targets_df is None:
            histogram_df = with_columns(
                histogram_df, n_population="n_ranked"
            ).selectExpr("*", points_expr)
        else:
            histogram_df = join_null_safe(histogram_df, targets_df, keys)
        matched_df = histogram_df.filter("_rank > _offset AND _rank <= _offset + _rows")
        next_level_cols = named_columns(_outer="_cell", _rank="_rank - _offset")
        targets_df = materialize_lookup_table(
            matched_df.select(*by, "point", "n_population", *next_level_cols)
        )
        parent_expr = bucket_expr
    return targets_df.selectExpr(*by, "point", "_outer AS value", "n_population")


def make_quantile_segments(quantiles: Iterable[float]) -> Segments:
    """Build segments that isolate the two ranks adjacent to each quantile."""
    lower_positions = [f"floor({quantile}D * (n_ranked - 1))" for quantile in quantiles]
    return lambda rank: " + ".join(
        f"least(greatest({rank} - {pos}, 0), 3)" for pos in lower_positions
    )


def lower_quantile_expr(value: str, position: str, quantile: float) -> str:
    """Build a SQL aggregate over ranked rows for the value at or just below a quantile.

    ``position`` is the row's 0-based index in ascending value order.
    """
    return f"max(IF({position} = floor({quantile}D * (n_ranked - 1)), {value}, NULL))"


def exact_quantile_expr(value: str, position: str, quantile: float) -> str:
    """Build a SQL aggregate over ranked rows for a quantile with linear interpolation."""
    lower = lower_quantile_expr(value, position, quantile)
    upper = f"max(IF({position} = ceil({quantile}D * (n_ranked - 1)), {value}, NULL))"
    return f"({lower} + ({upper} - {lower}) * ({quantile}D * (max(n_ranked) - 1) % 1))"


def _compute_bucket_spans(
    bucketed_df: DataFrame, by: Sequence[str], segments: Segments
) -> DataFrame:
    """Return each bucket's size, offset and group size, and whether it crosses a segment boundary."""
    counts_df = bucketed_df.groupBy(*by, "_bucket").agg(
        *named_columns(_rows="count(*)")
    )
    crosses_boundary = (
        f"({segments('(_offset + 1)')}) != ({segments('(_offset + _rows)')})"
    )
    span_cols = named_columns(
        _size="_rows", _before="_offset", _total="n_ranked", _is_cut=crosses_boundary
    )
    return _with_offsets(counts_df, by, "_bucket NULLS LAST").select(
        *by, "_bucket", *span_cols
    )


def _with_offsets(counts_df: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Add each group's exclusive running sum (``_offset``) and total (``n_ranked``) of ``_rows``."""
    # The last key is always true. It suppresses Spark's warning about unpartitioned windows.
    partition_keys = [*by, "_rows > 0"]
    return with_columns(
        counts_df,
        _offset=f"sum(_rows) {over(partition_keys, order)} - _rows",
        n_ranked=f"sum(_rows) {over(partition_keys)}",
    )
