"""Feature drift between scoring requests and the training baseline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from liftline.functions.expressions import (
    with_columns,
    named_columns,
    explode_structs,
    named_struct,
    string_array,
)
from liftline.functions.numbers import ceil_div, double_literal
from liftline.operators.ranking import compute_order_statistics
from liftline.runtime import collect_bounded, materialize_lookup_table
from liftline.schema import GENDERS, NUMERIC_INPUTS

N_BINS = 10

# Absolute tolerance within which floating-point sums and ratios are treated as equal.
TOLERANCE = 1e-6
# Lower bound on a bin's share, which keeps the PSI finite when a bin is empty.
MIN_SHARE = 1e-4


def compute_input_drift(
    baseline: DataFrame, requests: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute both histograms and their ``psi`` for each request group and model input.

    ``psi`` is the population stability index. Numeric inputs are binned at the deciles of the
    stored ``baseline``, and gender by value, with one bin for all unknown values. An empty baseline
    returns no rows. Requests are scanned once, and only their counts are shuffled.
    """
    edges = _compute_decile_edges(baseline)
    baseline_counts = _count_by_bin(baseline, edges, ()).toDF(
        "field", "baseline_counts"
    )
    request_counts = _count_by_bin(requests, edges, by).toDF(
        *by, "field", "request_counts"
    )

    def shares_expr(counts: str) -> str:
        total = f"aggregate({counts}, 0L, (total, n) -> total + n)"
        return f"transform({counts}, n -> greatest(n / {total}, {MIN_SHARE}D))"

    share_arrays = f"{shares_expr('request_counts')}, {shares_expr('baseline_counts')}"
    psi_terms = f"zip_with({share_arrays}, (r, b) -> (r - b) * ln(r / b))"
    joined = request_counts.join(materialize_lookup_table(baseline_counts), "field")
    joined = joined.select(*by, "field", "baseline_counts", "request_counts")
    return with_columns(
        joined, psi=f"aggregate({psi_terms}, 0D, (total, term) -> total + term)"
    )


def _compute_decile_edges(baseline: DataFrame) -> dict[str, list[float]]:
    numeric_inputs = baseline.selectExpr(
        *(f"double({name}) AS {name}" for name in NUMERIC_INPUTS)
    )
    decile_ranks = {
        k: ceil_div(f"n_population * {k}", N_BINS) for k in range(1, N_BINS)
    }
    unpivoted = numeric_inputs.unpivot([], list(NUMERIC_INPUTS), "field", "value")
    edges: dict[str, list[float]] = {}
    for edge in collect_bounded(
        compute_order_statistics(unpivoted, "value", ["field"], decile_ranks),
        "bin edges",
    ):
        edges.setdefault(edge.field, []).append(edge.value)
    return edges


def _count_by_bin(
    inputs: DataFrame, edges: Mapping[str, list[float]], by: Sequence[str]
) -> DataFrame:
    """Count the rows in each bin, per group and field."""
    unknown_bin = len(GENDERS)
    gender_bin = f"coalesce(nullifzero(array_position({string_array(GENDERS)}, gender)) - 1, {unknown_bin})"
    bin_exprs = {
        "gender": gender_bin,
        **{
            name: _bin_index_expr(name, field_edges)
            for name, field_edges in edges.items()
        },
    }
    explode_bins = explode_structs(
        [named_struct(field=f"'{name}'", bin=sql) for name, sql in bin_exprs.items()]
    )
    counts = ", ".join(f"count_if(bin = {bin_index})" for bin_index in range(N_BINS))
    histogram = (
        f"slice(array({counts}), 1, IF(field = 'gender', {unknown_bin + 1}, {N_BINS}))"
    )
    return (
        inputs.selectExpr(*by, explode_bins)
        .groupBy(*by, "field")
        .agg(*named_columns(counts=histogram))
    )


def _bin_index_expr(value: str, edges: Sequence[float]) -> str:
    """Build SQL for the bin index: the number of edges below a value plus half of those equal to it.

    A frequent value that ties with several edges is therefore assigned to the middle bin of them.
    """
    merge_expr = (
        f"n + IF(abs({value} - edge) <= {TOLERANCE}D, 1, IF(edge < {value}, 2, 0))"
    )
    edge_literals = ", ".join(map(double_literal, edges))
    return f"aggregate(array({edge_literals}), 0, (n, edge) -> {merge_expr}) DIV 2"
