"""Deterministic, exact-size random sampling based only on customer ids and a seed.

Each draw assigns every customer a random key (``_ticket``), a uniform 64-bit hash of the id and
draw, and selects the lowest keys. Results are independent of task retries and file layout. The key
threshold (the largest selected key) is found without a full sort: it lies close to the quantile
given by the sampling fraction, so lower keys are only counted, and just the keys in a band around
it, about the square root of the population, are shuffled and sorted. See Meng, "Scalable Simple
Random Sampling and Stratified Sampling" (2013). For customers left over from an earlier draw with
the same seed, the keys are no longer uniform, so a histogram is used to locate the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, lit
from pyspark.sql.types import StructType

from liftline.functions.expressions import (
    with_columns,
    named_columns,
    over,
    named_struct,
)
from liftline.functions.uplift import budget_size
from liftline.operators.combine import join_null_safe
from liftline.operators.ranking import with_rank
from liftline.runtime import (
    MaterializedSummary,
    collect_bounded,
    create_local_df,
    materialize_lookup_table,
)
from liftline.schema import BUDGETS, SEED

STRATA = ("treatment_flg", "target")
VALIDATION_SHARE = 0.25
SAMPLE_SIZE = 5_000
N_DRAWS = 20
N_FOLDS = 5

# Half-widths, in standard deviations, of the band searched for the key threshold. The search is
# retried with the next width if the threshold falls outside the band in any draw.
_BAND_WIDTHS = (5, 20, 80)

# Number of leading key bits used to bin the fallback histogram if every band search fails.
_HISTOGRAM_BITS = 14

_IS_SELECTED = "_ticket <= _last_ticket"
_EXPECTED_RANK = f"(_ticket * {2.0**-64!r}D + 0.5D) * n_population"


def stratified_split(
    cohort: DataFrame, validation_share: float = VALIDATION_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split`` (train or validation), ``stratum_rows`` and ``validation_quota``.

    The validation size is rounded up and allocated across the (arm, outcome) strata by the largest
    remainder method. The cohort is scanned three times and never shuffled.
    """
    counts = cohort.groupBy(*STRATA).agg(*named_columns(stratum_rows="count(*)"))
    sizes = {row[:-1]: row[-1] for row in collect_bounded(counts, "strata")}
    quotas = _allocate_quotas(sizes, validation_share)
    strata = create_local_df(
        cohort.sparkSession,
        [(*stratum, sizes[stratum], quota) for stratum, quota in quotas.items()],
        StructType(list(counts.schema)).add("validation_quota", "long"),
    )
    keyed = with_columns(
        join_null_safe(cohort, broadcast(strata), STRATA),
        _ticket=f"xxhash64('split', {seed}, client_id)",
        n_population="stratum_rows",
        n_selected="validation_quota",
    )
    thresholds = _find_key_thresholds(keyed, STRATA, len(sizes))
    return join_null_safe(keyed, thresholds.for_join(), STRATA).select(
        *cohort.columns,
        "stratum_rows",
        "validation_quota",
        *named_columns(split=f"IF({_IS_SELECTED}, 'validation', 'train')"),
    )


def assign_stratified_folds(
    cohort: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold``, assigned round-robin over rows ordered by stratum and random key."""
    random_key = expr(f"xxhash64('fold', {seed}, client_id)")
    ranked = with_rank(cohort, [*STRATA, random_key, "client_id"])
    return ranked.select(
        *cohort.columns, *named_columns(fold=f"CAST((rank - 1) % {n_folds} + 1 AS INT)")
    )


def sample_exact(
    customers: DataFrame, n: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``n`` customers, or all of them if there are fewer, and add ``n_population``."""
    n_population = customers.count()
    population = with_columns(customers, n_population=f"{n_population}L")
    if n_population <= n:
        return population
    keyed = with_columns(
        population, _ticket=f"xxhash64('sample', {seed}, client_id)", n_selected=f"{n}L"
    )
    threshold = _find_key_thresholds(keyed, ["n_selected"], 1).rows.first()[
        "_last_ticket"
    ]
    return keyed.filter(f"_ticket <= {threshold}L").select(*population.columns)


def sample_random_audiences(
    customers: DataFrame,
    budgets: Sequence[int] = BUDGETS,
    n_draws: int = N_DRAWS,
    seed: int = SEED,
    nested: bool = False,
) -> DataFrame:
    """Return the members of ``n_draws`` independent, exact-size audiences for each budget.

    With ``nested``, each draw's audience for a budget is a subset of that for any larger budget.
    """
    n_population = customers.count()
    population = with_columns(
        customers.select("client_id"), n_population=f"{max(n_population, 1)}L"
    )
    per_budget = population.withColumn("budget_pct", explode(lit(sorted(set(budgets)))))
    with_sample_size = with_columns(
        per_budget, n_selected=budget_size("n_population", "budget_pct")
    )
    draw_cols = ["budget_pct", "draw"]
    keyed = _with_random_keys(
        with_sample_size, ["draw"] if nested else draw_cols, n_draws, seed
    )
    thresholds = _find_key_thresholds(
        keyed, draw_cols, min(n_population, 1) * len(set(budgets)) * n_draws
    )
    return (
        keyed.join(thresholds.for_join(), draw_cols)
        .filter(_IS_SELECTED)
        .select(*draw_cols, "client_id", "n_selected")
    )


def aggregate_random_audiences(
    customers: DataFrame,
    sums: Mapping[str, str],
    by: Sequence[str] = (),
    budgets: Sequence[int] = BUDGETS,
    n_draws: int = N_DRAWS,
    seed: int = SEED,
) -> DataFrame:
    """Compute additive aggregates over each group's nested random audiences.

    Uses the same audiences as ``sample_random_audiences`` with ``nested``, without materializing
    them. All budgets share one random key per customer and draw; a 100% budget needs no key.
    """
    groups = customers.groupBy(*by).agg(*named_columns(n_population="count(*)", **sums))
    groups = MaterializedSummary.compute(groups.filter("n_population > 0"))
    full_budget_exprs = [
        "100 AS budget_pct",
        "n_population AS n_selected",
        _explode_draws_expr(n_draws),
    ]
    totals = groups.rows.filter(lit(100 in budgets)).selectExpr(
        *by, *full_budget_exprs, *sums
    )
    partial_budgets = sorted(set(budgets) - {100})
    if not partial_budgets or not groups.n_rows:
        return totals
    if by:
        population = join_null_safe(
            customers, groups.for_join().select(*by, "n_population"), by
        )
    else:
        population = with_columns(
            customers, n_population=f"{groups.rows.first().n_population}L"
        )
    keyed = _with_random_keys(population, ["draw"], n_draws, seed)
    n_expected = groups.n_rows * len(partial_budgets) * n_draws
    searches = (
        _aggregate_nested_samples(keyed, by, partial_budgets, sums, width)
        for width in _BAND_WIDTHS
    )
    return totals.unionByName(_search_until_complete(searches, n_expected).rows)


def _explode_draws_expr(n_draws: int) -> str:
    return f"explode(sequence(1, {n_draws})) AS draw"


def _with_random_keys(
    customers: DataFrame, draw_cols: Sequence[str], n_draws: int, seed: int
) -> DataFrame:
    """Explode to one row per customer and draw, with a random key salted by ``draw_cols``."""
    hashed = with_columns(customers, _hash=f"xxhash64('audience', {seed}, client_id)")
    per_draw = hashed.selectExpr("*", _explode_draws_expr(n_draws))
    return with_columns(per_draw, _ticket=f"xxhash64(_hash, {', '.join(draw_cols)})")


def _find_key_thresholds(
    keyed: DataFrame, draw_cols: Sequence[str], n_draws: int
) -> MaterializedSummary:
    """Find the largest selected key in each of ``n_draws`` draws.

    ``keyed`` must have a random key (``_ticket``) per customer and draw, along with the draw's
    ``n_population`` and ``n_selected``.
    """

    def generate_searches() -> Iterator[DataFrame]:
        for width in _BAND_WIDTHS:
            yield _search_band(keyed, draw_cols, width)
        yield _search_histogram(keyed, draw_cols)

    return _search_until_complete(generate_searches(), n_draws)


def _search_until_complete(
    searches: Iterable[DataFrame], n_draws: int
) -> MaterializedSummary:
    """Run the searches in order until one yields an exact sample size for all ``n_draws`` draws."""
    for search in searches:
        result = MaterializedSummary.compute(search)
        if result.n_rows == n_draws:
            return result
    raise ValueError(
        "cannot draw an exact number of customers: client_id is not unique"
    )


def _margin_expr(n_selected: str, width: float) -> str:
    return f"{width}D * (1 + sqrt({n_selected} * (1 - {n_selected} / n_population)))"


def _search_band(keyed: DataFrame, draw_cols: Sequence[str], width: float) -> DataFrame:
    """Find the key thresholds of the draws whose threshold lies inside the band."""
    margin = _margin_expr("n_selected", width)
    rank_diff = f"n_selected - {_EXPECTED_RANK}"
    return _select_key_thresholds(
        keyed.filter(f"{rank_diff} >= -{margin}"), draw_cols, f"{rank_diff} > {margin}"
    )


def _search_histogram(keyed: DataFrame, draw_cols: Sequence[str]) -> DataFrame:
    """Find the key thresholds for non-uniform keys, at the cost of one extra pass."""
    binned = with_columns(keyed, _bin=f"shiftright(_ticket, {64 - _HISTOGRAM_BITS})")
    histogram = binned.groupBy(*draw_cols, "_bin").agg(
        *named_columns(_rows="count(*)", _wanted="max(n_selected)")
    )
    cumulative = with_columns(histogram, _place=f"sum(_rows) {over(draw_cols, '_bin')}")
    threshold_bins = (
        cumulative.filter("_place >= _wanted")
        .groupBy(*draw_cols)
        .agg(*named_columns(_last_bin="min(_bin)"))
    )
    candidates = join_null_safe(
        binned, materialize_lookup_table(threshold_bins), draw_cols
    ).filter("_bin <= _last_bin")
    return _select_key_thresholds(candidates, draw_cols, "_bin < _last_bin")


def _select_key_thresholds(
    candidates: DataFrame, draw_cols: Sequence[str], is_preselected: str
) -> DataFrame:
    """Return each draw's key threshold, if it is among the candidates that are not preselected.

    ``candidates`` must hold the lowest keys of each draw.
    """
    # Preselected rows share a bucket, so partial aggregation collapses them before the shuffle.
    candidates = with_columns(
        candidates, _cell=f"IF({is_preselected}, {-(2**63)}L, _ticket)"
    )
    buckets = candidates.groupBy(*draw_cols, "_cell").agg(
        *named_columns(
            _rows="count(*)", _ticket="max(_ticket)", _wanted="max(n_selected)"
        )
    )
    cumulative = with_columns(buckets, _place=f"sum(_rows) {over(draw_cols, '_cell')}")
    thresholds = cumulative.groupBy(*draw_cols).agg(
        *named_columns(
            _last_ticket="max(IF(_place = _wanted, _ticket, NULL))",
            _is_exact="bool_or(_wanted IN (0, _place))",
        )
    )
    return thresholds.filter("_is_exact").drop("_is_exact")


def _aggregate_nested_samples(
    keyed: DataFrame,
    by: Sequence[str],
    budgets: Sequence[int],
    sums: Mapping[str, str],
    width: float,
) -> DataFrame:
    """Compute ``sums`` over the sample of each draw and budget whose threshold lies inside a band."""
    sizes = {budget: budget_size("n_population", budget) for budget in budgets}
    is_in_band = " OR ".join(
        f"abs({k} - _likely) <= {_margin_expr(k, width)}" for k in sizes.values()
    )
    # Keys between two bands share a bucket, so partial aggregation collapses them before the shuffle.
    bucket_cols = named_columns(
        _gap=" + ".join(f"int(_likely > {k})" for k in sizes.values()),
        _cell=f"IF({is_in_band}, _ticket, NULL)",
    )
    draw_cols = [*by, "n_population", "draw"]
    buckets = with_columns(keyed, _likely=_EXPECTED_RANK).groupBy(
        *draw_cols, *bucket_cols
    )
    buckets = buckets.agg(
        *named_columns(_rows="count(*)", _ticket="max(_ticket)", **sums)
    )
    cumulative = with_columns(
        buckets, _place=f"sum(_rows) {over(draw_cols, '_ticket')}"
    )
    budget_structs = [
        named_struct(
            budget_pct=budget,
            n_selected=k,
            _is_exact=f"bool_or({k} IN (0, _place))",
            **{name: f"sum(IF(_place <= {k}, {name}, 0))" for name in sums},
        )
        for budget, k in sizes.items()
    ]
    totals = cumulative.groupBy(*draw_cols).agg(
        *named_columns(budgets=f"array({', '.join(budget_structs)})")
    )
    return (
        totals.selectExpr(*by, "draw", "inline(budgets)")
        .filter("_is_exact")
        .drop("_is_exact")
    )


def _allocate_quotas(sizes: Mapping[tuple, int], share: float) -> dict[tuple, int]:
    """Allocate a share of all rows across strata by largest remainder, breaking ties by lowest stratum."""
    total = sum(sizes.values())
    sample_size = math.ceil(Fraction(str(share)) * total)
    quotas = {stratum: size * sample_size // total for stratum, size in sizes.items()}

    def remainder_sort_key(stratum: tuple) -> tuple:
        return -(sizes[stratum] * sample_size % total), [
            (value is None, value) for value in stratum
        ]

    for stratum in sorted(sizes, key=remainder_sort_key)[
        : sample_size - sum(quotas.values())
    ]:
        quotas[stratum] += 1
    return quotas
