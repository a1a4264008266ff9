"""Poisson bootstrap confidence interval for the Qini coefficient.

Each resample weights every row by a Poisson(1) count. Weights do not affect the sort order, so all
resamples share one ranking and none is materialized or sorted. The ranking is split into blocks,
each with its own seed. The first pass aggregates every block per resample to locate the block that
contains each cut point of the curve; the second pass evaluates only those blocks.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, pandas_udf, struct

from liftline.functions.expressions import with_columns, named_columns, over
from liftline.functions.numbers import ceil_div
from liftline.functions.uplift import ARM_TOTALS
from liftline.operators import metrics
from liftline.operators.combine import join_null_safe
from liftline.operators.ranking import rank_by_uplift
from liftline.runtime import materialize, ensure_min_partitions
from liftline.schema import SEED

N_RESAMPLES = 200

# The block size is the larger of this value and the square root of the group's row count.
MIN_BLOCK_ROWS = 1024

# Weighted counts computed per block. Each row is encoded as a bitmask with one bit per condition.
_TOTALS = {"size": "true", **ARM_TOTALS}
_ALL_COPIES = 2**31 - 1

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bootstrap_qini(
    scored: DataFrame,
    by: Sequence[str] = (),
    n_resamples: int = N_RESAMPLES,
    n_bins: int = metrics.QINI_BINS,
    seed: int = SEED,
) -> DataFrame:
    """Return the exact Qini coefficient, its bootstrap standard deviation and 95% interval."""
    coefficients = compute_resampled_qini(scored, by, n_resamples, n_bins, seed)
    resampled_qini = "IF(resample = 0, NULL, qini_coefficient)"
    # Sort the draws so that the floating-point sums behind the standard deviation are reproducible.
    summary = coefficients.groupBy(*by).agg(
        *named_columns(
            qini_coefficient="min_by(qini_coefficient, resample)",
            qini_low=f"percentile({resampled_qini}, 0.025D)",
            qini_high=f"percentile({resampled_qini}, 0.975D)",
            draws=f"sort_array(collect_list({resampled_qini}))",
        )
    )
    with_mean = with_columns(
        summary, mean="try_divide(aggregate(draws, 0D, (s, x) -> s + x), size(draws))"
    )
    sum_squares = "aggregate(draws, 0D, (s, x) -> s + pow(x - mean, 2))"
    stddev_expr = f"sqrt(try_divide({sum_squares}, size(draws) - 1)) AS qini_std"
    return with_mean.selectExpr(
        *by, "qini_coefficient", stddev_expr, "qini_low", "qini_high"
    )


def compute_resampled_qini(
    scored: DataFrame, by: Sequence[str], n_resamples: int, n_bins: int, seed: int
) -> DataFrame:
    """Compute the Qini coefficient per non-empty ``resample``; resample 0 is the original data."""
    blocks = ensure_min_partitions(materialize(_build_rank_blocks(scored, by)))
    full_block_request = f"struct(resample, {_ALL_COPIES} AS n_copies)"
    all_requests = (
        f"transform(sequence(0, {n_resamples}), resample -> {full_block_request})"
    )
    totals = _aggregate_resample_totals(
        with_columns(blocks, wanted=all_requests), by, n_resamples, seed
    )

    cut_points = _locate_cut_points(totals, by, n_bins)
    cut_columns = [name for name in cut_points.columns if name not in (*by, "block")]
    cuts_per_block = cut_points.groupBy(*by, "block").agg(
        collect_list(struct(*cut_columns)).alias("wanted")
    )
    partial_totals = _aggregate_resample_totals(
        join_null_safe(blocks, cuts_per_block, [*by, "block"]), by, n_resamples, seed
    )
    cumulative_totals = with_columns(
        partial_totals, **{name: f"before_{name} + {name}" for name in ARM_TOTALS}
    )
    curve_keys = [*by, "resample"]
    return metrics.integrate_qini_curve(
        metrics.compute_qini_points(cumulative_totals, curve_keys), curve_keys
    )


def draw_resample_counts(
    seed: int, block: int, n_resamples: int, n_rows: int
) -> np.ndarray:
    """Draw a block's Poisson counts as a (resample, row) matrix. Resample 0 is all ones."""
    cdf = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])
    # A lookup table indexed by 16 random bits is ten times faster than NumPy's Poisson sampler.
    poisson_lookup = np.repeat(
        np.arange(12), np.diff(np.rint(cdf * 2**16).astype(int), prepend=0)
    )
    rng = np.random.default_rng([seed, block])
    random_bits = rng.integers(2**16, size=(n_resamples + 1, n_rows), dtype=np.uint16)
    counts = poisson_lookup.astype(np.int32)[random_bits]
    counts[0] = 1
    return counts


def _build_rank_blocks(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per rank block, holding its rows' ``_TOTALS`` bitmasks in rank order."""
    bitmask = " + ".join(
        f"IF({condition}, {2**bit}, 0)"
        for bit, condition in enumerate(_TOTALS.values())
    )
    block = f"(score_rank - 1) DIV greatest(ceil(sqrt(n_ranked)), {MIN_BLOCK_ROWS})"
    ranked = with_columns(
        rank_by_uplift(metrics.select_evaluation_columns(scored, by), by), block=block
    )
    sorted_bitmasks = (
        f"sort_array(collect_list(struct(score_rank, tinyint({bitmask}) AS kind))).kind"
    )
    return ranked.groupBy(*by, "block").agg(*named_columns(kinds=sorted_bitmasks))


def _aggregate_resample_totals(
    blocks: DataFrame, by: Sequence[str], n_resamples: int, seed: int
) -> DataFrame:
    """Return one row per ``wanted`` entry, totalling its first ``n_copies`` resampled rows."""

    def compute_block_totals(
        block: int, bitmasks: np.ndarray, resamples: np.ndarray, limits: np.ndarray
    ):
        counts = draw_resample_counts(seed, block, n_resamples, len(bitmasks))[
            resamples
        ]
        if limits.min() < _ALL_COPIES:
            counts = np.clip(
                limits[:, None] - (counts.cumsum(axis=1) - counts), 0, counts
            )
        indicators = (bitmasks[:, None] >> np.arange(len(_TOTALS))) & 1
        return (
            (counts.astype(float) @ indicators.astype(float)).astype(np.int64).ravel()
        )

    @pandas_udf("array<long>")
    def block_totals_udf(*columns: pd.Series) -> pd.Series:
        return pd.Series(map(compute_block_totals, *columns), dtype=object)

    block_totals = block_totals_udf(
        "block", "kinds", "wanted.resample", "wanted.n_copies"
    )
    exploded = blocks.withColumn("found", block_totals).selectExpr(
        "*", "posexplode(wanted) AS (i, entry)"
    )
    totals = [
        f"found[{len(_TOTALS)} * i + {k}] AS {name}" for k, name in enumerate(_TOTALS)
    ]
    return exploded.selectExpr(*by, "block", "entry.*", *totals)


def _locate_cut_points(totals: DataFrame, by: Sequence[str], n_bins: int) -> DataFrame:
    """Find each cut point's block, preceding totals and offset in that block, per resample."""
    curve_keys = [*by, "resample"]
    preceding_totals = {
        f"before_{name}": f"sum({name}) {over(curve_keys, 'block')} - {name}"
        for name in _TOTALS
    }
    with_offsets = with_columns(
        totals, n_ranked=f"sum(size) {over(curve_keys)}", **preceding_totals
    ).where("size > 0")
    step = metrics.qini_step_expr("n_ranked", n_bins)
    bins = (
        f"sequence(before_size DIV {step} + 1, {ceil_div('before_size + size', step)})"
    )
    cut_points = with_offsets.selectExpr("*", f"explode({bins}) AS bin")
    cut_points = with_columns(cut_points, n_top=f"least(bin * {step}, n_ranked)").where(
        "n_top <= before_size + size"
    )
    return with_columns(cut_points, n_copies="n_top - before_size").drop(
        "bin", *_TOTALS
    )
