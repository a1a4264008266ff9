"""Curriculum mixing of sources with weights that vary over the course of training.

A source's schedule lists its weight at evenly spaced points from the start of training to the end,
linearly interpolated. The schedule's integral is the source's overall weight, which determines its
target size. Its cumulative integral, scaled to that target, is the source's cumulative demand.
Documents are shuffled within their source using a seed, and inverting the demand gives the time at
which each is sampled. The total demand of all sources at that time is its training position.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit, struct, xxhash64

from liftline.functions.expressions import let, named_columns, named_struct
from liftline.llm.frames import (
    WORD_PATTERN,
    broadcast_if_small,
    get_shuffle_partitions,
    unique_column_name,
    with_struct_fields,
)
from liftline.runtime import CollectLimit, collect_bounded, create_local_df, materialize
from liftline.schema import SEED, require_columns

Source = str | None
Schedules = Mapping[Source, Sequence[float]]

MAX_SOURCES = CollectLimit("spark.liftline.maxSources", 100_000)

_PLAN_SCHEMA = "source string, source_size long, target double, rate array<double>, demand array<double>"


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling ``budget`` times the corpus size, capped at ``max_epochs`` per source.

    ``schedules`` may be a callable, which receives the sources sorted by code point, null last.
    Sources without a schedule are never sampled. ``size`` is a SQL expression; set it to a token
    count column to mix by tokens.
    """

    schedules: Schedules | Callable[[list[Source]], Schedules]
    budget: float = 1.0
    max_epochs: float = 2
    size: str = f"regexp_count(text, r'{WORD_PATTERN}')"
    seed: int = SEED
    max_sources: int | CollectLimit = MAX_SOURCES

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "the budget must not be negative, and max_epochs must be positive"
            )


def with_curriculum(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, and the training ``positions``.

    A document gets one position each time it is sampled. It is never split, and is sampled only if
    its midpoint falls before the target, so a source misses its target by at most half a document.

    Null is treated as a separate source, and null or empty texts have size 0. Duplicate rows count
    as separate documents. The order is based on a hash of id and text, so ids may be null or
    duplicated, and the result is deterministic regardless of partitioning.
    """
    planned_df, plan_col = _with_plan(docs, config)
    return with_struct_fields(planned_df, col(plan_col)).drop(plan_col)


def build_training_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return only ``doc_id`` and the ``with_curriculum`` columns, scanning the texts just once."""
    planned_df, plan_col = _with_plan(docs, config, ids_only=True)
    return planned_df.select("doc_id", f"{plan_col}.*")


def sort_in_training_order(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row, unmodified, once per ``with_curriculum`` position, range-sorted by position.

    Ties are broken by ``doc_id``. Row order must be preserved downstream: write the result as is,
    or pass it to ``write_token_files`` with ``order=None``.
    """
    planned_df, plan_col = _with_plan(docs, config)
    position_col = unique_column_name(docs, "position")
    exploded_df = planned_df.withColumn(
        position_col, explode(col(plan_col)["positions"])
    ).drop(plan_col)
    # The alias hides the source file metadata, which no longer reflects the row order.
    return (
        exploded_df.orderBy(position_col, "doc_id").drop(position_col).alias("readings")
    )


def allocate_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the others."""
    targets = dict.fromkeys(sizes, 0.0)
    sorted_sources = sorted(
        filter(weights.get, sizes), key=lambda s: sizes[s] / weights[s]
    )
    remaining_weights = np.cumsum(
        [weights[source] for source in reversed(sorted_sources)]
    )[::-1]
    for source, remaining_weight in zip(sorted_sources, remaining_weights):
        share = total * weights[source] / remaining_weight
        targets[source] = float(min(max_epochs * sizes[source], share))
        total -= targets[source]
    return targets


def _with_plan(
    docs: DataFrame, config: MixConfig, ids_only: bool = False
) -> tuple[DataFrame, str]:
    """Add the ``with_curriculum`` fields as one struct column; return the DataFrame and column name."""
    require_columns(docs, ["doc_id", "text", "source"], "the documents")
    size_col, hash_col, bucket_col, midpoint_col, plan_col = (
        unique_column_name(docs, base_name)
        for base_name in ("size", "draw", "bucket", "middle", "plan")
    )
    # Bucket each source by the leading bits of the hash, so no task processes an entire source.
    n_bits = (4 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    bucket_key = named_struct(
        source="string(source)", number=f"shiftright({hash_col}, {64 - n_bits})"
    )
    bucketed_df = (
        docs.withColumn(size_col, expr(f"greatest(bigint({config.size}), 0)"))
        .withColumn(hash_col, xxhash64(lit(config.seed), "doc_id", "text"))
        .withColumn(bucket_col, expr(bucket_key))
    )
    if ids_only:
        bucketed_df = materialize(
            bucketed_df.select("doc_id", size_col, hash_col, bucket_col)
        )
    bucket_sizes = materialize(
        bucketed_df.groupBy(bucket_col).agg(F.sum(size_col)).toDF("bucket", "size")
    )
    bucket_plans, total_rate = _build_bucket_plans(bucket_sizes, config)
    running_window = (
        Window.partitionBy(bucket_col)
        .orderBy(hash_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoints_df = bucketed_df.withColumn(
        midpoint_col, F.sum(size_col).over(running_window) - col(size_col) / 2
    )
    plan_struct = named_struct(
        size=size_col,
        source_size=f"{plan_col}.source_size",
        target=f"{plan_col}.target",
        positions=_training_positions(
            f"{plan_col}.before + {midpoint_col}",
            plan_col,
            total_rate,
            config.max_epochs,
        ),
    )
    planned_df = midpoints_df.join(
        bucket_plans.toDF(bucket_col, plan_col), bucket_col
    ).withColumn(plan_col, expr(plan_struct))
    return planned_df.drop(size_col, hash_col, bucket_col, midpoint_col), plan_col


def _build_bucket_plans(
    bucket_sizes: DataFrame, config: MixConfig
) -> tuple[DataFrame, np.ndarray]:
    """Return each bucket's source plan and start offset (``before``), and the sum of all rates."""
    source_totals = bucket_sizes.groupBy("bucket.source").agg(
        *named_columns(size="sum(size)", n_buckets="count(*)")
    )
    source_rows = collect_bounded(
        source_totals, "sources (see max_sources)", config.max_sources
    )
    source_rows.sort(key=lambda row: (row.source is None, row.source))
    sizes = {row.source: row.size for row in source_rows}
    schedules = (
        config.schedules(list(sizes))
        if callable(config.schedules)
        else config.schedules
    )
    aligned_schedules = _align_schedules(schedules, sizes)
    weights = {
        source: _cumulative_integral(schedule)[-1]
        for source, schedule in aligned_schedules.items()
    }
    targets = allocate_capped_targets(
        sizes, weights, config.budget * sum(sizes.values()), config.max_epochs
    )
    rates = {
        s: schedule * targets[s] / (weights[s] or 1)
        for s, schedule in aligned_schedules.items()
    }
    plan_rows = [
        (s, sizes[s], targets[s], r.tolist(), _cumulative_integral(r).tolist())
        for s, r in rates.items()
    ]
    source_plans = broadcast(
        create_local_df(bucket_sizes.sparkSession, plan_rows, _PLAN_SCHEMA)
    )

    source_window = Window.partitionBy("bucket.source").orderBy("bucket.number")
    bucket_plans = (
        bucket_sizes.withColumn(
            "before", F.sum("size").over(source_window) - col("size")
        )
        .join(source_plans, expr("bucket.source <=> source"))
        .select("bucket", struct("before", "source_size", "target", "rate", "demand"))
    )
    total_rate = sum(rates.values()) if rates else np.zeros(2)
    return (
        broadcast_if_small(bucket_plans, sum(row.n_buckets for row in source_rows)),
        total_rate,
    )


def _align_schedules(schedules: Schedules, sources: Mapping[Source, int]) -> dict:
    """Resample all schedules onto a common time grid that includes every original knot."""
    raw_schedules = {
        source: np.asarray(schedules.get(source, [0]), float) for source in sources
    }
    for source, weights in raw_schedules.items():
        is_nonempty_1d = weights.ndim == 1 and len(weights) > 0
        if not is_nonempty_1d or not np.all(np.isfinite(weights) & (weights >= 0)):
            raise ValueError(
                f"the schedule of {source!r} must list finite weights, none negative"
            )
    n_steps = math.lcm(
        *(max(len(weights) - 1, 1) for weights in raw_schedules.values())
    )
    knots = np.linspace(0, 1, n_steps + 1)
    return {
        s: np.interp(knots, np.linspace(0, 1, len(w)), w)
        for s, w in raw_schedules.items()
    }


def _cumulative_integral(rate: np.ndarray) -> np.ndarray:
    """Integrate a schedule up to each knot (trapezoidal rule), for a training run of length 1."""
    return np.concatenate([[0], np.cumsum(rate[:-1] + rate[1:])]) / (
        2 * (len(rate) - 1)
    )


def _training_positions(
    offset: str, plan_col: str, total_rate: np.ndarray, max_epochs: float
) -> str:
    """Build SQL for the training position at which each epoch over a source reaches ``offset``."""
    n_steps = len(total_rate) - 1
    rate = f"{plan_col}.rate"
    demand = f"{plan_col}.demand"
    total_rate_sql, total_demand_sql = (
        f"array({', '.join(f'{value!r}D' for value in values.tolist())})"
        for values in (total_rate, _cumulative_integral(total_rate))
    )
    # Within step k the rate is linear, so demand is quadratic in the step's elapsed fraction u.
    sqrt_discriminant = (
        f"sqrt(greatest(pow({rate}[k], 2) + 2 * ({rate}[k + 1] - {rate}[k]) * rest, 0))"
    )
    step_fraction = let(
        "rest",
        f"(due - {demand}[k]) * {n_steps}",
        f"coalesce(try_divide(2 * rest, {rate}[k] + {sqrt_discriminant}), 0)",
    )
    mean_rate = (
        f"{total_rate_sql}[k] + ({total_rate_sql}[k + 1] - {total_rate_sql}[k]) * u / 2"
    )
    position = let(
        "k",
        f"least(size(filter({demand}, d -> d <= due)), {n_steps}) - 1",
        let(
            "u", step_fraction, f"{total_demand_sql}[k] + ({mean_rate}) * u / {n_steps}"
        ),
    )
    epochs = f"sequence(0, {math.ceil(max_epochs) - 1})"
    epoch_offsets = (
        f"transform({epochs}, epoch -> epoch * {plan_col}.source_size + {offset})"
    )
    return f"transform(filter({epoch_offsets}, due -> due < {plan_col}.target), due -> {position})"
