"""Hard-negative mining for contrastive training: rows of another label scoring close to a positive.

Vectors are quantised, so scores are integers and all results are exact. Rows are hash-partitioned
by id into shards, and anchors into blocks, which also avoids skew from a common label or vector.
Each task builds an R-tree over one shard, queries it with one block and emits each anchor's top k.
One search finds the positives, and a second finds the negatives within their score windows.
Nothing is collected or broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import col, desc, expr, row_number, struct
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from liftline.functions.expressions import named_columns, named_struct
from liftline.llm.rtree import Points, RTree
from liftline.runtime import materialize
from liftline.schema import require_columns

# Number of score windows batched into one R-tree traversal.
WINDOWS_PER_TRAVERSAL = 4_096

# Minimum number of component multiplications that justifies the overhead of a task.
_MIN_TASK_WORK = 1 << 28

_SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(("anchor_id", "window", "vec_id", "score"), pa.int64())
)
_UNBOUNDED_SCORE_WINDOW = (
    f"array({named_struct(lowest=f'{1 - 2**63}L', highest=f'{2**63 - 1}L')})"
)


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings. Each component x is quantised to ``floor(scale * x)``.

    A negative must score from ``min_pct`` to ``max_pct`` percent of its positive's score: lower
    ones give little training signal, and higher ones may be mislabelled positives. A shard or block
    holds at most about ``shard_values`` components, which bounds task memory without affecting
    results.
    """

    n_positives: int = 5
    n_negatives: int = 10
    min_pct: int = 30
    max_pct: int = 90
    scale: int = 256
    shard_values: int = 4_000_000

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives, self.scale, self.shard_values) < 1:
            raise ValueError("counts, the scale and the shard size must be positive")
        if not 0 <= self.min_pct <= self.max_pct <= 100:
            raise ValueError("the percentages must be in order, between 0 and 100")


class _SearchGrid(NamedTuple):
    n_shards: int
    n_blocks: int
    width: int


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column | str = "true",
    config: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Find each anchor's top positives and, for each positive, the top negatives in its window.

    Reads ``vec_id``, ``embedding`` and ``label``; other columns are only used by ``is_anchor``.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Results are ranked by descending inner product, then by ascending id.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. The
    rest are deduplicated by id, keeping the minimum by label and vector. Short and empty vectors
    are zero-padded. A positive with no negatives in its window produces no rows, nor does an empty
    input. Raises ``ValueError`` if the components are too large for 64-bit scores.
    """
    require_columns(embeddings, ["vec_id", "embedding", "label"], "the embeddings")
    vectors = materialize(_quantise_embeddings(embeddings, is_anchor, config.scale))
    grid = _plan_search_grid(vectors, config)
    anchors = vectors.where("is_anchor")
    positive_queries = anchors.withColumn("windows", expr(_UNBOUNDED_SCORE_WINDOW))
    positives = _search_top_k(
        vectors, positive_queries, grid, config.n_positives, same_label=True
    )

    score_window = named_struct(
        positive_id="vec_id",
        positive_score="score",
        lowest=f"bigint(ceil(score * {config.min_pct}BD * 0.01BD))",
        highest=f"bigint(floor(score * {config.max_pct}BD * 0.01BD))",
    )
    windows = positives.groupBy("anchor_id").agg(
        *named_columns(windows=f"collect_list({score_window})")
    )
    windows = materialize(windows).hint("merge")
    negative_queries = anchors.join(windows, col("vec_id") == col("anchor_id"))
    negatives = _search_top_k(
        vectors, negative_queries, grid, config.n_negatives, same_label=False
    )
    return negatives.join(windows, "anchor_id").selectExpr(
        "anchor_id",
        "windows[window].positive_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "windows[window].positive_score AS positive_score",
        "score AS negative_score",
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column | str, scale: int
) -> DataFrame:
    """Drop invalid rows, quantise vectors and deduplicate by id. Non-integer labels are hashed."""
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    has_integer_label = isinstance(embeddings.schema["label"].dataType, IntegralType)
    row = struct(
        expr("bigint(label)" if has_integer_label else "xxhash64(label)").alias(
            "label"
        ),
        expr(f"transform(embedding, x -> floor({scale} * double(x)))").alias("vector"),
        (expr(is_anchor) if isinstance(is_anchor, str) else is_anchor).alias(
            "is_anchor"
        ),
    )
    valid = embeddings.where(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}"
    )
    projected = valid.select(col("vec_id").cast("long"), row.alias("row"))
    return (
        projected.groupBy("vec_id")
        .agg(*named_columns(row="min(row)"))
        .select("vec_id", "row.*")
    )


def _plan_search_grid(vectors: DataFrame, config: MiningConfig) -> _SearchGrid:
    n_rows, n_anchors, width, max_abs_component, max_anchor_l1_norm = (
        vectors.selectExpr(
            "count(*)",
            "count_if(is_anchor)",
            "greatest(max(size(vector)), 1)",
            "greatest(double(max(array_max(vector))), -double(min(array_min(vector))), 0)",
            "nvl(max(IF(is_anchor, aggregate(vector, 0D, (sum, x) -> sum + abs(double(x))), 0)), 0)",
        ).first()
    )
    if max_abs_component * max_anchor_l1_norm >= 2**63:
        raise ValueError(
            "the components are too large for 64-bit scores; lower the scale"
        )
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_anchors * width / config.shard_values), 1)
    target_tasks = min(n_cores, n_rows * n_anchors * width // _MIN_TASK_WORK)
    n_shards = max(
        math.ceil(n_rows * width / config.shard_values), target_tasks // n_blocks, 1
    )
    return _SearchGrid(n_shards, n_blocks, width)


def _search_top_k(
    vectors: DataFrame, anchors: DataFrame, grid: _SearchGrid, k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` rows, with ``score`` and ``rank``, per anchor and entry of ``windows``."""

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str, *columns: str
    ) -> GroupedData:
        axis_sizes = {"shard": grid.n_shards, "block": grid.n_blocks}
        # Both sides derive from one DataFrame, so alias the columns to avoid self-join ambiguity.
        tiled = df.selectExpr(
            *(f"{name} AS {name}" for name in columns),
            f"int(pmod(xxhash64(vec_id), {axis_sizes[hash_axis]})) AS {hash_axis}",
            f"explode(sequence(0, {axis_sizes[replicate_axis] - 1})) AS {replicate_axis}",
        ).selectExpr(*columns, f"shard * {grid.n_blocks} + block AS tile")
        return tiled.repartitionById(grid.n_shards * grid.n_blocks, "tile").groupBy(
            "tile"
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return _SEARCH_RESULT_SCHEMA.empty_table()
        tree = RTree(_points(shard, grid.width))
        anchor_points = _points(block, grid.width)
        windows = block["windows"].combine_chunks()
        anchor_index = windows.value_parent_indices().to_numpy()
        window_index = np.arange(len(anchor_index)) - anchor_index.searchsorted(
            anchor_index
        )
        low, high = (
            windows.flatten().field(bound).to_numpy() for bound in ("lowest", "highest")
        )
        batches = []
        for start in range(0, len(anchor_index), WINDOWS_PER_TRAVERSAL):
            chunk = slice(start, start + WINDOWS_PER_TRAVERSAL)
            queries = anchor_points.take(anchor_index[chunk])
            hits = tree.search(queries, low[chunk], high[chunk], k, same_label)
            columns = [
                queries.ids[hits.query],
                window_index[chunk][hits.query],
                hits.ids,
                hits.scores,
            ]
            batches.append(pa.record_batch(columns, _SEARCH_RESULT_SCHEMA))
        return pa.Table.from_batches(batches, _SEARCH_RESULT_SCHEMA)

    shards = group_by_tile(vectors, "shard", "block", "vec_id", "label", "vector")
    blocks = group_by_tile(
        anchors, "block", "shard", "vec_id", "label", "vector", "windows"
    )
    candidates = shards.cogroup(blocks).applyInArrow(
        search_tile, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
    )
    rank_window = Window.partitionBy("anchor_id", "window").orderBy(
        desc("score"), "vec_id"
    )
    return candidates.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _points(table: pa.Table, width: int) -> Points:
    list_array = table["vector"].combine_chunks()
    vectors = np.zeros((len(list_array), width), np.int64)
    vectors[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten()
    )
    return Points(table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors)
