"""Document scoring with a neural language model trained on the corpus itself.

A token's probability is P(symbol | context), from a log-bilinear network, times P(token | symbol),
from exact counts with add-one smoothing. The network size therefore stays fixed as the vocabulary
grows with the corpus, and word probabilities sum to one in every context.

Training uses every token. Texts are encoded as 16-bit symbol ids and hash-partitioned into shards.
In each of a few cycles, tasks train the model on their own shards and Spark averages the parameter
updates (McDonald, Hall and Mann, 2010). The model is independent of row order and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from liftline.functions.expressions import with_columns, named_columns, over, quoted
from liftline.llm.batches import (
    get_string_buffers,
    limit_arrow_batch_size,
    iter_runs,
    iter_text_slices,
)
from liftline.llm.frames import split_by_keys, unique_column_name
from liftline.llm.lexicon import SLICE_BYTES, Lexicon, build_lexicon, count_words
from liftline.llm.log_bilinear import Network, Trainer
from liftline.runtime import collect_columns, materialize
from liftline.schema import SEED, require_columns
from liftline.sources.versioned import publish_release, get_latest_release
from liftline.sources.workspace import Workspace

RESULT_COLUMNS = ("n_tokens", "n_known", "base_score", "score")

# Approximate token counts for a pool (a task's in-memory shuffle buffer) and for the largest shard.
POOL_TOKENS = 1 << 20
MAX_SHARD_TOKENS = 1 << 24

# Duplicate rows have the same hash, so they are salted once they exceed this fraction of a pool.
_MAX_REPEATED_SHARE = 1 / 16

# Number of examples that share one set of noise samples.
NOISE_GROUP_SIZE = 128

# Parameter deltas are summed in fixed point at this resolution, so the sum is order-independent.
_DELTA_RESOLUTION = 2.0**-24


@dataclass(frozen=True)
class CorpusTrainingConfig:
    """Model architecture and training hyperparameters.

    The ``n_own`` most frequent tokens have dedicated embeddings; the rest share ``n_endings``
    suffix embeddings. Tasks hold counts for up to ``n_listed`` words in memory, and the remaining
    counts are looked up with a join.
    """

    context: int = 2
    width: int = 16
    n_own: int = 3_072
    n_endings: int = 1_024
    n_classes: int = 48
    n_listed: int = 250_000
    n_noise: int = 8
    batch_size: int = 8_192
    learning_rate: float = 0.1
    n_cycles: int = 4
    n_epochs: int = 1
    seed: int = SEED

    def __post_init__(self) -> None:
        if any(value <= 0 for name, value in vars(self).items() if name != "seed"):
            raise ValueError("all sizes, counts and rates must be positive")
        if self.n_own + self.n_endings >= 1 << 16:
            raise ValueError("there must be fewer than 65,536 symbols")


@dataclass(frozen=True)
class CorpusModel:
    """The materialized word count table, the lexicon sent to tasks, and the trained network."""

    training: CorpusTrainingConfig
    counts: DataFrame
    lexicon: Lexicon
    network: Network
    parameters: np.ndarray


def fit_corpus_model(
    docs: DataFrame, config: CorpusTrainingConfig = CorpusTrainingConfig()
) -> CorpusModel:
    """Train a language model on every word in ``text``, plus one end-of-text token per row.

    Null texts are treated as empty, long texts are not truncated, and rows are not deduplicated.
    ``doc_id`` may be null or non-unique; heavily duplicated texts are still spread across shards.
    Other columns are ignored. Empty input produces a model with an empty vocabulary.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    limit_arrow_batch_size(docs.sparkSession)
    counts = materialize(count_words(docs, config.n_endings))
    lexicon, network = _build_lexicon_and_network(counts, config)
    parameters = network.start(np.random.default_rng(config.seed))
    encoded_df = _number_duplicates(
        materialize(docs.select("doc_id", _encode_symbols(lexicon).alias("symbols")))
    )
    # More shards finish faster but take fewer gradient steps each. The square root balances this.
    tokens_per_cycle = lexicon.n_tokens / config.n_cycles
    target_shards = 2 * math.sqrt(tokens_per_cycle / POOL_TOKENS)
    n_shards = math.ceil(max(target_shards, tokens_per_cycle / MAX_SHARD_TOKENS, 1))
    n_pools = math.ceil(max(tokens_per_cycle / n_shards / POOL_TOKENS, 1))
    for step in range(config.n_epochs * config.n_cycles):
        epoch, cycle = divmod(step, config.n_cycles)
        row_hash = xxhash64(lit(config.seed + epoch), "doc_id", "symbols", "copy")
        sharded_df = (
            encoded_df.select("symbols", row_hash.alias("draw"))
            .filter(f"pmod(draw, {config.n_cycles}) = {cycle}")
            .withColumn("pool", expr(f"pmod(xxhash64(draw, 1), {n_pools})"))
            .repartitionById(n_shards, expr(f"int(pmod(xxhash64(draw), {n_shards}))"))
            .sortWithinPartitions("pool", "draw")
        )
        parameters = _train_cycle(sharded_df, network, parameters, config, step)
    return CorpusModel(config, counts, lexicon, network, parameters)


def save_corpus_model(model: CorpusModel, folder: Workspace) -> None:
    """Save a model for scoring other corpora, superseding any existing release in ``folder``."""

    def write_release(release: Workspace) -> None:
        parameter_table = pa.table(
            {"position": np.arange(len(model.parameters)), "value": model.parameters}
        )
        release.write_table(
            "parameters", folder.spark.createDataFrame(parameter_table).coalesce(1)
        )
        release.write_table("counts", model.counts)
        release.write_json("training.json", asdict(model.training))

    publish_release(folder, write_release)


def load_corpus_model(folder: Workspace) -> CorpusModel:
    """Load the most recently saved model from ``folder``."""
    release = get_latest_release(folder)
    config = CorpusTrainingConfig(**release.read_json("training.json"))
    counts = release.read_table("counts")
    lexicon, network = _build_lexicon_and_network(counts, config)
    parameters = network.start(np.random.default_rng(config.seed))
    saved_parameters = collect_columns(
        release.read_table("parameters"), "parameters", len(parameters)
    )
    parameters[saved_parameters["position"]] = saved_parameters["value"]
    return CorpusModel(config, counts, lexicon, network, parameters)


def score_documents(
    docs: DataFrame, model: CorpusModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each document's full text, returning the ``keep`` columns and ``RESULT_COLUMNS``.

    ``n_known`` is how many of the ``n_tokens`` tokens were seen in training. ``score`` is the log10
    probability of the text under the model, and ``base_score`` under an add-one smoothed unigram
    model. A null or empty text consists of just the end-of-text token. Rows are scored
    independently, so ids may be null or non-unique and duplicates are preserved. A result column
    replaces any ``keep`` column of the same name. The texts themselves are not shuffled.
    """
    require_columns(docs, ["text", *keep], "the documents")
    limit_arrow_batch_size(docs.sparkSession)
    passthrough_cols = [quoted(name) for name in keep if name not in RESULT_COLUMNS]
    row_id_col = unique_column_name(docs, "row")
    partial_col = unique_column_name(docs, "own")
    row_id = monotonically_increasing_id().alias(row_id_col)
    scored_df = materialize(
        docs.select(
            *passthrough_cols, row_id, _partial_scores(model).alias(partial_col)
        )
    )

    unlisted_df = scored_df.selectExpr(
        row_id_col, f"explode(split({partial_col}.unlisted, ' ')) AS word"
    )
    # An out-of-lexicon word can be a hot key here. Both sides are plain shuffles, so AQE can split
    # the skewed partitions.
    matched_df = unlisted_df.filter("word != ''").join(
        model.counts.hint("merge"), "word"
    )
    aggregates = struct(
        *named_columns(n_known="count(*)", log_counts="sum(log10(count + 1))")
    )
    totals_col = unique_column_name(docs, "joined")
    totals_df = (
        matched_df.groupBy(row_id_col).agg(aggregates.alias(totals_col)).hint("merge")
    )
    log_counts = f"{partial_col}.log_counts + nvl({totals_col}.log_counts, 0)"
    smoothed_total = model.lexicon.n_tokens + model.lexicon.n_distinct + 1
    return scored_df.join(totals_df, row_id_col, "left").selectExpr(
        *passthrough_cols,
        f"{partial_col}.n_tokens",
        f"{partial_col}.n_known + nvl({totals_col}.n_known, 0) AS n_known",
        f"{log_counts} - {partial_col}.n_tokens * log10({smoothed_total}) AS base_score",
        f"{log_counts} + {partial_col}.log_rates AS score",
    )


def _build_lexicon_and_network(
    counts: DataFrame, config: CorpusTrainingConfig
) -> tuple[Lexicon, Network]:
    lexicon = build_lexicon(counts, config.n_listed, config.n_own, config.n_endings)
    return lexicon, Network.of(
        lexicon.masses, config.n_classes, config.context, config.width
    )


def _encode_symbols(lexicon: Lexicon) -> Column:
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, SLICE_BYTES):
            tokens = lexicon.encode(texts)
            sequences = np.split(tokens.symbols, tokens.bounds[1:-1])
            yield pa.array([symbols.tobytes() for symbols in sequences], pa.binary())

    return arrow_udf(encode, "binary")("text")


def _number_duplicates(encoded_df: DataFrame) -> DataFrame:
    """Add a ``copy`` salt: a 1-based row number within each large duplicate group, otherwise null.

    Rows are numbered per input partition and then offset, so a group is never sent to one task.
    """
    keyed_df = with_columns(
        encoded_df, key="xxhash64(doc_id, symbols)", part="spark_partition_id()"
    )
    size_aggs = named_columns(n="count(*)", n_tokens="sum(length(symbols) DIV 2)")
    is_hot_key = f"n > 1 AND n_tokens > {_MAX_REPEATED_SHARE * POOL_TOKENS}"
    hot_keys = materialize(
        keyed_df.groupBy("key").agg(*size_aggs).filter(is_hot_key).select("key")
    )
    if hot_keys.isEmpty():
        return with_columns(encoded_df, copy="bigint(NULL)")
    candidates_df, remaining_df = split_by_keys(keyed_df, hot_keys)
    partition_counts = (
        candidates_df.groupBy("key", "part")
        .count()
        .join(hot_keys.hint("merge"), "key", "semi")
    )
    offsets_df = with_columns(
        partition_counts, before=f"sum(count) {over(['key'], 'part')} - count"
    ).hint("merge")
    joined_df = candidates_df.join(offsets_df, ["key", "part"], "left")
    numbered_df = with_columns(
        joined_df, copy=f"before + row_number() {over(['key', 'part'], 'key')}"
    )
    combined_df = numbered_df.unionByName(remaining_df, allowMissingColumns=True)
    return materialize(combined_df.select(*encoded_df.columns, "copy"))


def _train_cycle(
    sharded_df: DataFrame,
    network: Network,
    parameters: np.ndarray,
    config: CorpusTrainingConfig,
    step: int,
) -> np.ndarray:
    """Train on each partition of ``sharded_df`` independently and average the parameters."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, parameters)
        rng = np.random.default_rng(
            [config.seed, step, TaskContext.get().partitionId()]
        )
        for symbols in _iter_pools(batches):
            _train_on_symbols(trainer, symbols, config, rng)
        delta = np.rint((trainer.parameters - parameters) / _DELTA_RESOLUTION).astype(
            np.int64
        )
        if len(changed_indices := np.flatnonzero(delta)):
            # An extra position after the last parameter counts the contributing shards.
            positions = np.append(changed_indices, len(delta))
            values = np.append(delta[changed_indices], 1)
            yield pa.record_batch({"position": positions, "change": values})

    deltas_df = sharded_df.select("pool", "symbols").mapInArrow(
        train_partition, "position long, change long"
    )
    sums_df = deltas_df.groupBy("position").agg(*named_columns(change="sum(change)"))
    sparse_sums = collect_columns(sums_df, "parameters", len(parameters) + 1)
    dense_sums = np.bincount(
        sparse_sums["position"], sparse_sums["change"], len(parameters) + 1
    )
    return (
        parameters + dense_sums[:-1] * _DELTA_RESOLUTION / max(dense_sums[-1], 1)
    ).astype(np.float32)


def _train_on_symbols(
    trainer: Trainer,
    symbols: np.ndarray,
    config: CorpusTrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Run one training pass over the tokens in random order, reusing some to pad the last group."""
    contexts = trainer.network.contexts(symbols)
    frequencies = trainer.network.frequencies
    n_groups = math.ceil(len(symbols) / NOISE_GROUP_SIZE)
    groups = np.resize(rng.permutation(len(symbols)), (n_groups, NOISE_GROUP_SIZE))
    noise = rng.choice(len(frequencies), (n_groups, config.n_noise), p=frequencies)
    groups_per_step = math.ceil(config.batch_size / NOISE_GROUP_SIZE)
    for start in range(0, n_groups, groups_per_step):
        indices = groups[start : start + groups_per_step].ravel()
        batch_noise = noise[start : start + groups_per_step]
        trainer.step(
            contexts.take(indices, axis=0),
            symbols[indices],
            batch_noise,
            config.learning_rate,
        )


def _iter_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield each pool's concatenated symbols, even if its rows span multiple Arrow batches."""
    current_pool, chunks = None, []
    for batch in batches:
        pool_ids = batch["pool"].to_numpy()
        for start, end in iter_runs(pool_ids):
            if chunks and pool_ids[start] != current_pool:
                yield np.concatenate(chunks).view(np.uint16)
                chunks = []
            current_pool = pool_ids[start]
            chunks.append(get_string_buffers(batch["symbols"][start:end])[0])
    if chunks:
        yield np.concatenate(chunks).view(np.uint16)


def _partial_scores(model: CorpusModel) -> Column:
    """Compute the score components that do not need the counts of out-of-lexicon words.

    A token's probability is its add-one smoothed count times a rate: its symbol's probability
    divided by its symbol's mass. ``log_counts`` and ``log_rates`` are the summed log10 values of
    these two factors. Out-of-lexicon words are returned in ``unlisted`` for a later join.
    """
    lexicon = model.lexicon
    network = model.network
    parameters = model.parameters

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        log_masses = np.log(lexicon.masses)
        for texts in iter_text_slices(batches, SLICE_BYTES):
            symbols, offsets, counts, unlisted = lexicon.encode(texts)
            log_probs = network.log_probabilities(
                parameters, network.contexts(symbols), symbols
            )
            log_rates = (log_probs - log_masses[symbols]) / math.log(10)
            fields = {
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64),
                "log_counts": np.add.reduceat(np.log10(counts + 1), offsets[:-1]),
                "log_rates": np.add.reduceat(log_rates, offsets[:-1]),
                "unlisted": pc.binary_join(unlisted.cast(pa.list_(pa.string())), " "),
            }
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "n_tokens long, n_known long, log_counts double, log_rates double, unlisted string"
    return arrow_udf(score, schema)("text")
