"""Detect benchmark contamination in documents using only built-in Spark functions.

1. Texts are tokenized into hashed word shingles, weighted by inverse item frequency. Document
   shingles are filtered to those in the benchmark, so texts are read once and never shuffled.
2. Every match must contain at least one of the item's rarest shingles. Around each of those, a
   window of the item's size slides over a segment of the document. Its SimHash uses only shingles
   that occur in items of that size, since any others would only add noise.
3. Fingerprints are split into blocks. Two within the Hamming radius must nearly agree in one block,
   so an equi-join on blocks finds every item within the radius of a window. Items are indexed in
   small buckets (``shelf``), and a segment's rare shingles determine which buckets to probe.
4. Each candidate is verified by its exact similarity: the fraction of the item's shingle weight,
   including repeats, contained in the segment's best window.

Windows are never materialized. Their fingerprints and similarities are running sums, so the cost is
linear in text length even for repetitive text, and a long text is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct, xxhash64

from liftline.functions.expressions import (
    with_columns,
    named_columns,
    over,
    text_literal,
)
from liftline.functions.numbers import ceil_div
from liftline.llm.frames import (
    broadcast_if_small,
    document_key,
    is_broadcastable,
    split_by_keys,
    materialize_for_join,
    unique_column_name,
)
from liftline.operators.combine import bloom_semi_join
from liftline.runtime import materialize
from liftline.schema import require_columns

# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Chinese.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{FF66}-\x{FF9F}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}"
)

# Documents are split into pages of this many shingles. A segment is a whole number of pages.
PAGE_SHINGLES = 1_024

# Similarity upper bounds use fixed-point integers at this scale, so sums have no rounding error.
_FIXED_POINT_SCALE = 1 << 32


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Words are case-insensitive matches of ``word_pattern``: by default, runs of letters and digits,
    or single characters in scripts without spaces. A verbatim copy always has Hamming distance
    zero. A copy that retains only 80% of an item is 9 bits away on average, and within the default
    radius 99% of the time. Each index bucket holds about ``shelf_items`` items of the same size.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    n_blocks: int = 6
    word_pattern: str = (
        rf"[A-Z[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[\p{{L}}\p{{N}}]\p{{M}}*"
    )
    shelf_items: int = 32

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.shelf_items) < 1
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the similarity must lie in (0, 1]"
            )
        if self.radius < 0 or not 2 <= self.n_blocks <= 64:
            raise ValueError(
                "the radius must not be negative, and there must be 2 to 64 blocks"
            )

    @property
    def blocks(self) -> list[range]:
        """The bit positions of each block."""
        boundaries = (
            64 * block_index // self.n_blocks
            for block_index in range(self.n_blocks + 1)
        )
        return [range(*bounds) for bounds in pairwise(boundaries)]

    @property
    def block_radius(self) -> int:
        """Fingerprints within the radius differ by at most this many bits in at least one block."""
        return self.radius // self.n_blocks

    @property
    def span(self) -> str:
        """SQL expression for the number of shingles in a window of ``size`` words."""
        return f"greatest(size - {self.shingle_words - 1}, 1)"

    @property
    def stretch(self) -> str:
        """SQL expression for the segment length: the number of windows that start in one segment."""
        return f"({PAGE_SHINGLES} * {ceil_div(self.span, PAGE_SHINGLES)})"


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``similarity`` and ``first_word`` per document-item match.

    The last two describe the best window, with ties going to the earliest. Texts are never
    truncated. An item shorter than a shingle is treated as one shingle, so it matches wherever it
    appears in full, even if it is a single common word. Documents and items with null text or no
    words match nothing. Null ids are preserved, duplicate rows are reported once, and other columns
    are ignored.
    """
    matches = _find_matches(docs, benchmark, config)
    return matches.select("doc.doc_id", "item_id", "similarity", "first_word")


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` from ``find_benchmark_matches``, and their
    maximum ``similarity``, which is 0 if nothing matches. Duplicate rows get the same result.
    """
    key_col = unique_column_name(docs, "key")
    summary_col = unique_column_name(docs, "found")
    summary = struct(
        *named_columns(ids="array_sort(collect_set(item_id))", best="max(similarity)")
    )
    per_doc = (
        _find_matches(docs, benchmark, config)
        .groupBy("doc")
        .agg(summary)
        .toDF(key_col, summary_col)
    )
    joined = docs.withColumn(key_col, document_key()).join(
        materialize_for_join(per_doc), key_col, "left"
    )
    return with_columns(
        joined,
        contaminated=f"{summary_col} IS NOT NULL",
        item_ids=f"coalesce({summary_col}.ids, array())",
        similarity=f"coalesce({summary_col}.best, 0)",
    ).drop(key_col, summary_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_matches``, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    contaminated_keys = materialize(
        _find_matches(docs, benchmark, config).select("doc").distinct().toDF(key_col)
    )
    keyed = docs.withColumn(key_col, document_key())
    if is_broadcastable(contaminated_keys.count()):
        return keyed.join(broadcast(contaminated_keys), key_col, "anti").drop(key_col)
    candidates, clean = split_by_keys(keyed, contaminated_keys)
    return clean.unionByName(candidates.join(contaminated_keys, key_col, "anti")).drop(
        key_col
    )


def hamming_join(
    windows: DataFrame,
    items: DataFrame,
    n_items: int,
    config: MatchConfig,
    on: Sequence[str] = ("size",),
) -> DataFrame:
    """Join windows to items with equal ``on`` columns within the Hamming radius, once per pair.

    Windows need a ``fingerprint`` column, and the ``n_items`` items an ``item_fingerprint``. Each
    window probes every value obtained by flipping up to ``block_radius`` bits in one of its blocks.
    """
    masks = [_long_literal(sum(1 << bit for bit in block)) for block in config.blocks]
    flip_masks = [
        [
            _long_literal(sum(1 << bit for bit in bits))
            for n_bits in range(config.block_radius + 1)
            for bits in combinations(block, n_bits)
        ]
        for block in config.blocks
    ]
    explode_blocks = f"posexplode(array({', '.join(masks)})) AS (block, mask)"
    flip_table = ", ".join(f"array({', '.join(row)})" for row in flip_masks)
    probes = (
        windows.selectExpr("*", explode_blocks)
        .selectExpr("*", f"explode(array({flip_table})[block]) AS flip")
        .selectExpr(*windows.columns, "block", "(fingerprint & mask) ^ flip AS bits")
    )
    index = items.selectExpr("*", explode_blocks).selectExpr(
        "*", "item_fingerprint & mask AS bits"
    )
    diff_bits = "(fingerprint ^ item_fingerprint)"
    first_matching_block = " ".join(
        f"WHEN bit_count({diff_bits} & {mask}) <= {config.block_radius} THEN {block_index}"
        for block_index, mask in enumerate(masks)
    )
    return (
        probes.join(
            broadcast_if_small(index, n_items * len(masks)), [*on, "block", "bits"]
        )
        .filter(f"bit_count({diff_bits}) <= {config.radius}")
        .filter(f"block = CASE {first_matching_block} END")
        .drop("block", "mask", "bits")
    )


def build_item_shingles(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per distinct item text and shingle ``hash``, with ``weight`` and count ``n``.

    Weights are inverse item frequencies in integer thousandths, so their sums do not depend on
    order. Each ``item`` has a ``size`` in words, an ``item_weight`` and a bucket (``shelf``).
    ``is_key`` flags its rarest shingles, just enough that the rest cannot reach ``min_similarity``.
    """
    texts = benchmark.select(xxhash64("text").alias("item"), "text").distinct()
    items = materialize(with_columns(_words(texts, "item", config), size="size(words)"))
    n_buckets = ceil_div("count(*)", config.shelf_items)
    bucket_counts = items.groupBy("size").agg(*named_columns(n_shelves=n_buckets))
    positions = f"explode(sequence(0, {config.span} - 1)) AS position"
    exploded = items.filter("size > 0").selectExpr("*", positions)
    shingles = exploded.groupBy(
        "item", "size", *named_columns(hash=_shingle_hash(config.shingle_words))
    )
    shingle_counts = shingles.agg(*named_columns(n="count(*)"))
    weight = f"ceil(1000 * ln(1 + {items.count()} / count(*)))"
    weighted = shingle_counts.join(
        shingle_counts.groupBy("hash").agg(*named_columns(weight=weight)), "hash"
    )
    cumulative_weight = f"sum(n * weight) {over(['item'], 'weight, hash')}"
    return weighted.join(bucket_counts, "size").selectExpr(
        *weighted.columns,
        "pmod(item, n_shelves) AS shelf",
        f"sum(n * weight) {over(['item'])} AS item_weight",
        f"{cumulative_weight} / item_weight >= {config.min_similarity}D AS is_key",
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    require_columns(docs, ["doc_id", "text"], "the documents")
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    items = materialize(build_item_shingles(benchmark, config))
    n_shingles, n_items, widths = items.selectExpr(
        "count(*)",
        "count(DISTINCT item)",
        f"collect_set(least(size, {config.shingle_words}))",
    ).first()
    maybe_broadcast = partial(broadcast_if_small, n_rows=n_shingles)

    shingles = _document_shingles(docs, widths or [config.shingle_words], config)
    if not is_broadcastable(n_shingles):
        # Prefilter with a Bloom filter of the benchmark shingles so that few rows are shuffled.
        shingles = bloom_semi_join(shingles, items.select("hash"))
    hits = materialize(
        shingles.join(maybe_broadcast(items.select("hash")), "hash", "semi").distinct()
    )

    fingerprint = _simhash(lambda vote: f"sum(n * weight * {vote})")
    index = items.groupBy("item", "size", "shelf").agg(
        *named_columns(item_fingerprint=fingerprint)
    )
    windows = _candidate_fingerprints(hits, items, maybe_broadcast, config)
    candidates = hamming_join(windows, index, n_items, config, on=["size", "shelf"])

    pairs = candidates.select("doc", "size", "start", "item").distinct()
    item_weights = items.selectExpr(
        "item", "hash", "n", "weight AS part", "item_weight AS whole"
    )
    shared_shingles = _join_hits_to_spans(pairs, hits, config).join(
        maybe_broadcast(item_weights), ["item", "hash"]
    )
    verified = _score_sliding_windows(shared_shingles, pairs.columns, config).groupBy(
        "doc", "item"
    )
    best_windows = verified.agg(
        *named_columns(best="max(struct(similarity, -position AS earliness))")
    )
    item_ids = benchmark.select(xxhash64("text").alias("item"), "item_id").distinct()
    per_id = best_windows.join(materialize_for_join(item_ids), "item").groupBy(
        "doc", "item_id"
    )
    return per_id.agg(
        *named_columns(
            similarity="max(best).similarity", first_word="-max(best).earliness"
        )
    )


def _candidate_fingerprints(
    hits: DataFrame, items: DataFrame, maybe_broadcast: Callable, config: MatchConfig
) -> DataFrame:
    """Return each segment's distinct candidate window fingerprints, once per bucket to probe.

    A window is a candidate if an upper bound on its similarity reaches the threshold. The bound
    gives each shingle the highest relative weight and count it has in any item of that size.
    """
    key_shingles = items.filter("is_key").select("hash", "size", "shelf").distinct()
    start_bounds = (f"greatest(position - {config.span} + 1, 0)", "position")
    starts = ", ".join(
        f"{bound} DIV {config.stretch} * {config.stretch}" for bound in start_bounds
    )
    key_hits = with_columns(
        hits.join(maybe_broadcast(key_shingles), "hash"),
        start=f"explode(array({starts}))",
    )
    segment_cols = ["doc", "size", "start"]
    buckets = materialize(key_hits.select(*segment_cols, "shelf").distinct())
    upper_bounds = items.groupBy("hash", "size", "weight").agg(
        *named_columns(
            n="max(n)",
            part=f"1 + floor({_FIXED_POINT_SCALE} * max(weight / item_weight))",
            whole=_FIXED_POINT_SCALE,
        )
    )
    segment_hits = _join_hits_to_spans(
        buckets.select(*segment_cols).distinct(), hits, config
    )
    fingerprint = _simhash(lambda vote: _window_sum(f"weight * {vote}", segment_cols))
    windows = _score_sliding_windows(
        segment_hits.join(maybe_broadcast(upper_bounds), ["hash", "size"]),
        segment_cols,
        config,
        fingerprint,
    )
    fingerprints = windows.selectExpr(*segment_cols, "figure AS fingerprint").distinct()
    return fingerprints.join(buckets.hint("merge"), segment_cols)


def _join_hits_to_spans(
    segments: DataFrame, hits: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join each segment to every hit that falls within one of its windows."""
    last_position = f"start + {config.stretch} + {config.span} - 2"
    pages = f"explode(sequence(start DIV {PAGE_SHINGLES}, ({last_position}) DIV {PAGE_SHINGLES}))"
    paged_hits = with_columns(hits, page=f"position DIV {PAGE_SHINGLES}").hint("merge")
    return (
        with_columns(segments, page=pages)
        .join(paged_hits, ["doc", "page"])
        .filter(f"position <= {last_position}")
    )


def _score_sliding_windows(
    rows: DataFrame,
    partition_cols: Sequence[str],
    config: MatchConfig,
    figure: str = "0",
) -> DataFrame:
    """Return the windows, identified by start ``position``, that meet the ``similarity`` threshold.

    Similarity is ``sum(part) / whole`` over a window's shingles, each counted at most ``n`` times.
    An occurrence therefore enters the sum once the window includes it and has moved past the n-th
    previous occurrence. Only windows that start at a shingle are scored, since any other window's
    shingles are a subset of the next such window's. ``figure`` is the SQL expression for an extra
    output column, built from ``_window_sum`` terms.
    """
    occurrence_window = over([*partition_cols, "hash"], "position")
    numbered = with_columns(
        rows.repartition(*partition_cols), nth=f"row_number() {occurrence_window}"
    )
    meets_threshold = f"similarity >= {config.min_similarity}D"
    upper_bound = f"sum(IF(nth <= n, part, 0)) {over(partition_cols)} / whole"
    candidates = with_columns(numbered, similarity=upper_bound).filter(meets_threshold)
    nth_previous_position = (
        f"lag(position) {over([*partition_cols, 'hash', 'nth % n'], 'position')}"
    )
    intervals = with_columns(
        candidates,
        entry=f"greatest({nth_previous_position}, position - {config.span}) + 1",
    )
    events = intervals.selectExpr(
        "*", "stack(2, entry, 1, position, -1) AS (moment, change)"
    )
    scored = with_columns(
        events,
        similarity=f"{_window_sum('part', partition_cols)} / whole",
        figure=figure,
    )
    return scored.filter(
        f"change < 0 AND position < start + {config.stretch} AND {meets_threshold}"
    )


def _window_sum(term: str, partition_cols: Sequence[str]) -> str:
    """Build SQL for ``_score_sliding_windows`` that sums a window just before its first shingle exits."""
    frame_spec = (
        "ORDER BY moment, change DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return f"sum(change * {term}) OVER (PARTITION BY {', '.join(partition_cols)} {frame_spec})"


def _document_shingles(
    docs: DataFrame, widths: Sequence[int], config: MatchConfig
) -> DataFrame:
    """Return one row per shingle of each width, with its ``doc``, start ``position`` and ``hash``."""
    words = _words(docs.select(document_key().alias("doc"), "text"), "doc", config)
    last_position = f"size(words) - {min(widths)}"
    exploded = with_columns(
        words,
        position=f"explode(IF({last_position} >= 0, sequence(0, {last_position}), NULL))",
    )
    hashes = ", ".join(map(_shingle_hash, sorted(widths)))
    hash_expr = f"explode(array({hashes}))" if len(widths) > 1 else hashes
    return exploded.selectExpr("doc", "position", f"{hash_expr} AS hash")


def _words(texts: DataFrame, key: str, config: MatchConfig) -> DataFrame:
    # Use upper case because, unlike lower case, it normalizes a sharp s and SS to the same form.
    words = f"regexp_extract_all(upper(text), {text_literal(config.word_pattern)}, 0)"
    # A generator prevents the optimizer from inlining, and thus repeating, the tokenization.
    return texts.selectExpr(key, f"explode_outer(array({words})) AS words")


def _shingle_hash(width: int) -> str:
    """Build SQL that hashes up to ``width`` elements of ``words``, starting at ``position``."""
    return f"xxhash64({', '.join(f'get(words, position + {offset})' for offset in range(width))})"


def _simhash(total: Callable[[str], str]) -> str:
    """Build SimHash SQL, setting each bit whose ``total`` of ``hash`` votes (1 or -1) is positive."""
    votes = (total(f"(2 * getbit(hash, {bit}) - 1)") for bit in range(64))
    bits = f"transform(array({', '.join(votes)}), (v, bit) -> IF(v > 0, shiftleft(1L, bit), 0L))"
    return f"aggregate({bits}, 0L, (others, bit) -> others | bit)"


def _long_literal(bits: int) -> str:
    """Format a 64-bit pattern as a signed SQL long literal."""
    return f"{bits - (1 << 64) if bits >> 63 else bits}L"
