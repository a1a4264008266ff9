"""Exact corpus word counts, and an in-memory lexicon of frequent words that is sent to every task.

Text is split on ASCII whitespace, with A-Z lowercased. The full count table grows with the corpus
and stays distributed. Tasks receive a bounded list of the most frequent words, which resolves most
lookups locally and keeps hot keys out of the join that resolves the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from liftline.functions.expressions import named_columns
from liftline.llm.batches import get_string_buffers, iter_text_slices
from liftline.llm.log_bilinear import END_SYMBOL
from liftline.runtime import collect_bounded, collect_columns

SLICE_BYTES = 5 << 20

# Longer words are excluded from the lexicon, which also bounds its size in bytes.
MAX_LISTED_BYTES = 64

# Key for counting the end-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class TokenBatch(NamedTuple):
    """Concatenated symbol ids for a batch of texts, each terminated by ``END_SYMBOL``.

    ``bounds`` holds the text offsets. ``counts`` holds each token's training count, or 0 if it is
    not in the lexicon. ``unlisted`` holds each text's out-of-lexicon words.
    """

    symbols: np.ndarray
    bounds: np.ndarray
    counts: np.ndarray
    unlisted: pa.Array


@dataclass(frozen=True)
class Lexicon:
    """Frequent words and their counts: the end-of-text token first, then by descending count.

    The first ``n_own`` entries have dedicated symbols. Every other word, in the lexicon or not, is
    hashed by its last three bytes into one of ``n_endings`` shared suffix buckets. ``masses`` holds
    each symbol's add-one smoothed count, which for a shared symbol includes one unknown word.
    """

    words: pa.Array
    counts: np.ndarray
    n_own: int
    n_endings: int
    masses: np.ndarray
    n_tokens: int
    n_distinct: int

    def encode(self, texts: pa.Array) -> TokenBatch:
        """Encode texts as symbol ids. The input must not contain nulls."""
        words, offsets = _split(texts)
        # Index 0 never matches a word, so it doubles as the out-of-lexicon sentinel.
        word_ids = pc.index_in(words, self.words).fill_null(0).to_numpy()
        in_lexicon = word_ids > 0
        suffix_symbols = self.n_own + _suffix_buckets(words, self.n_endings)
        symbols = np.where(
            in_lexicon & (word_ids < self.n_own), word_ids, suffix_symbols
        ).astype(np.uint16)
        missing_indices = np.flatnonzero(~in_lexicon)
        return TokenBatch(
            np.insert(symbols, offsets[1:], END_SYMBOL),
            offsets + np.arange(len(offsets)),
            np.insert(self.counts[word_ids] * in_lexicon, offsets[1:], self.counts[0]),
            pa.LargeListArray.from_arrays(
                missing_indices.searchsorted(offsets), words.take(missing_indices)
            ),
        )


def count_words(docs: DataFrame, n_endings: int) -> DataFrame:
    """Return each distinct ``word`` with its suffix bucket (``ending``) and ``count``.

    The end-of-text token has ``ending`` -1.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_slices(
            (batch["text"] for batch in batches), SLICE_BYTES
        ):
            words, counts = pc.value_counts(_split(texts)[0]).flatten()
            columns = {
                "word": pa.concat_arrays(
                    [words.cast(pa.string()), pa.array([END_TOKEN])]
                ),
                "ending": np.append(_suffix_buckets(words, n_endings), -1).astype(
                    np.int32
                ),
                "count": np.append(counts.to_numpy(), len(texts)),
            }
            yield pa.record_batch(columns)

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word string, ending int, count long"
    )
    return partial_counts.groupBy("word", "ending").agg(
        *named_columns(count="sum(count)")
    )


def build_lexicon(
    counts: DataFrame, n_listed: int, n_own: int, n_endings: int
) -> Lexicon:
    """Build a lexicon from the materialized output of ``count_words``."""
    totals_df = counts.groupBy("ending").agg(
        *named_columns(n_tokens="sum(count)", n_distinct="count(*)")
    )
    totals = collect_columns(totals_df, "endings", n_endings + 1)
    is_end = totals["ending"] < 0
    top_words = _most_frequent_words(counts, n_listed)
    word_column = top_words["word"].cast(pa.large_string())
    words = pa.concat_arrays(
        [pa.array([END_TOKEN], word_column.type), *word_column.chunks]
    )
    word_counts = np.append(
        totals["n_tokens"][is_end].sum(), top_words["count"].to_numpy()
    )
    word_masses = word_counts[:n_own] + 1
    suffix_masses = np.ones(n_endings, np.int64)
    suffix_masses[totals["ending"][~is_end]] += (
        totals["n_tokens"] + totals["n_distinct"]
    )[~is_end]
    np.subtract.at(
        suffix_masses,
        _suffix_buckets(words[1 : len(word_masses)], n_endings),
        word_masses[1:],
    )
    corpus_totals = (int(totals[name].sum()) for name in ("n_tokens", "n_distinct"))
    return Lexicon(
        words,
        word_counts,
        len(word_masses),
        n_endings,
        np.append(word_masses, suffix_masses),
        *corpus_totals,
    )


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` top words, using a histogram cutoff to avoid a global sort."""
    bin_expr = "floor(16 * log2(count))"
    eligible_df = counts.filter(f"octet_length(word) BETWEEN 1 AND {MAX_LISTED_BYTES}")
    histogram_df = eligible_df.groupBy(*named_columns(band=bin_expr)).agg(
        *named_columns(n_words="count(*)")
    )
    bins = sorted(
        collect_bounded(histogram_df, "bands of counts", 16 * 64), reverse=True
    )
    running_totals = accumulate(row.n_words for row in bins)
    cutoff_bin = next(
        (row.band for row, total in zip(bins, running_totals) if total > limit), -1
    )
    top_words = (
        eligible_df.filter(f"{bin_expr} > {cutoff_bin}")
        .select("word", "count")
        .toArrow()
    )
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts, returning a flat array of words and each text's offset into it."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.large_string())))
    data, token_offsets = get_string_buffers(tokens.flatten())
    # Drop the empty tokens produced by leading or trailing whitespace.
    nonempty_indices = np.flatnonzero(np.diff(token_offsets))
    word_offsets = pa.py_buffer(np.append(token_offsets[nonempty_indices], len(data)))
    words = pa.LargeStringArray.from_buffers(
        len(nonempty_indices), word_offsets, pa.py_buffer(data)
    )
    return words, nonempty_indices.searchsorted(tokens.offsets.to_numpy())


def _suffix_buckets(words: pa.Array, n_endings: int) -> np.ndarray:
    data, offsets = get_string_buffers(words)
    lengths = np.diff(offsets)
    suffixes = np.zeros(len(words), np.uint32)
    for i in (1, 2, 3):
        suffixes = suffixes << 8 | data.take(offsets[1:] - i, mode="clip") * (
            lengths >= i
        )
    return (suffixes * _HASH_MULTIPLIER >> 16) * n_endings >> 16
