"""Exact token counts of texts and of all their prefixes.

``with_prefix_tokens`` stores the counts. Every question about truncation or budgets is then a
lookup in that array, by built-in functions and without the tokenizer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    element_at,
    get,
    least,
    left,
    lit,
    nullifzero,
    reverse,
    size,
    transform,
)

from liftline.llm.batches import (
    limit_arrow_batch_size,
    cache_per_worker,
    iter_text_slices,
)
from liftline.llm.prefix_bpe import MergeTable, PrefixCounter
from liftline.llm.vocabulary import (
    PreTokenizer,
    load_tokenizer,
    map_chunks,
    read_tokenizer,
)
from liftline.schema import require_columns

SLICE_BYTES = 5 << 20


def with_prefix_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``prefix_tokens``, whose entry i counts the first i code points' tokens.

    Each entry is what the tokenizer, a byte-level BPE, gives for that prefix on its own, with no
    token added. A special token's string counts as that token. Texts count whole, however long, and
    a null one as empty, which has the single entry 0. Each row is counted on its own, so repeated
    rows get the same counts and nulls in other columns do not matter.
    """
    require_columns(docs, ["text"], "the documents")
    limit_arrow_batch_size(docs.sparkSession)
    definition = read_tokenizer(docs.sparkSession, tokenizer_path)
    merges = MergeTable(definition)
    counter = cache_per_worker(
        docs.sparkSession,
        lambda: PrefixCounter(merges, PreTokenizer(load_tokenizer(definition))),
    )

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, SLICE_BYTES):
            steps, bounds = map_chunks(texts, counter().steps, np.int16, in_order=True)
            starts = bounds + np.arange(len(bounds))
            running = np.insert(steps, bounds[:-1], 0).cumsum(dtype=np.int32)
            running -= np.repeat(running[starts[:-1]], np.diff(starts))
            yield pa.ListArray.from_arrays(starts.astype(np.int32), running)

    counted = docs.withColumn("prefix_tokens", arrow_udf(count, "array<int>")("text"))
    return counted.withColumn("n_tokens", element_at("prefix_tokens", -1).cast("long"))


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """The tokens in the first ``n_chars`` code points, or in the whole text if it is shorter."""
    return get(
        "prefix_tokens", least(lit(n_chars), size("prefix_tokens") - 1).cast("int")
    )


def chars_within_budget(budget: Column | int) -> Column:
    """The code points in the longest prefix of at most ``budget`` tokens; null if that is negative.

    Counts can fall as a word is completed, so this is the last prefix that fits, not the one before
    the first that does not.
    """
    fits = transform("prefix_tokens", lambda count: count <= budget)
    return size("prefix_tokens") - nullifzero(array_position(reverse(fits), True))


def truncate_to_budget(budget: Column | int) -> Column:
    """The longest prefix of the text that has at most ``budget`` tokens."""
    return left("text", chars_within_budget(budget).cast("int"))
