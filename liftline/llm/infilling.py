"""Fill-in-the-middle (FIM): move the middle of a text to its end so a model learns to infill.

Each text is split at two points derived from a hash of its id. The ``psm`` format emits prefix,
suffix and middle, each preceded by its sentinel, while ``spm`` puts the suffix first (Bavarian et
al., "Efficient Training of Language Models to Fill in the Middle", 2022). Tasks compute the split
points over a whole Arrow buffer at once and return three integers per text. Texts are never
tokenised into separate units or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    left,
    lit,
    substr,
    substring_index,
    when,
)

from liftline.llm import swar
from liftline.llm.batches import (
    get_string_buffers,
    limit_arrow_batch_size,
    slice_by_bytes,
)
from liftline.llm.frames import unique_column_name
from liftline.schema import SEED, require_columns

PLAIN, PSM, SPM = "plain", "psm", "spm"

# A word includes its leading whitespace, and a line includes its line feed. Any remainder at the
# end of a text counts as one more unit.
UNIT_MARKERS = {
    "word": swar.word_ends,
    "character": swar.character_ends,
    "line": swar.line_ends,
}

SLICE_BYTES = 1 << 20

_SEGMENT_ORDERS = {
    PSM: ("prefix", "suffix", "middle"),
    SPM: ("suffix", "prefix", "middle"),
}
_SPLIT_FIELDS = ("n_units", "prefix_chars", "middle_chars")


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``fim_pct`` percent of texts are transformed, ``spm_pct`` percent of those as SPM."""

    fim_pct: int = 50
    spm_pct: int = 80
    unit: str = "word"
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (0 <= self.fim_pct <= 100 and 0 <= self.spm_pct <= 100):
            raise ValueError("percentages must lie between 0 and 100")
        if self.unit not in UNIT_MARKERS:
            raise ValueError(f"the unit must be one of: {', '.join(UNIT_MARKERS)}")
        tokens = self.sentinels.values()
        token_suffixes = {
            token[start:] for token in tokens for start in range(1, len(token))
        }
        has_overlap = any(
            token.startswith(suffix)
            for token, suffix in product(tokens, token_suffixes)
        )
        if has_overlap or any(
            token in other for token, other in permutations(tokens, 2)
        ):
            raise ValueError(
                "sentinels must not overlap, or a text could not be restored"
            )

    @property
    def sentinels(self) -> dict[str, str]:
        """The sentinel token that precedes each segment, keyed by segment name."""
        return {"prefix": self.prefix, "suffix": self.suffix, "middle": self.middle}


def with_infilling(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the transformed ``fim_text``.

    The SHA-256 of the seed and ``doc_id`` supplies four pseudorandom values: two split points at
    unit boundaries, whether to apply FIM, and the format. Equal split points give an empty middle.
    A text that is not sampled, is empty or contains a sentinel stays ``plain``, with null lengths.
    A null text or id is treated as empty. Texts are split without chunking or truncation, and
    duplicate rows get the same result.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    limit_arrow_batch_size(docs.sparkSession)
    digest_col = unique_column_name(docs, "digest")
    splits_col = unique_column_name(docs, "cuts")
    text = expr("coalesce(text, '')")
    random_values = [
        expr(f"bigint(conv(substr({digest_col}, {8 * n + 1}, 8), 16, 10))")
        for n in range(4)
    ]
    is_plain = (text == "") | (random_values[2] % 100 >= config.fim_pct)
    for sentinel in config.sentinels.values():
        is_plain |= text.contains(sentinel)
    form = (
        when(is_plain, PLAIN)
        .when(random_values[3] % 100 < config.spm_pct, SPM)
        .otherwise(PSM)
    )
    split_udf = arrow_udf(
        _make_splitter(UNIT_MARKERS[config.unit]),
        ", ".join(f"{c} long" for c in _SPLIT_FIELDS),
    )
    digest = expr(f"sha2('{config.seed}:' || coalesce(string(doc_id), ''), 256)")
    with_digest = docs.withColumn(digest_col, digest)
    with_splits = with_digest.withColumns(
        {splits_col: split_udf(text, *random_values[:2]), "form": form}
    )

    n_units, prefix_chars, middle_chars = (
        col(splits_col)[name] for name in _SPLIT_FIELDS
    )
    segments = {
        "prefix": left(text, prefix_chars),
        "middle": substr(text, prefix_chars + 1, middle_chars),
        "suffix": substr(text, prefix_chars + middle_chars + 1),
    }
    tagged_segments = {
        name: concat(lit(config.sentinels[name]), segments[name]) for name in segments
    }
    output_columns = {
        "n_units": n_units,
        "prefix_chars": when(col("form") != PLAIN, prefix_chars),
        "middle_chars": when(col("form") != PLAIN, middle_chars),
        "fim_text": _switch_on_form(
            text, lambda order: concat(*map(tagged_segments.get, order))
        ),
    }
    return with_splits.withColumns(output_columns).drop(digest_col, splits_col)


def restore_text(config: InfillingConfig = InfillingConfig()) -> Column:
    """Reconstruct the original text using only the ``fim_text`` and ``form`` columns."""

    def reassemble(order: tuple[str, ...]) -> Column:
        first, second, third = map(config.sentinels.get, order)
        head = substring_index("fim_text", third, 1)
        segments = {
            order[0]: substr(
                substring_index("fim_text", second, 1), lit(len(first) + 1)
            ),
            order[1]: substring_index(head, second, -1),
            order[2]: substring_index("fim_text", third, -1),
        }
        return concat(segments["prefix"], segments["middle"], segments["suffix"])

    return _switch_on_form(col("fim_text"), reassemble)


def _switch_on_form(
    plain_text: Column, build_text: Callable[[tuple[str, ...]], Column]
) -> Column:
    psm_case = when(col("form") == PSM, build_text(_SEGMENT_ORDERS[PSM]))
    return psm_case.when(
        col("form") == SPM, build_text(_SEGMENT_ORDERS[SPM])
    ).otherwise(plain_text)


def _make_splitter(mark_unit_ends: Callable[[np.ndarray], np.ndarray]) -> Callable:
    """Build the UDF body that maps batches of texts and two random values to ``_SPLIT_FIELDS``."""

    def compute_splits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, *random_columns in batches:
            random_values = np.array([column.to_numpy() for column in random_columns])
            for start, end in slice_by_bytes(texts, SLICE_BYTES):
                data, bounds = get_string_buffers(texts[start:end])
                words = swar.to_uint64_words(data)
                unit_index = swar.UnitIndex(words, bounds, mark_unit_ends)
                unit_offsets = unit_index.rank(bounds)
                n_units = np.diff(unit_offsets)
                split_points = np.sort(
                    random_values[:, start:end] % (n_units + 1), axis=0
                )
                byte_offsets = np.tile(bounds[:-1], (3, 1))
                byte_offsets[1:][split_points > 0] = unit_index.select(
                    (unit_offsets[:-1] + split_points)[split_points > 0]
                )
                char_offsets = swar.UnitIndex(words, bounds, swar.character_ends).rank(
                    byte_offsets
                )
                yield pa.StructArray.from_arrays(
                    [n_units, *np.diff(char_offsets, axis=0)], _SPLIT_FIELDS
                )

    return compute_splits
