"""Tokenizer loading, and splitting of text into chunks that a byte-level BPE encodes independently.

A byte-level BPE never merges a non-whitespace character with the whitespace after it. Encoding a
text is therefore equivalent to concatenating the encodings of its chunks, each a run of whitespace
plus the following word. Chunks repeat heavily, so each distinct chunk is processed only once.
"""

from __future__ import annotations

import json
import os
import re
from codecs import charmap_decode
from collections.abc import Callable, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from liftline.llm.batches import lengths_to_offsets, to_utf8_bytes
from liftline.sources import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Non-ASCII Unicode whitespace.
_UNICODE_SPACES = "\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B)))
_UNICODE_SPACES += "\u2028\u2029\u202f\u205f\u3000"
WHITE_SPACE = " \t\n\v\f\r" + _UNICODE_SPACES
_UNICODE_SPACE_BYTES_PATTERN = re.compile(
    b"|".join(space.encode() for space in _UNICODE_SPACES)
)

# Up to the end of the Latin blocks, all Unicode versions classify letters and numbers identically.
_LATIN_CHARS = [chr(code) for code in range(0x250)]
_LETTERS = "".join(filter(str.isalpha, _LATIN_CHARS))
_NUMBERS = "".join(filter(str.isnumeric, _LATIN_CHARS))
_NON_LATIN_PATTERN = re.compile(f"[^{_LATIN_CHARS[0]}-{_LATIN_CHARS[-1]}]")

# The byte-level pre-tokenization regex, restricted to Latin text.
_LATIN_PRETOKEN_PATTERN = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+"
    f"| ?[^{WHITE_SPACE}{_LETTERS}{_NUMBERS}]+"
    f"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
)

# The vocabulary maps printable bytes to themselves, and the rest to code points from U+0100 in order.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """The JSON of a tokenizer; by default of ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    A path without a scheme is on the submitting machine. Tasks get the content, not the path.
    """
    path = str(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return files.read_text(
        spark, path if ":/" in path else f"file:{os.path.abspath(path)}"
    )


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Build a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_byte_level_bpe(tokenizer_json: str) -> bool:
    """Return whether a tokenizer is a plain byte-level BPE, which encodes chunks independently."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", ())
    special_tokens = [token["content"] for token in added_tokens]
    boundary_flags = ("single_word", "lstrip", "rstrip")
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(byte in model["vocab"] for byte in _BYTE_TO_UNICODE)
        and not any(
            token.get(flag) for token in added_tokens for flag in boundary_flags
        )
        and set("".join(special_tokens)).isdisjoint(WHITE_SPACE)
        and not any(token in other for token, other in permutations(special_tokens, 2))
    )


class PreTokenizer:
    """Splits a chunk into pre-tokens, as a byte-level tokenizer does before applying BPE merges."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        special_patterns = sorted(
            (re.escape(token.content) for token in added_tokens), key=len, reverse=True
        )
        self.special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._pre_tokenize: Callable = tokenizer.pre_tokenizer.pre_tokenize_str

    def pieces(self, text: str) -> list[str]:
        """Split text into the pre-tokens that bound merges. Special tokens count as plain text."""
        if text.isascii():
            return (
                [text]
                if text.removeprefix(" ").isalpha()
                else _LATIN_PRETOKEN_PATTERN.findall(text)
            )
        if _NON_LATIN_PATTERN.search(text):
            return [text[start:end] for _, (start, end) in self._pre_tokenize(text)]
        return _LATIN_PRETOKEN_PATTERN.findall(text)


def to_byte_level(pretoken: str) -> str:
    """Convert a pre-token to the byte-level alphabet, which has one character per byte."""
    return charmap_decode(pretoken.encode(), None, _BYTE_TO_UNICODE)[0]


def map_chunks(
    texts: pa.Array, lookup: Mapping[str, bytes], dtype: type, in_order: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Map each chunk through ``lookup``, and return the concatenated values and per-text offsets.

    Each distinct chunk is looked up once, in sorted order if ``in_order`` is set.
    """
    encoded = to_utf8_bytes(texts)
    data = b"".join(encoded)
    text_starts = lengths_to_offsets(map(len, encoded))
    chunk_starts = _find_chunk_starts(data, text_starts)
    buffers = [None, pa.py_buffer(chunk_starts), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(
        pa.large_string(), len(chunk_starts) - 1, buffers
    ).dictionary_encode()
    distinct = chunks.dictionary
    indices = chunks.indices
    if in_order:
        order = pc.sort_indices(distinct).cast(pa.int32())
        distinct = distinct.take(order)
        indices = pc.inverse_permutation(order).take(indices)
    chunk_values = list(
        map(lookup.__getitem__, distinct.to_numpy(zero_copy_only=False))
    )
    _, offsets, values = (
        pa.array(chunk_values, pa.large_binary()).take(indices).buffers()
    )
    first_chunks = np.searchsorted(chunk_starts, text_starts)
    text_offsets = (
        np.frombuffer(offsets, np.int64, len(chunk_starts))[first_chunks]
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(values, dtype, text_offsets[-1]), text_offsets


def _find_chunk_starts(data: bytes, text_starts: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of ASCII whitespace following non-whitespace."""
    byte_values = np.frombuffer(data, np.uint8)
    is_ascii_space = (byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13))
    is_non_space = ~is_ascii_space
    is_non_space[
        [match.end() - 1 for match in _UNICODE_SPACE_BYTES_PATTERN.finditer(data)]
    ] = False
    is_start = np.zeros(len(byte_values) + 1, bool)
    is_start[1:-1] = is_ascii_space[1:] & is_non_space[:-1]
    is_start[text_starts] = True
    return np.flatnonzero(is_start)
