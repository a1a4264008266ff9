"""Count the byte-level BPE tokens in every prefix of a text using dynamic programming.

A tokenization is valid if and only if every pair of adjacent tokens is compatible, meaning that
their concatenation encodes back to the same two tokens (Berglund and van der Merwe, "Formalizing
BPE tokenization", 2023). Of all tokens that are suffixes of a given prefix, exactly one is therefore
compatible with the last token of the remaining shorter prefix, and the token count is that shorter
prefix's count plus one. No prefix needs to be re-encoded.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from itertools import accumulate, compress, count
from operator import ne, sub

from liftline.llm.batches import BoundedCache
from liftline.llm.vocabulary import (
    WHITE_SPACE,
    PreTokenizer,
    is_byte_level_bpe,
    to_byte_level,
)

_WHITESPACE_RUN_PATTERN = re.compile(f"[{WHITE_SPACE}]{{2,}}")

# The pre-tokenizer splits these contractions in two when their last letter is missing.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


class MergeTable:
    """The reachable merges of a BPE tokenizer and the tokens they produce."""

    def __init__(self, tokenizer_json: str) -> None:
        if not is_byte_level_bpe(tokenizer_json):
            raise ValueError(
                "prefix counts need a byte-level BPE tokenizer without normalisation"
            )
        model = json.loads(tokenizer_json)["model"]
        self._ranks: dict[tuple[str, str], int] = {}
        # Maps each token to (merge rank, left, right). Single bytes are base tokens with rank -1.
        self.origins = {byte: (-1, "", "") for byte in model["vocab"] if len(byte) == 1}
        seen_tokens = set(self.origins)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in seen_tokens or right not in seen_tokens:
                raise ValueError(
                    "prefix counts need each merge to come after those of its parts"
                )
            seen_tokens.add(left + right)
            if (
                left in self.origins
                and right in self.origins
                and self.stay_apart(left, right)
            ):
                self._ranks[left, right] = rank
                self.origins[left + right] = (rank, left, right)
        self.beginnings = {
            token[:end] for token in self.origins for end in range(len(token) + 1)
        }

    def stay_apart(self, left: str, right: str) -> bool:
        """Return whether the concatenation of two tokens encodes back to the same two tokens.

        Undoes their merges in reverse rank order. The tokens are incompatible if, at any step, the
        pair at the boundary has a merge that takes priority over the one just undone.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self.origins[left]
            right_rank, right_prefix, _ = self.origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


class PrefixCounter:
    """Maps a chunk to its ``steps``: the token count delta per code point, as 16-bit integers.

    Lookups are fastest in sorted order, where consecutive chunks share most of the DP table.
    """

    def __init__(self, merges: MergeTable, pre_tokenizer: PreTokenizer) -> None:
        self._merges = merges
        self._splitter = pre_tokenizer
        self._stay_apart = BoundedCache(
            lambda pair: merges.stay_apart(*pair.split(" ")), 300_000
        )
        self.steps = BoundedCache(self._chunk_steps)
        # DP table for the most recent piece. For each prefix, it stores the last token, the token
        # count, and the earliest start offset of a token that could extend past the prefix.
        self._spelled = ""
        self._last = [""]
        self._counts = [0]
        self._earliest = [0]

    def _chunk_steps(self, chunk: str) -> bytes:
        """Return count deltas. A special token counts as plain text until complete, then as one token."""
        if not self._splitter.special.search(chunk):
            return self._text_steps(chunk)
        *parts, trailing_text = self._splitter.special.split(chunk)
        deltas = []
        for leading_text, special_token in zip(parts[::2], parts[1::2]):
            counts = _counts(self._text_steps(leading_text + special_token[:-1]))
            deltas.append(
                _encode_count_deltas([*counts, counts[len(leading_text)] + 1])
            )
        return b"".join(deltas) + self._text_steps(trailing_text)

    def _text_steps(self, text: str) -> bytes:
        pieces = self._splitter.pieces(text)
        if len(pieces) == 1:
            return _encode_count_deltas(self._piece_counts(text))
        deltas = b"".join(map(self.steps.__getitem__, pieces))
        if not _WHITESPACE_RUN_PATTERN.search(text):
            return deltas
        # The last character of a whitespace run is only split off when more text follows it.
        counts = _counts(deltas)
        for run in _WHITESPACE_RUN_PATTERN.finditer(text):
            counts[run.end()] = counts[run.start()] + _counts(self.steps[run[0]])[-1]
        return _encode_count_deltas(counts)

    def _piece_counts(self, piece: str) -> list[int]:
        """Return the token count of each prefix of a piece, starting with the empty prefix."""
        counts = self._byte_counts(to_byte_level(piece))
        if piece in _LONG_CONTRACTIONS:
            return [0, 1, 2, counts[-1]]
        if piece.isascii():
            return counts
        return [
            counts[end]
            for end in accumulate(map(len, map(str.encode, piece)), initial=0)
        ]

    def _byte_counts(self, byte_text: str) -> list[int]:
        """Fill the DP table, reusing entries for the prefix shared with the previous piece."""
        vocab = self._merges.origins
        token_prefixes = self._merges.beginnings
        last_tokens = self._last
        counts = self._counts
        min_starts = self._earliest
        is_compatible = self._stay_apart
        n_reused = next(
            compress(count(1), map(ne, f"{byte_text} ", f"{self._spelled}\n"))
        )
        del last_tokens[n_reused:], counts[n_reused:], min_starts[n_reused:]
        self._spelled, min_start = byte_text, min_starts[-1]
        for end in range(n_reused, len(byte_text) + 1):
            while (token := byte_text[min_start:end]) not in token_prefixes:
                min_start += 1
            start = min_start
            while token not in vocab or (
                start and not is_compatible[f"{last_tokens[start]} {token}"]
            ):
                start += 1
                token = token[1:]
            last_tokens.append(token)
            counts.append(counts[start] + 1)
            min_starts.append(min_start)
        return counts


def _encode_count_deltas(counts: list[int]) -> bytes:
    return array("h", map(sub, counts[1:], counts)).tobytes()


def _counts(deltas: bytes) -> list[int]:
    return list(accumulate(array("h", deltas), initial=0))
