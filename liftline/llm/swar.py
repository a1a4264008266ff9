"""Count and locate UTF-8 words, characters and lines with SWAR (SIMD within a register).

Bytes are processed eight at a time as little-endian 64-bit words. Arithmetic that never carries
between bytes sets the top bit of every byte that ends a text unit. Cumulative population counts
then support rank (the number of units before an offset), and a binary search over those counts
supports select (the offset after a given unit).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_ONES = np.uint64(0x0101010101010101)
_TOP_BITS = 0x80 * _ONES
_LOW_BITS = 0x7F * _ONES


def word_ends(words: np.ndarray) -> np.ndarray:
    """Return a mask of the non-whitespace bytes that are followed by ASCII whitespace."""
    is_space = _mask_bytes_in_range(words, 0x09, 0x0D) | _mask_bytes_in_range(
        words, 0x20, 0x20
    )
    return ~is_space & _next_byte_mask(is_space)


def character_ends(words: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not followed by a UTF-8 continuation byte."""
    return ~_next_byte_mask(words & ~(words << 1)) & _TOP_BITS


def line_ends(words: np.ndarray) -> np.ndarray:
    """Return a mask of the line feed bytes."""
    return _mask_bytes_in_range(words, 0x0A, 0x0A)


def to_uint64_words(data: np.ndarray) -> np.ndarray:
    """Convert bytes to 64-bit words, zero-padded so that the end offset also falls in a word."""
    return np.pad(data, (0, 8 - len(data) % 8)).view("<u8")


class UnitIndex:
    """A rank/select index over the units of texts concatenated in ``words``, split at ``bounds``.

    A unit ends at every byte flagged by ``mask_fn``, and at the last byte of each text.
    """

    def __init__(
        self,
        words: np.ndarray,
        bounds: np.ndarray,
        mask_fn: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        self._marks = mask_fn(words)
        last_bytes = bounds[bounds > 0] - 1
        np.bitwise_or.at(
            self._marks, last_bytes >> 3, 0x80 << _bit_offset_in_word(last_bytes)
        )
        self._before = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.bitwise_count(self._marks), dtype=np.int64, out=self._before[1:])

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of units that end before each byte offset."""
        preceding_bits = self._marks[offsets >> 3] & (
            (1 << _bit_offset_in_word(offsets)) - 1
        )
        return self._before[offsets >> 3] + np.bitwise_count(preceding_bits)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the exclusive end offset, in bytes, of the unit at each 1-based rank."""
        word_index = self._before.searchsorted(ranks) - 1
        rank_in_word = (ranks - self._before[word_index]).astype(np.uint64)
        # The multiplication leaves an inclusive prefix sum of the mask bits in each byte.
        prefix_sums = (self._marks[word_index] >> 7) * _ONES
        reached_rank = ((prefix_sums | _TOP_BITS) - rank_in_word * _ONES) & _TOP_BITS
        return 8 * word_index + 9 - np.bitwise_count(reached_rank)


def _mask_bytes_in_range(words: np.ndarray, min_byte: int, max_byte: int) -> np.ndarray:
    """Return a mask of the bytes in an inclusive ASCII range.

    Each addition carries into a byte's top bit only if that byte reaches the threshold.
    """
    low = words & _LOW_BITS
    return (
        (low + (0x80 - min_byte) * _ONES)
        & ~(low + (0x7F - max_byte) * _ONES)
        & ~words
        & _TOP_BITS
    )


def _next_byte_mask(mask: np.ndarray) -> np.ndarray:
    shifted = mask >> 8
    shifted[:-1] |= mask[1:] << 56
    return shifted


def _bit_offset_in_word(offsets: np.ndarray) -> np.ndarray:
    return (8 * (offsets & 7)).astype(np.uint64)
