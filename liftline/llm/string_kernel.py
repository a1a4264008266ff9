"""A NumPy implementation of the blended-spectrum presence kernel.

The kernel value of two texts is the number of distinct character n-grams they share, over all
orders up to a maximum, divided by the geometric mean of their distinct n-gram counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# A sort key packs the text index into the high bits and the n-gram hash into this many low bits.
_NGRAM_HASH_BITS = np.uint64(44)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Map ASCII digits, punctuation and control characters to spaces: they carry little language signal.
_NON_LETTER_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def hash_ngrams(texts: Sequence[str], max_order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes as one flat array, plus per-text offsets.

    Requires fewer than a million texts. A text with no letters has no n-grams.
    """
    normalised = [_normalise(text) for text in texts]
    code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    prefixes = np.arange(len(texts) + 1, dtype=np.uint64) << _NGRAM_HASH_BITS
    text_keys = np.repeat(prefixes[:-1], [len(text) for text in normalised])
    keys = []
    hashes = np.zeros(len(code_points), np.uint64)
    for shift in range(max_order):
        n_grams = max(len(code_points) - shift, 0)
        hashes = (
            hashes[:n_grams] ^ (hashes[:n_grams] >> np.uint64(29)) ^ code_points[shift:]
        ) * _HASH_MULTIPLIER
        key = text_keys[:n_grams] | hashes >> (np.uint64(64) - _NGRAM_HASH_BITS)
        keys.append(key[text_keys[:n_grams] == text_keys[shift:]])
    sorted_keys = np.sort(np.concatenate(keys))
    distinct = np.concatenate(
        [sorted_keys[:1], sorted_keys[1:][sorted_keys[1:] != sorted_keys[:-1]]]
    )
    return distinct & (
        (np.uint64(1) << _NGRAM_HASH_BITS) - np.uint64(1)
    ), distinct.searchsorted(prefixes)


def _normalise(text: str) -> str:
    if not any(map(str.isalpha, text)):
        return ""
    return f" {b' '.join(text.lower().encode().translate(_NON_LETTER_TO_SPACE).split()).decode()} "


@dataclass(frozen=True)
class NgramVocabulary:
    """The sorted n-gram hashes of the landmarks. No other n-gram can match a landmark."""

    grams: np.ndarray
    max_order: int

    def presence(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised presence vectors as CSR column indices, offsets and row scales."""
        grams, offsets = hash_ngrams(texts, self.max_order)
        columns = self.grams.searchsorted(grams)
        in_vocab = np.flatnonzero(self.grams.take(columns, mode="clip") == grams)
        return (
            columns[in_vocab],
            in_vocab.searchsorted(offsets),
            _inverse_sqrt(np.diff(offsets)),
        )

    def project(self, texts: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' presence matrix by ``matrix``, which has one row per n-gram."""
        columns, offsets, scale = self.presence(texts)
        product = np.zeros((len(texts), matrix.shape[1]))
        non_empty = np.flatnonzero(np.diff(offsets))
        for i, weights in enumerate(matrix.T):
            product[non_empty, i] = np.add.reduceat(
                weights[columns], offsets[non_empty], dtype=float
            )
        return product * scale[:, None]


@dataclass(frozen=True)
class Landmarks:
    """The landmark texts of the Nystroem approximation, as a sparse n-gram-by-landmark matrix.

    This is an inverted index: ``holders[starts[i]:starts[i + 1]]`` is the posting list of landmarks
    that contain n-gram ``i``.
    """

    vocabulary: NgramVocabulary
    starts: np.ndarray
    holders: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], max_order: int) -> Landmarks:
        """Build the index from ``texts``, each of which must contain at least one letter."""
        grams_per_text = [hash_ngrams([text], max_order)[0] for text in texts]
        sizes = np.array([len(hashes) for hashes in grams_per_text])
        all_grams = np.concatenate(grams_per_text)
        grams, doc_freqs = np.unique(all_grams, return_counts=True)
        landmark_ids = np.arange(len(texts), dtype=np.min_scalar_type(len(texts)))
        postings = landmark_ids.repeat(sizes)[all_grams.argsort(kind="stable")]
        starts = np.append(0, doc_freqs.cumsum())
        return cls(
            NgramVocabulary(grams, max_order), starts, postings, _inverse_sqrt(sizes)
        )

    @property
    def nbytes(self) -> int:
        """The size of the sparse matrix in bytes."""
        return self.vocabulary.grams.nbytes + self.starts.nbytes + self.holders.nbytes

    def kernel(self, texts: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with a row per text and a column per landmark."""
        columns, offsets, scale = self.vocabulary.presence(texts)
        shared_counts = np.zeros((len(texts), len(self.scale)))
        for row, (start, end) in enumerate(pairwise(offsets)):
            ends = self.starts[columns[start:end] + 1]
            lengths = ends - self.starts[columns[start:end]]
            positions = (ends - lengths.cumsum()).repeat(lengths) + np.arange(
                lengths.sum()
            )
            shared_counts[row] = np.bincount(
                self.holders.take(positions), minlength=len(self.scale)
            )
        return shared_counts * scale[:, None] * self.scale

    def project(self, texts: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' kernel matrix by ``matrix``, which has one row per landmark."""
        return self.kernel(texts) @ matrix

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients to per-n-gram weights.

        ``NgramVocabulary.project`` with these weights equals ``project(texts, coefficients)``.
        """
        weights = np.empty(
            (len(self.starts) - 1, coefficients.shape[1]), np.float32, "F"
        )
        for i, column in enumerate(coefficients.T):
            weights[:, i] = np.add.reduceat(
                (column * self.scale)[self.holders], self.starts[:-1]
            )
        return weights


def solve_kernel_ridge(
    landmark_kernel: np.ndarray, gram: np.ndarray, moments: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve kernel ridge regression within the span of the landmarks, for all targets at once.

    Given the examples' kernel matrix K and targets Y, ``gram`` is K'K and ``moments`` is K'Y.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    above_cutoff = eigenvalues > 1e-8 * eigenvalues[-1]
    whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    system = whitening.T @ gram @ whitening + penalty * np.eye(above_cutoff.sum())
    return whitening @ np.linalg.solve(system, whitening.T @ moments)


def _inverse_sqrt(sizes: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(sizes, 1))
