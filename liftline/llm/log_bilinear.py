"""A log-bilinear language model over integer token ids, implemented in NumPy.

Each context token has an embedding, and one matrix per position projects these embeddings to a
predicted vector (Mnih and Hinton, 2007). A candidate's score is the dot product of its output
embedding with that vector, plus a bias. Noise-contrastive estimation (NCE) learns these scores
without normalising them (Mnih and Teh, 2012).

For cheap normalisation at inference time, the model uses a class-factored softmax. Tokens are
grouped into classes, which are scored and trained just like tokens. A token's probability is the
product of a softmax over the classes and a softmax within its class.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from liftline.llm.batches import iter_runs

# End-of-text token id. Also pads the context at the start of the next text.
END_SYMBOL = 0

_SCORING_BATCH_SIZE = 16_384


class Weights(NamedTuple):
    """Weight matrices. ``outputs`` has a row per token, then per class; the last column is the bias."""

    inputs: np.ndarray
    mixing: np.ndarray
    outputs: np.ndarray


@dataclass(frozen=True)
class Network:
    """The non-trainable model structure. Parameters are stored separately in one flat array.

    ``frequencies`` is the unigram distribution of the training tokens, used as the NCE noise
    distribution.
    """

    frequencies: np.ndarray
    classes: np.ndarray
    context: int
    width: int

    @classmethod
    def of(
        cls, counts: np.ndarray, n_classes: int, context: int, width: int
    ) -> Network:
        """Build a network, binning tokens by square-root count to minimise expected softmax size."""
        order = np.argsort(-counts, kind="stable")
        sqrt_counts = np.sqrt(counts[order])
        bins = (
            (sqrt_counts.cumsum() - sqrt_counts) * n_classes / sqrt_counts.sum()
        ).astype(int)
        classes = np.unique(bins, return_inverse=True)[1][order.argsort()]
        return cls(counts / counts.sum(), classes.astype(np.uint16), context, width)

    def start(self, rng: np.random.Generator) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution in any context."""
        inputs = rng.normal(0, 0.1, (len(self.classes), self.width))
        mixing = np.tile(np.eye(self.width), (self.context, 1)) / self.context
        outputs = np.pad(self._log_noise()[:, None], ((0, 0), (self.width, 0)))
        return np.concatenate([inputs, mixing, outputs], axis=None, dtype=np.float32)

    def view(self, parameters: np.ndarray) -> Weights:
        """Return the weight matrices as views into the flat ``parameters`` array."""
        offsets = self.width * np.cumsum([len(self.classes), self.context * self.width])
        parts = zip(
            np.split(parameters, offsets), (self.width, self.width, self.width + 1)
        )
        return Weights(*(part.reshape(-1, width) for part, width in parts))

    def contexts(self, token_ids: np.ndarray) -> np.ndarray:
        """Return each token's context window within its own text, most recent token first.

        ``token_ids`` must be a concatenation of complete texts.
        """
        windows = np.full((self.context, len(token_ids)), END_SYMBOL, token_ids.dtype)
        windows[0, 1:] = token_ids[:-1]
        for lag in range(1, self.context):
            windows[lag, 1:] = np.where(
                windows[0, 1:] == END_SYMBOL, END_SYMBOL, windows[lag - 1, :-1]
            )
        return windows.T.copy()

    def log_probabilities(
        self, parameters: np.ndarray, contexts: np.ndarray, token_ids: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each token's normalised probability given its context."""
        weights = self.view(parameters)
        log_probs = np.zeros(len(token_ids))
        class_weights = weights.outputs[len(self.classes) :]
        class_members = [
            np.flatnonzero(self.classes == class_id)
            for class_id in range(len(class_weights))
        ]
        index_in_class = np.zeros(len(self.classes), np.intp)
        for member_ids in class_members:
            index_in_class[member_ids] = np.arange(len(member_ids))
        for start in range(0, len(token_ids), _SCORING_BATCH_SIZE):
            classes = self.classes[token_ids[start : start + _SCORING_BATCH_SIZE]]
            order = classes.argsort(kind="stable")
            rows, classes = start + order, classes[order]
            predicted = _predict(weights, contexts[rows])[1]
            targets = index_in_class[token_ids[rows]]
            batch_log_probs = _log_softmax(class_weights @ predicted.T, classes)
            for run_start, run_end in iter_runs(classes):
                logits = (
                    weights.outputs[class_members[classes[run_start]]]
                    @ predicted[run_start:run_end].T
                )
                batch_log_probs[run_start:run_end] += _log_softmax(
                    logits, targets[run_start:run_end]
                )
            log_probs[rows] = batch_log_probs
        return log_probs

    def _log_noise(self) -> np.ndarray:
        return np.log(
            np.append(self.frequencies, np.bincount(self.classes, self.frequencies))
        )


class Trainer:
    """Trains a copy of the given parameters with noise-contrastive estimation and AdaGrad."""

    def __init__(self, network: Network, parameters: np.ndarray) -> None:
        self.network = network
        self.parameters = parameters.copy()
        self._weights = network.view(self.parameters)
        self._log_noise = network._log_noise().astype(parameters.dtype)
        self._squares = np.ones_like(parameters)

    def step(
        self,
        contexts: np.ndarray,
        token_ids: np.ndarray,
        noise_ids: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Apply one AdaGrad update for a minibatch."""
        gradient = self.gradient(contexts, token_ids, noise_ids)
        self._squares += gradient * gradient
        self.parameters -= learning_rate * gradient / np.sqrt(self._squares)

    def gradient(
        self, contexts: np.ndarray, token_ids: np.ndarray, noise_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE loss for the target tokens and their classes.

        The minibatch is split into equal groups, one per row of ``noise_ids``. Examples in a group
        share their noise samples, so scoring them is one matrix multiplication (Zoph et al., 2016).
        """
        network, weights = self.network, self._weights
        gradient = np.zeros_like(self.parameters)
        weight_grads, (n_groups, n_noise) = network.view(gradient), noise_ids.shape
        context_embeddings, predicted = _predict(weights, contexts)
        grouped = predicted.reshape(n_groups, -1, predicted.shape[1])
        predicted_grad = np.zeros_like(predicted)
        log_noise = self._log_noise + float(np.log(n_noise))
        class_rows = network.classes.astype(np.intp) + len(network.classes)
        for pos_rows, neg_rows in (
            (token_ids, noise_ids),
            (class_rows[token_ids], class_rows[noise_ids]),
        ):
            pos_vectors = weights.outputs.take(pos_rows, axis=0)
            neg_vectors = weights.outputs[neg_rows]
            pos_grad = (
                _sigmoid(
                    np.einsum("ij,ij->i", predicted, pos_vectors) - log_noise[pos_rows]
                )
                - 1
            )
            neg_grad = _sigmoid(grouped @ neg_vectors.mT - log_noise[neg_rows][:, None])
            predicted_grad += pos_grad[:, None] * pos_vectors + (
                neg_grad @ neg_vectors
            ).reshape(predicted_grad.shape)
            _scatter_add_rows(
                weight_grads.outputs, pos_rows, pos_grad[:, None] * predicted
            )
            _scatter_add_rows(weight_grads.outputs, neg_rows, neg_grad.mT @ grouped)
        weight_grads.mixing[:] = context_embeddings.T @ predicted_grad[:, :-1]
        _scatter_add_rows(
            weight_grads.inputs, contexts, predicted_grad[:, :-1] @ weights.mixing.T
        )
        return gradient


def _predict(weights: Weights, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated context embeddings and predicted vectors with a trailing 1 for the bias."""
    context_embeddings = weights.inputs.take(contexts, axis=0).reshape(
        len(contexts), -1
    )
    predicted = np.ones(
        (len(contexts), weights.outputs.shape[1]), context_embeddings.dtype
    )
    np.matmul(context_embeddings, weights.mixing, out=predicted[:, :-1])
    return context_embeddings, predicted


def _log_softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-probability of each column's target row. Overwrites ``logits`` in place."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _scatter_add_rows(
    matrix: np.ndarray, rows: np.ndarray, updates: np.ndarray
) -> None:
    """Add ``updates`` to the given rows in place, accumulating over duplicate indices.

    The ``np.add.at`` fast path only applies to 1-D arrays whose dtypes are the built-in singletons,
    not the equal copies created by unpickling.
    """
    flat_indices = np.arange(matrix.size).reshape(matrix.shape).take(rows, axis=0)
    scalar_type = matrix.dtype.type
    np.add.at(
        matrix.reshape(-1).view(scalar_type),
        flat_indices.ravel(),
        updates.ravel().view(scalar_type),
    )
