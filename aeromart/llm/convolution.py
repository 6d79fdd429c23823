"""A convolutional text classifier (Kim, 2014): hashed word embeddings, filters of several widths, max pooling."""

import re
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from aeromart.llm.training import Adam, sigmoid

EMBEDDING_ROWS, DIMENSIONS = 1 << 20, 8
WIDTHS, FILTERS_PER_WIDTH = (1, 2, 3), 8
STEM_LETTERS = 5
DOCUMENTS_PER_STEP, MIN_STEPS = 32, 100
WORDS_AT_ONCE = 4096

_MAX_FILTER_WIDTH = max(WIDTHS)
# All filters are stored at the maximum width. This masks out positions beyond each filter's actual width.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH) < np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None]
)[:, :, None]
_ASCII_PUNCTUATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
# Latin-1, general and CJK punctuation.
_UNICODE_PUNCTUATION_PATTERN = re.compile(r"[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")


def hashed_words(text: bytes) -> np.ndarray:
    """Hash each word and its stem to embedding indices, ignoring case and punctuation.

    Stems let the model generalize to unseen inflections. The end is padded with index 0, whose embedding stays zero.
    """
    normalized = (
        text.translate(_ASCII_PUNCTUATION_TABLE).decode(errors="replace").casefold()
    )
    words = (
        normalized
        if normalized.isascii()
        else _UNICODE_PUNCTUATION_PATTERN.sub(" ", normalized)
    ).split()
    indices = np.zeros((len(words) + _MAX_FILTER_WIDTH, 2), np.int32)
    for column, keys in enumerate((words, map(itemgetter(slice(STEM_LETTERS)), words))):
        hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(words))
        indices[: len(words), column] = 1 + (hashes + column) % (EMBEDDING_ROWS - 1)
    return indices


@dataclass
class TextCnn:
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, documents: list[np.ndarray], labels: np.ndarray, epochs: int, seed: int
    ) -> "TextCnn":
        """Train on each document's :func:`hashed_words`, minimizing cross-entropy against binary ``labels``.

        Max pooling backpropagates to only one window per filter, which in a long text is rarely the informative
        one early in training. To compensate, the first embedding dimension is initialized to the words' log-odds,
        and every filter starts with a unit weight on it.
        """
        rng = np.random.default_rng(seed)
        filters = rng.normal(0, 0.2, (len(_FILTER_MASK), _MAX_FILTER_WIDTH, DIMENSIONS))
        filters[:, 0, 0] = 1
        embeddings = np.zeros((EMBEDDING_ROWS, DIMENSIONS), np.float32)
        embeddings[:, 0] = _shrunk_log_odds(documents, labels)
        dense_params = [
            filters * _FILTER_MASK,
            np.zeros(len(filters)),
            np.full(len(filters), 1 / len(filters)),
            np.array([-3.0]),
        ]
        dense_params = [param.astype(np.float32) for param in dense_params]
        steps = max(epochs * len(documents) // DOCUMENTS_PER_STEP, MIN_STEPS)
        network = cls(embeddings, *dense_params)
        optimizer = Adam(dense_params, 0.005, steps)
        for _ in range(steps if documents else 0):
            batch_indices = rng.integers(len(documents), size=DOCUMENTS_PER_STEP)
            max_windows = np.stack(
                [network.peaks(documents[index]) for index in batch_indices]
            )
            embedding_grads, *dense_grads = network.gradients(
                max_windows, labels[batch_indices]
            )
            optimizer.step(dense_grads)
            # Unlike Adam, plain SGD updates a word in proportion to its frequency, which avoids overfitting rare words.
            np.subtract.at(
                embeddings, max_windows, 0.1 * embedding_grads[:, :, :, None]
            )
            embeddings[0] = 0
        return network

    def predict(self, documents: list[np.ndarray]) -> np.ndarray:
        return self.forward(np.stack([self.peaks(words) for words in documents]))[-1]

    def peaks(self, words: np.ndarray) -> np.ndarray:
        """Convolve the filters over ``words`` and return the window with the highest activation for each filter."""
        filters = self.filters.reshape(len(self.filters), -1)
        running_max = np.full(len(filters), -np.inf)
        max_positions = np.zeros(len(filters), int)
        for start in range(0, len(words) - _MAX_FILTER_WIDTH + 1, WORDS_AT_ONCE):
            vectors = self._embed(
                words[start : start + WORDS_AT_ONCE + _MAX_FILTER_WIDTH - 1]
            )
            windows = sliding_window_view(
                vectors.ravel(), _MAX_FILTER_WIDTH * DIMENSIONS
            )[::DIMENSIONS]
            activations = filters @ np.ascontiguousarray(windows).T
            chunk_max = activations.max(axis=1)
            max_positions = np.where(
                chunk_max > running_max,
                start + activations.argmax(axis=1),
                max_positions,
            )
            running_max = np.maximum(running_max, chunk_max)
        return words[max_positions[:, None] + np.arange(_MAX_FILTER_WIDTH)]

    def forward(
        self, max_windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word vectors, pooled features and probabilities for a batch of :meth:`peaks` outputs."""
        vectors = self._embed(max_windows)
        pooled = np.maximum(
            (vectors * self.filters).sum(axis=(2, 3)) + self.filter_bias, 0
        )
        return (
            vectors,
            pooled,
            sigmoid((pooled * self.output).sum(axis=1, dtype=float) + self.bias),
        )

    def gradients(
        self, max_windows: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return mean cross-entropy gradients for the windows' word vectors, then for the other fields in order."""
        vectors, pooled, probabilities = self.forward(max_windows)
        logit_grads = ((probabilities - labels) / len(labels)).astype(pooled.dtype)
        activation_grads = (logit_grads[:, None] * self.output * (pooled > 0))[
            :, :, None, None
        ]
        return [
            activation_grads * self.filters,
            (activation_grads * vectors).sum(axis=0) * _FILTER_MASK,
            activation_grads.sum(axis=(0, 2, 3)),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
        ]

    def _embed(self, words: np.ndarray) -> np.ndarray:
        return self.embeddings.take(words[..., 0], axis=0) + self.embeddings.take(
            words[..., 1], axis=0
        )


def _shrunk_log_odds(documents: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return each embedding row's log-odds ratio for label 1, minus two standard errors and clipped at zero."""
    counts = np.ones((2, EMBEDDING_ROWS), np.float32)
    for words, label in zip(documents, labels):
        counts[label, words[:-_MAX_FILTER_WIDTH]] += 1
    totals = (counts - 1).sum(axis=1) + 1
    log_odds = np.log(counts[1] / counts[0]) - np.log(totals[1] / totals[0])
    return np.maximum(log_odds - 2 * np.sqrt((1 / counts).sum(axis=0)), 0) * (
        counts[1] > 2
    )
