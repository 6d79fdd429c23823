"""Language identification: a recurrent network classifies each byte, and probabilities are averaged per document."""

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame

from aeromart.llm.batches import map_texts
from aeromart.llm.corpus import deduplicate_by_doc_id
from aeromart.llm.recurrent import PADDING, ByteGru
from aeromart.llm.training import Adam, sample_training_data

UNDETERMINED = "und"

WINDOW_BYTES = 64
WINDOWS_PER_STEP = 64
WINDOWS_PER_BATCH = 1536

_LETTER_PATTERN = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteGru

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over its bytes."""
        windows, text_indices = _split_into_windows(texts)
        # Pad to full batches: matrix products round differently at the edge of a partial batch, which would make
        # a score depend on the text's position in the batch.
        n_padding = -len(windows) % WINDOWS_PER_BATCH
        windows = np.pad(windows, ((0, n_padding), (0, 0)), constant_values=PADDING)
        text_indices = np.pad(text_indices, (0, n_padding))
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows) if self.languages else 0, WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            np.add.at(
                totals,
                text_indices[batch],
                self.network.label(np.ascontiguousarray(windows[batch].T))
                .sum(axis=0)
                .T,
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def fit_language_model(
    docs: DataFrame,
    hidden_size: int = 8,
    steps: int = 400,
    max_documents: int = 4000,
    max_bytes: int = 16_000_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, on a sample capped at ``max_documents`` and ``max_bytes``.

    Languages are sampled uniformly during training. Rows missing an id, language or text are ignored, and rows are
    deduplicated by id. ``hidden_size`` is the state size per direction; increase it and ``steps`` for many or
    closely related languages.
    """
    docs = deduplicate_by_doc_id(docs, "text", "lang").filter("text != ''")
    sample = sample_training_data(
        docs, docs.selectExpr("doc_id", "lang AS label"), max_documents, max_bytes, seed
    )
    sample = sample.sort_by("label")
    languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)
    windows, text_indices = _split_into_windows(sample["text"].to_pylist())
    label_offsets = np.searchsorted(labels[text_indices], np.arange(len(languages) + 1))
    rng = np.random.default_rng(seed)
    network = ByteGru.random(hidden_size, len(languages), rng)
    optimizer = Adam(network.parameters(), 0.05, steps)
    for _ in range(steps if len(languages) > 1 else 0):
        batch_labels = rng.integers(len(languages), size=WINDOWS_PER_STEP)
        batch_indices = rng.integers(
            label_offsets[batch_labels], label_offsets[batch_labels + 1]
        )
        optimizer.step(network.gradients(windows[batch_indices].T, batch_labels))
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred``, its ``score`` and all ``probabilities``.

    Texts are scored window by window without truncation, so the probabilities for a multilingual text approximate
    its language proportions. Text that is null or has no letters is labelled ``und`` with a score of zero, as is
    all text if the model has no languages. Ties go to the language that sorts first. Duplicate rows and rows with
    a null id are labelled like any other.
    """

    def predict_language(
        text: bytes, probabilities: np.ndarray
    ) -> tuple[str, float, list[tuple[str, float]]]:
        if not model.languages or not _LETTER_PATTERN.search(
            text.decode(errors="replace")
        ):
            return UNDETERMINED, 0.0, []
        best = probabilities.argmax()
        return (
            model.languages[best],
            probabilities[best],
            list(zip(model.languages, probabilities.tolist())),
        )

    return map_texts(
        docs,
        lambda texts: zip(*map(predict_language, texts, model.pooled(texts))),
        "lang_pred string, score double, probabilities map<string, double>",
    )


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded windows of ``WINDOW_BYTES``, returning the windows and each one's text index."""
    padded = [text + bytes([PADDING]) * (-len(text) % WINDOW_BYTES) for text in texts]
    text_indices = np.repeat(
        np.arange(len(texts)),
        np.array([len(text) // WINDOW_BYTES for text in padded], int),
    )
    return (
        np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_BYTES),
        text_indices,
    )
