"""Shared training utilities for the small NumPy networks: bounded sampling and an optimizer."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from aeromart.llm.batches import select_utf8_texts
from aeromart.llm.corpus import null_to_empty
from aeromart.llm.lookup import join_lookup
from aeromart.storage.scratch import materialize


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int, seed: int
) -> pa.Table:
    """Sample labelled documents within both limits and return their untruncated UTF-8 ``text`` and ``label``.

    Both inputs must have one row per ``doc_id``. Classes are balanced as far as the data allows, and duplicate
    texts count once. The sample depends on the texts and the seed, not on ids, row order or partitioning.
    """
    text = null_to_empty("text")
    hashed_docs = docs.select(
        "doc_id",
        xxhash64(lit(seed), text).alias("lot"),
        octet_length(text).alias("size"),
    )
    candidates = materialize(
        hashed_docs.join(labels.filter(col("label").isNotNull()), "doc_id")
        .groupBy("label", "lot", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    # Estimate each document's rank within its label, so tasks can drop rows far beyond the sample limit locally.
    approx_rank = (col("lot") / 2.0**64 + 0.5) * col("count")
    prefiltered = join_lookup(
        candidates, candidates.groupBy("label").count(), "label"
    ).filter(approx_rank <= 2 * max_documents + 100)
    selected = (
        prefiltered.orderBy(approx_rank, "lot", "label")
        .limit(max_documents)
        .drop("count")
        .toArrow()
    )
    if not len(selected):
        return pa.table({"text": pa.array([], pa.binary()), "label": pa.nulls(0)})
    sample_indices = []
    for index, size in enumerate(selected["size"].to_pylist()):
        if size <= max_bytes:
            max_bytes -= size
            sample_indices.append(index)
    selected = docs.sparkSession.createDataFrame(
        selected.take(pa.array(sample_indices, pa.int64())).drop_columns("size")
    )
    sample = select_utf8_texts(
        join_lookup(docs.select("doc_id", "text"), selected, "doc_id"), "lot", "label"
    ).toArrow()
    return sample.sort_by([("lot", "ascending"), ("label", "ascending")]).select(
        ["text", "label"]
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015). The learning rate decays linearly to zero over ``steps``."""

    def __init__(self, parameters: list[np.ndarray], learning_rate: float, steps: int):
        self.parameters = parameters
        self.rate = learning_rate
        self.steps = steps
        self.taken = 0
        self.moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: list[np.ndarray]) -> None:
        learning_rate = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            self.parameters, gradients, self.moments, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient * gradient - exp_avg_sq)
            param -= (
                learning_rate
                * (exp_avg / (1 - 0.9**self.taken))
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self.taken)) + 1e-8)
            )
