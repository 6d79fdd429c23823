"""Toxicity scoring with a convolutional network and per-language threshold calibration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from aeromart.llm.batches import map_texts
from aeromart.llm.convolution import TextCnn, hashed_words
from aeromart.llm.corpus import deduplicate_by_doc_id
from aeromart.llm.lookup import join_lookup
from aeromart.llm.training import sample_training_data
from aeromart.storage.scratch import materialize

THRESHOLD_STEPS = 100

# Hold out one in this many labelled documents from training, so thresholds are calibrated on unseen data.
CALIBRATION_SHARE = 8


def detect_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    default_threshold: float = 0.5,
    **fit_kwargs: int,
) -> DataFrame:
    """Train on ``labels`` and return ``score``, the ``lang``-specific ``threshold`` and ``flagged`` per ``doc_id``.

    ``labels`` has columns ``doc_id`` and ``toxic``; ``fit_kwargs`` is passed to :func:`fit_toxicity_model`. Scores
    depend only on the text, and a score equal to the threshold is flagged.

    Null texts are scored as empty, and long texts are not truncated. A null language is treated as a separate
    language, null labels are ignored, and nothing is flagged if there are no labels. Rows with a null id are
    dropped, the rest are deduplicated by id, and empty input returns no rows.
    """
    docs = deduplicate_by_doc_id(docs, "text", "lang")
    labels = deduplicate_by_doc_id(labels, "toxic").filter("toxic IS NOT NULL")
    is_holdout = pmod(xxhash64("doc_id"), lit(CALIBRATION_SHARE)) == 0
    scored = materialize(
        score_toxicity(
            docs, fit_toxicity_model(docs, labels.filter(~is_holdout), **fit_kwargs)
        )
    )
    thresholds = calibrate_thresholds(
        scored.join(labels.filter(is_holdout), "doc_id"), default_threshold
    )
    return (
        join_lookup(scored, thresholds, "lang", how="left")
        .fillna({"threshold": default_threshold})
        .withColumn("flagged", col("score") >= col("threshold"))
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    epochs: int = 4,
    max_documents: int = 12_000,
    max_bytes: int = 40_000_000,
    seed: int = 0,
) -> TextCnn:
    """Train on a sample capped at ``max_documents`` and ``max_bytes``. Both inputs must have one row per id."""
    class_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").cast("int").alias("label")
    )
    sample = sample_training_data(docs, class_labels, max_documents, max_bytes, seed)
    documents = [hashed_words(text.as_py()) for text in sample["text"]]
    return TextCnn.fit(documents, sample["label"].to_numpy(), epochs, seed)


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``doc_id``, ``lang`` and a ``score`` in [0, 1] for each row. The model has a fixed size of 32 MB."""
    return map_texts(
        docs,
        lambda texts: [model.predict([*map(hashed_words, texts)])],
        "score double",
        carried=("doc_id", "lang"),
    )


def calibrate_thresholds(
    labelled: DataFrame, default: float, min_per_class: int = 10
) -> DataFrame:
    """Return the ``threshold`` on ``score``, in steps of 0.01, that maximizes F1 for ``toxic`` in each ``lang``.

    Ties are broken by distance to ``default``, then by the lower threshold. Languages with fewer than
    ``min_per_class`` rows in either class are omitted.
    """
    is_toxic = col("toxic").cast("boolean")
    histogram = labelled.groupBy(
        "lang", floor(col("score") * THRESHOLD_STEPS).alias("step")
    ).agg(count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean"))
    flagged = (col("step") >= col("bar")).cast("int")
    candidates = (
        histogram.withColumn("bar", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1))))
        .groupBy("lang", (col("bar") / THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.sum(flagged * col("toxic")).alias("found"),
            F.sum(flagged * col("clean")).alias("wronged"),
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
        )
        .filter(least("toxic", "clean") >= max(min_per_class, 1))
    )
    f1 = 2 * col("found") / (col("found") + col("wronged") + col("toxic"))
    rank_window = Window.partitionBy("lang").orderBy(
        f1.desc(), F.abs(col("threshold") - default), "threshold"
    )
    return (
        candidates.withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .select("lang", "threshold")
    )
