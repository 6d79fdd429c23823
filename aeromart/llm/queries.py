"""Run each operator with its production settings on a directory containing ``documents`` and ``labels``."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2, size

from aeromart.llm import pieces
from aeromart.llm.corpus import null_to_empty, read_table
from aeromart.llm.exact_dedup import exact_duplicates, lower_ascii
from aeromart.llm.host_rules import apply_host_rules
from aeromart.llm.kneser_ney import KneserNey
from aeromart.llm.language_id import fit_language_model, identify_languages
from aeromart.llm.lookup import join_lookup
from aeromart.llm.mixing import Mix, mix_sources
from aeromart.llm.perplexity import classify_quality
from aeromart.llm.simhash import near_duplicates
from aeromart.llm.substring_dedup import remove_repeated_spans
from aeromart.llm.toxicity import detect_toxicity

TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
REPEAT_WINDOW = 35
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
MAX_SOURCES = 100_000
PIECE_MODEL = "piece_bpe_32k.model"


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it against both a fixed and a per-language threshold.

    Labels for a quarter of the documents are held out for evaluation.
    """
    train_labels = read_table(spark, source_dir, "labels").filter(~held_out())
    scored = detect_toxicity(
        read_table(spark, source_dir, "documents"), train_labels, TOXICITY_THRESHOLD
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted,
        "lang",
        "threshold",
        "flagged",
    )


def perplexity_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag, using a model fitted on documents labelled high quality."""
    return classify_quality_from_labels(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "labels"),
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, ignoring ASCII case. The largest id in each group is kept."""
    return find_exact_duplicates(read_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the three quarters that are not held out."""
    docs = read_table(spark, source_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = near_duplicates(
        read_table(spark, source_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    vocabulary = load_piece_vocabulary()
    docs = read_table(spark, source_dir, "documents").withColumn(
        "text_sha256", sha2(null_to_empty("text"), 256)
    )
    decoded = pieces.decode(
        pieces.encode(docs, vocabulary, carried=("doc_id", "text_sha256")), vocabulary
    )
    round_trip = sha2("text", 256) == col("text_sha256")
    return decoded.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix 1.5 times the corpus size, capped at two epochs."""
    mix = plan_mix(read_table(spark, source_dir, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether both it and its host pass. Uses ``source`` as the host."""
    rule_results = apply_host_rules(
        read_table(spark, source_dir, "documents"), col("source")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return rule_results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host", "host_failure_rate"
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words substring deduplication removes per document, and a hash of the remaining text."""
    cleaned = remove_repeated_spans(
        read_table(spark, source_dir, "documents"), REPEAT_WINDOW
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def held_out() -> Column:
    """Return a predicate for the quarter of documents excluded from toxicity and language ID training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def classify_quality_from_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify ``docs``, fitting the model and thresholds on those whose ``quality`` label is 1."""
    trusted_ids = labels.filter("quality = 1").select("doc_id").distinct()
    trusted = join_lookup(
        docs.select("doc_id", "text", "lang"), trusted_ids, "doc_id", how="left_semi"
    )
    return classify_quality(docs, KneserNey.fit(trusted), trusted=trusted)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    return exact_duplicates(docs, normalize=lower_ascii, keep=F.max)


def plan_mix(docs: DataFrame) -> Mix:
    """Plan a mix, assigning ``SOURCE_WEIGHTS`` round-robin to the sources sorted by name, nulls last.

    The weights config needs one entry per source, so more than ``MAX_SOURCES`` sources raises ``ValueError``.
    """
    sources = [
        source for (source,) in docs.select("source").distinct().take(MAX_SOURCES + 1)
    ]
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"a mix has at most {MAX_SOURCES} sources; merge small ones first"
        )
    sources.sort(key=lambda source: (source is None, source))
    return mix_sources(
        docs, dict(zip(sources, cycle(SOURCE_WEIGHTS))), MIX_SCALE, MAX_EPOCHS
    )


def load_piece_vocabulary(tokenizer_dir: str | None = None) -> pieces.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return pieces.load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
