"""Convert raw documents to training tokens: quality filtering, exact and near deduplication, mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the columns of ``documents`` and ignore any
extra columns. They drop rows with a null ``doc_id``, deduplicate by ``doc_id``, and process texts of any length
without truncation. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from aeromart.llm import pieces, queries
from aeromart.llm.corpus import DOCUMENT_COLUMNS, deduplicate_by_doc_id, read_table
from aeromart.llm.lookup import join_lookup
from aeromart.llm.mixing import mixed_texts
from aeromart.llm.simhash import near_duplicates
from aeromart.storage.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is too high for their language, and those with null or empty text."""
    classified = queries.classify_quality_from_labels(
        docs, read_table(spark, sf_dir, "labels")
    )
    return _exclude_documents(docs, classified.filter("NOT kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return _exclude_documents(
        docs, queries.find_exact_duplicates(docs).filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component of SimHash near-duplicates. Texts with no words match each other."""
    components = near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)
    return _exclude_documents(docs, components.filter("doc_id != component_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights.

    Upsampling adds rows with the same id. Null counts as its own source. Texts with no words are never sampled.
    """
    docs = _select_documents(docs)
    return mixed_texts(docs, queries.plan_mix(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip`` for every row, including duplicates.

    Null text produces no token ids.
    """
    encoded = pieces.encode(docs, queries.load_piece_vocabulary(), verify=True)
    return encoded.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_doc_id(docs, *DOCUMENT_COLUMNS[1:])


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    return join_lookup(
        _select_documents(docs), excluded.select("doc_id"), "doc_id", how="left_anti"
    )
