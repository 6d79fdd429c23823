"""Corpus table helpers and conventions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from aeromart.storage.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Word delimiters, matching the whitespace that ``bytes.split`` splits on.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(base_dir).rstrip('/')}/{name}.parquet")


def deduplicate_by_doc_id(docs: DataFrame, *columns: str) -> DataFrame:
    """Return ``doc_id`` and ``columns`` with one row per id, for operators whose output is keyed by document id.

    Rows with a null id are dropped. Among duplicates, the row that sorts last is kept, so non-null text is preferred
    over null. Only duplicate rows are aggregated, so a few duplicate ids do not cause a shuffle of all texts.
    """
    docs = docs.select("doc_id", *columns).filter(col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if not duplicate_ids.count():
        return docs
    duplicate_ids = materialize(duplicate_ids)
    deduped = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(struct(*columns)).alias("row"))
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").union(
        materialize(deduped.select("doc_id", "row.*"))
    )


def null_to_empty(column: str) -> Column:
    return coalesce(col(column), lit(""))


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
