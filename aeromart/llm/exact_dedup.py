"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    sha2,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from aeromart.llm.corpus import deduplicate_by_doc_id, null_to_empty
from aeromart.llm.lookup import join_lookup
from aeromart.storage.scratch import materialize

DUPLICATES_PER_SALT = 32


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses the built-in ``lower``, which is equivalent there and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lambda text: text,
    keep: Callable[[str], Column] = F.min,
    hash_bytes: int = 16,
) -> DataFrame:
    """Return each ``doc_id`` with ``keep_id``, ``group_size``, ``kept`` and its normalized text's ``text_sha256``.

    Among documents with identical normalized text, the smallest id is kept, or the largest with ``keep=F.max``.
    The content hash is the first ``hash_bytes`` bytes of the digest and only selects candidate groups. Candidates
    are verified byte for byte, so the result does not depend on the hash length. Texts with a unique hash are
    never compared.

    Null text is treated as empty, and texts are compared without truncation. Rows with a null id are dropped,
    rows with the same id count once, and empty input returns no rows.
    """
    docs = deduplicate_by_doc_id(docs, "text")
    text = normalize(null_to_empty("text"))
    digests = materialize(docs.select("doc_id", sha2(text, 256).alias("text_sha256")))
    hashed = digests.select(
        "doc_id",
        unhex(substring("text_sha256", 1, 2 * hash_bytes)).alias("content_hash"),
    )
    candidates = join_lookup(
        docs, _find_duplicate_groups(hashed, keep, "content_hash"), "doc_id"
    ).withColumn("text", text)
    duplicates = _find_duplicate_groups(
        materialize(_compare_with_representative(candidates)),
        keep,
        "leader",
        "other_text",
    )
    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _find_duplicate_groups(
    rows: DataFrame, keep: Callable[[str], Column], *key: str
) -> DataFrame:
    """Return the documents with a duplicate ``key``, each with its group's size and representative id."""
    groups = rows.groupBy(*key).agg(
        keep("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return join_lookup(rows, groups.filter("group_size > 1"), *key).select(
        "doc_id", "keep_id", "group_size"
    )


def _compare_with_representative(candidates: DataFrame) -> DataFrame:
    """Return each candidate's representative as ``leader``, with ``other_text`` set only on a hash collision.

    Groups are salted into small buckets to avoid skew, and the representative's text is replicated to each bucket.
    """
    is_representative = col("doc_id") == col("keep_id")
    n_salts = ceil(col("group_size") / DUPLICATES_PER_SALT)
    doc_salt = pmod(xxhash64("doc_id"), n_salts)
    target_salts = when(is_representative, sequence(lit(0), n_salts - 1)).otherwise(
        array(doc_salt)
    )
    window = (
        Window.partitionBy("keep_id", "salt")
        .orderBy(is_representative.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    text_bytes = col("text").cast("binary")
    return (
        candidates.withColumn("salt", explode(target_salts))
        .withColumn("text", text_bytes)
        .withColumn(
            "other_text", when(col("text") != first("text").over(window), col("text"))
        )
        .filter(col("salt") == doc_salt)
        .select("doc_id", col("keep_id").alias("leader"), "other_text")
    )
