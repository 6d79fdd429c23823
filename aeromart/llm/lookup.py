"""Skew-tolerant lookup joins that attach per-key results to their source rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from aeromart.llm.corpus import get_shuffle_partitions
from aeromart.storage.scratch import materialize_with_metrics

# Measured as serialized JSON. This is about a million ids, or a hash table of a few tens of megabytes.
MAX_BROADCAST_BYTES = 20_000_000

# A bitmap filter of this size takes at most about two million 64-bit words, regardless of the number of ids.
FILTER_BITS = 1 << 27


def join_lookup(
    rows: DataFrame, lookup: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per ``key``. Supports inner, left, semi and anti joins.

    The lookup is materialized to scratch space, and its size determines the join strategy without affecting the
    result. A small lookup is broadcast to avoid shuffling ``rows``. With a large one, hot keys are still spread
    across tasks. Keys are compared with null-safe equality, unless the join key is ``doc_id``.
    """
    size_bytes = F.sum(octet_length(to_json(struct(*lookup.columns))))
    lookup, metrics = materialize_with_metrics(lookup, size=size_bytes, keys=count("*"))
    if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES:
        return _join(rows, broadcast(lookup), key, how)
    if key != ("doc_id",):
        return _salted_join(rows, lookup, key, how)
    return (
        _bitmap_filtered_join(rows, lookup, how)
        if metrics["keys"] < FILTER_BITS / 2
        else _join(rows, lookup, key, how)
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, key: tuple[str, ...], how: str
) -> DataFrame:
    """Join on a salted key, replicating each lookup row only for the salts that occur with its key."""
    salted_rows = rows.withColumn(
        "salt", pmod(xxhash64(*rows.columns), lit(4 * get_shuffle_partitions(rows)))
    )
    salted_lookup = _join(
        salted_rows.select(*key, "salt").distinct(), lookup, key, "inner"
    )
    return _join(salted_rows, salted_lookup, (*key, "salt"), how).drop("salt")


def _bitmap_filtered_join(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join after prefiltering with a bitmap of hashed lookup ids, since documents are expensive to shuffle."""
    bit_index = pmod(xxhash64(col("doc_id").cast("long")), lit(FILTER_BITS))
    word_index = shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    word_bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_offset))
    bitmap = lookup.groupBy(word_index.alias("filter_word")).agg(
        word_bits.alias("filter_bits")
    )
    is_set = (word_index == col("filter_word")) & (
        bit_get("filter_bits", bit_offset) == 1
    )
    joined = docs.join(broadcast(bitmap), is_set, "left_semi").join(
        lookup, "doc_id", how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        docs.join(broadcast(bitmap), is_set, "left_anti"), allowMissingColumns=True
    )


def _join(
    rows: DataFrame, lookup: DataFrame, key: tuple[str, ...], how: str
) -> DataFrame:
    if key == ("doc_id",):
        return rows.join(lookup, "doc_id", how)
    key_aliases = {name: f"lookup_{name}" for name in key}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )
