"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)
from xxhash import xxh64_intdigest

from aeromart.llm.batches import map_texts, chunk_ranges
from aeromart.llm.bit_slices import unpack_bits, find_hamming_pairs, pack_bits
from aeromart.llm.corpus import deduplicate_by_doc_id
from aeromart.llm.lookup import join_lookup
from aeromart.operators.graph import connected_components
from aeromart.storage.scratch import materialize, materialize_with_metrics

SHINGLE_SEED = 42
CHUNK_SIZE = 2048
FINGERPRINTS_PER_BATCH = 1 << 15


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    Clusters are the connected components formed by linking fingerprints within Hamming distance ``radius``. The
    search is exact. Each distinct fingerprint is searched once, however many documents share it.

    A text shorter than a shingle forms one shingle, null or empty texts have fingerprint zero, and long texts are
    not truncated. Rows with a null id are dropped, the rest are deduplicated by id, and empty input returns no rows.
    """
    fingerprints = materialize(
        compute_fingerprints(deduplicate_by_doc_id(docs, "text"), shingle_words)
    )
    edges = materialize(build_hamming_edges(fingerprints, radius))
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    components = connected_components(nodes, edges).toDF("fingerprint", "component")
    doc_components = join_lookup(fingerprints, components, "fingerprint", how="left")
    doc_components = doc_components.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    component_stats = doc_components.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("size")
    )
    with_component_ids = join_lookup(
        doc_components,
        component_stats.filter("size > 1").drop("size"),
        "component",
        how="left",
    )
    return with_component_ids.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's 64-bit ``fingerprint``: the bitwise majority of its ASCII-lowercased shingles' XXH64 hashes."""
    return map_texts(
        docs,
        lambda texts: [[_compute_simhash(text, shingle_words) for text in texts]],
        "fingerprint long",
    )


def build_hamming_edges(
    fingerprints: DataFrame, radius: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connected components as all pairs within ``radius``.

    Fingerprints within ``radius`` share a bucket in at least one hash table. To handle skew, buckets larger than
    ``chunk_size`` are split into chunks and each pair of chunks is compared as a separate tile, so no task holds
    an oversized bucket. Each tile emits a spanning forest instead of all its matching pairs.
    """
    distinct_fingerprints, metrics = materialize_with_metrics(
        fingerprints.select("fingerprint").distinct(), size=count("*")
    )
    fingerprint = col("fingerprint")
    masks = build_table_masks(metrics["size"], radius, chunk_size)
    buckets = [
        xxhash64(lit(table), fingerprint.bitwiseAND(mask))
        for table, mask in enumerate(masks)
    ]
    entries = distinct_fingerprints.select(
        fingerprint, explode(array(*buckets)).alias("bucket")
    )
    oversized_buckets = (
        entries.groupBy("bucket")
        .agg(ceil(count("*") / chunk_size).alias("chunks"))
        .filter("chunks > 1")
    )
    n_chunks = coalesce("chunks", lit(1))
    chunk_id = pmod(xxhash64(fingerprint), n_chunks)
    tiles = (
        join_lookup(entries, oversized_buckets, "bucket", how="left")
        .withColumn("other", explode(sequence(lit(0), n_chunks - 1)))
        .filter((col("other") != chunk_id) | (n_chunks == 1))
        .groupBy("bucket", least(chunk_id, "other"), greatest(chunk_id, "other"))
        .agg(sort_array(collect_list(fingerprint)).alias("members"))
        .filter(size("members") > 1)
    )
    return tiles.select("members").mapInArrow(
        partial(_find_spanning_edges, radius=radius), "src long, dst long"
    )


def build_table_masks(n_fingerprints: int, radius: int, chunk_size: int) -> list[int]:
    """Build bit masks such that two fingerprints within ``radius`` match under at least one (Manku et al., 2007).

    The bits are partitioned into blocks, of which at most ``radius`` can differ. More blocks mean more tables but
    far smaller buckets; the block count is chosen to minimize the estimated cost for ``n_fingerprints``.
    """

    def estimate_cost(n_blocks: int) -> float:
        bucket_size = n_fingerprints / 2 ** (64 * (n_blocks - radius) / n_blocks)
        return comb(n_blocks, radius) * (chunk_size + bucket_size)

    if not 0 <= radius < 64:
        raise ValueError("the radius must be between 0 and 63 bits")
    n_blocks = min(range(radius + 1, 65), key=estimate_cost)
    mask_bits = [
        np.isin(np.arange(64) % n_blocks, key_blocks)
        for key_blocks in combinations(range(n_blocks), n_blocks - radius)
    ]
    return pack_bits(np.array(mask_bits)).view(np.int64).ravel().tolist()


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = unpack_bits(hashes).sum(axis=0, dtype=np.uint32)
    return pack_bits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _find_spanning_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_sizes = batch["members"].value_lengths().to_numpy()
        for start, stop in chunk_ranges(tile_sizes, FINGERPRINTS_PER_BATCH):
            members = batch["members"][start:stop].flatten().to_numpy()
            tile_ends = np.repeat(
                np.cumsum(tile_sizes[start:stop]), tile_sizes[start:stop]
            )
            roots = np.arange(len(members))
            for left, right in find_hamming_pairs(
                members.view(np.uint64), tile_ends, radius
            ):
                roots = _union_pairs(roots, left, right)
            is_non_root = members != members[roots]
            yield pa.record_batch(
                {"src": members[is_non_root], "dst": members[roots[is_non_root]]}
            )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (``left``, ``right``) pair in a union-find forest and return every element's root."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
