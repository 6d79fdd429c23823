import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from aeromart.llm import queries
from aeromart.llm.bit_slices import find_hamming_pairs
from aeromart.llm.simhash import build_hamming_edges, near_duplicates, build_table_masks
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    run_duckdb_query,
    sample_folder,
    make_dirty_df,
    split_words,
)
from tests.support import collect_sorted_rows


def simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_near_dedup(rows):
    fingerprints = {row[0]: simhash(row[1]) for row in rows}
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*map(fingerprints.get, pair)) <= 4
    ]
    cluster_ids = connected_components(fingerprints, edges)
    return sorted(
        (doc_id, fingerprint, cluster_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )


def make_clustered_fingerprints(seed, size, num_clusters, max_bit_flips):
    rng = random.Random(seed)
    centroids = [rng.getrandbits(64) for _ in range(num_clusters)]
    flipped_bits = [
        rng.sample(range(64), rng.randint(0, max_bit_flips)) for _ in range(size)
    ]
    return [
        rng.choice(centroids) ^ sum(1 << bit for bit in bits) for bits in flipped_bits
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 30])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints(radius, 448, 3, 6)
    bucket_sizes = [1, 63, 64, 2, 190, 128]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    actual = [
        pair
        for batch in find_hamming_pairs(
            np.array(fingerprints, np.uint64), bucket_ends, radius
        )
        for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        (i, j)
        for i, j in combinations(range(448), 2)
        if j < bucket_ends[i]
        and hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]


@pytest.mark.parametrize(("size", "tables"), [(10**3, 5), (10**9, 15), (10**11, 35)])
def test_table_count_scales_with_fingerprint_count_without_missing_pairs(size, tables):
    masks = build_table_masks(size, 4, 2048)
    assert len(masks) == tables
    for bits in combinations(range(50, 64), 4):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_tiling_skewed_buckets_preserves_connected_components(spark, no_broadcast):
    fingerprints = sorted(
        {value - 2**63 for value in make_clustered_fingerprints(0, 900, 2, 6)}
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_rows(
        build_hamming_edges(fingerprints_df, 4, chunk_size=32).distinct()
    )
    brute_force_edges = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 4
    ]
    assert len(edges) < len(brute_force_edges)
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, brute_force_edges
    )


def test_handles_edge_case_and_duplicate_rows(spark):
    actual = [
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in collect_sorted_rows(
            near_duplicates(make_dirty_df(spark, make_edge_case_rows()))
        )
    ]
    assert actual == brute_force_near_dedup(make_edge_case_rows())


def test_sample_corpus_matches_brute_force(spark):
    corpus_dir = sample_folder("sf0.001")
    expected = brute_force_near_dedup(
        [
            (*row.values(),)
            for row in run_duckdb_query(
                corpus_dir, "SELECT doc_id, text FROM documents"
            )
        ]
    )
    assert collect_sorted_rows(queries.near_copies(spark, corpus_dir)) == [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()
