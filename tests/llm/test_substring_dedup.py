import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aeromart.llm import substring_dedup
from aeromart.llm.substring_dedup import (
    NAME_BASE,
    remove_repeated_spans,
    rolling_hashes,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    make_dirty_df,
    split_words,
)
from tests.support import collect_sorted_rows, settings


def brute_force_substring_dedup(rows, window):
    words_by_id = {row[0]: split_words(row[1]) for row in rows}
    ngrams_by_id = {
        i: [
            tuple(words_by_id[i][start : start + window])
            for start in range(len(words_by_id[i]) - window + 1)
        ]
        for i in words_by_id
    }
    ngram_counts = Counter(
        ngram for ngrams in ngrams_by_id.values() for ngram in ngrams
    )
    for doc_id, words in sorted(words_by_id.items()):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams_by_id[doc_id])
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )


@pytest.mark.parametrize("length", [0, 2, 4, 5, 40])
def test_rolling_hashes_match_direct_polynomial_evaluation(length):
    tokens = np.random.default_rng(0).integers(0, 2**64, length, np.uint64)
    expected = [
        sum(
            int(token) * NAME_BASE ** (4 - offset)
            for offset, token in enumerate(tokens[start : start + 5])
        )
        % 2**64
        for start in range(length - 4)
    ]
    assert rolling_hashes(tokens, 5, NAME_BASE).tolist() == expected


def test_handles_edge_case_and_duplicate_rows(spark):
    result_df = remove_repeated_spans(make_dirty_df(spark, make_edge_case_rows()), 35)
    assert collect_sorted_rows(result_df.drop("spans")) == list(
        brute_force_substring_dedup(make_edge_case_rows(), 35)
    )


@pytest.mark.parametrize("window", [1, 6])
def test_removes_dense_overlapping_duplicates_across_batches_and_partitions(
    spark, no_broadcast, window
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(30))) for _ in range(200)]
    rows = [
        (n, f"{text} w{n}" + " x y z" * 3 * (n % 2)) for n, text in enumerate(texts)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = remove_repeated_spans(documents(spark, rows).repartition(3), window)
        assert collect_sorted_rows(result_df.drop("spans")) == list(
            brute_force_substring_dedup(rows, window)
        )


def test_adjacent_windows_merge_into_one_span(spark):
    actual = collect_by_id(
        remove_repeated_spans(
            documents(spark, [(1, "a b c d e f x a b c"), (2, "d e f")]), 3
        )
    )
    assert [tuple(span) for span in actual[1].spans] == [(0, 6), (7, 10)] and actual[
        1
    ].text == "x"


def test_preserves_extreme_doc_ids_and_large_offsets(spark):
    start_offsets = {
        -(2**63): 0,
        -129: 32_767,
        -1: 32_768,
        128: 65_535,
        255: 65_536,
        2**63 - 1: 100_000,
    }
    rows = [
        (
            doc_id,
            " ".join([*(f"{doc_id}:{position}" for position in range(start)), "a b c"]),
        )
        for doc_id, start in start_offsets.items()
    ]
    spans_df = substring_dedup.find_repeated_spans(documents(spark, rows), 3)
    assert collect_sorted_rows(spans_df) == [
        (doc_id, start, start + 3) for doc_id, start in start_offsets.items()
    ]


def test_task_emits_frequent_window_hash_only_twice():
    batch = pa.record_batch(
        {"doc_id": range(50), "text": [generate_text(0, 5).encode()] * 50}
    )
    packed_table = pa.Table.from_batches(
        substring_dedup._pack_window_hashes([batch] * 4, window=5, buckets=8)
    )
    hashes = packed_table["hash"].combine_chunks().flatten().to_numpy()
    assert (len(hashes), np.count_nonzero(hashes)) == (200, 2)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()
