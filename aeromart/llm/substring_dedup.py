"""Substring deduplication: count the Rabin-Karp hashes of all word windows and remove the repeated windows."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lag,
    lead,
    lit,
    shiftleft,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from aeromart.llm.batches import (
    to_list_array,
    concat_aranges,
    iter_text_slices,
    select_utf8_texts,
)
from aeromart.llm.corpus import deduplicate_by_doc_id, get_shuffle_partitions
from aeromart.llm.lookup import join_lookup

# Odd bases of two independent rolling hashes modulo 2^64. One identifies a window, the other selects its bucket.
NAME_BASE = 0x9E3779B97F4A7C15
BUCKET_BASE = 0xD6E8FEB86659FD93

# Sentinel hash for a window that is already known to be a duplicate.
_REPEATS = 0

# In a packed row, ids and offsets differ mostly in their low bits. Stored separately, the high bits compress well.
_LOW_BITS = {"doc_id": 8, "start": 16}
_PACKED_WINDOW_TYPES = {
    "hash": "long",
    "doc_id_high": "long",
    "doc_id_low": "byte",
    "start_high": "int",
    "start_low": "short",
}


def remove_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove repeated spans, returning ``n_words``, ``n_removed``, ``spans`` and the new ``text`` per ``doc_id``.

    A word is removed if it is part of ``window`` consecutive words that also occur at another position, even in the
    same document. All occurrences are removed, including the first. Remaining words are joined by single spaces.

    Null or empty texts have no words, texts shorter than the window keep all words, and long texts are not truncated.
    Rows with a null id are dropped, the rest are deduplicated by id, and empty input returns no rows.
    """
    docs = deduplicate_by_doc_id(docs, "text")
    spans = find_repeated_spans(docs, window).groupBy("doc_id")
    spans = spans.agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    docs_with_spans = join_lookup(docs, spans, "doc_id", how="left").withColumns(
        {"doc_id": col("doc_id").cast("long"), "spans": coalesce("spans", array())}
    )
    schema = "doc_id long, spans array<struct<start: int, stop: int>>, n_words long, n_removed long, text binary"
    cleaned = select_utf8_texts(docs_with_spans, "doc_id", "spans").mapInArrow(
        _remove_spans, schema
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", "spans", col("text").cast("string")
    )


def find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return the maximal word intervals ``[start, stop)`` covered by repeated windows in each ``doc_id``.

    Windows are shuffled once, at about 11 bytes each, packed into one row per bucket and text slice.
    Two different windows collide only if both their 64-bit hash and their bucket match.
    """
    buckets = get_shuffle_partitions(docs)
    # A window's bucket depends on the preceding texts, so a retried task must see them in the same order.
    packed_windows = select_utf8_texts(
        docs.sortWithinPartitions("doc_id"), "doc_id"
    ).mapInArrow(
        partial(_pack_window_hashes, window=window, buckets=buckets),
        ", ".join(
            [
                "bucket int",
                *(
                    f"{name} array<{dtype}>"
                    for name, dtype in _PACKED_WINDOW_TYPES.items()
                ),
            ]
        ),
    )
    repeated = (
        packed_windows.repartitionById(buckets, "bucket")
        .select("bucket", inline(arrays_zip(*_PACKED_WINDOW_TYPES)))
        .select(
            "bucket", "hash", _combine_high_low("doc_id"), _combine_high_low("start")
        )
        .withColumn(
            "occurrences", count("*").over(Window.partitionBy("hash", "bucket"))
        )
        .where((col("occurrences") > 1) | (col("hash") == _REPEATS))
        .select("doc_id", "start")
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    start = col("start")
    is_span_start = coalesce(start - lag(start).over(doc_window) > window, lit(True))
    is_span_end = coalesce(lead(start).over(doc_window) - start > window, lit(True))
    boundaries = repeated.withColumns(
        {"opens": is_span_start, "closes": is_span_end}
    ).where("opens OR closes")
    last_start = when(col("closes"), start).otherwise(lead(start).over(doc_window))
    return (
        boundaries.withColumn("stop", last_start + window)
        .where("opens")
        .select("doc_id", "start", "stop")
    )


def rolling_hashes(tokens: np.ndarray, window: int, base: int) -> np.ndarray:
    """Compute the polynomial hash in ``base``, modulo 2^64, of every window of 64-bit tokens.

    The rolling update is vectorized as a difference of prefix sums.
    """
    powers = np.cumprod(np.full(len(tokens), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(tokens), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.insert(np.cumsum(tokens * inverse_powers), 0, 0)
    return (prefix_sums[window:] - prefix_sums[:-window]) * powers[window - 1 :]


def _pack_window_hashes(
    batches: Iterable[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash the word windows of a partition's texts and pack them by bucket.

    The task that counts a hash needs only two occurrences to detect a duplicate. Further occurrences in this or
    subsequent slices are marked as duplicates here and spread across buckets, so common passages cause no skew.
    """
    repeated_hashes = np.empty(0, np.int64)
    for batch, texts in iter_text_slices(batches):
        words = [text.split() for text in texts]
        tokens = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64
        )
        lengths = np.array([len(doc_words) for doc_words in words])
        window_counts = np.maximum(lengths - window + 1, 0)
        starts = concat_aranges(window_counts)
        positions = np.repeat(np.cumsum(lengths) - lengths, window_counts) + starts
        doc_ids = np.repeat(batch["doc_id"].to_numpy().astype(np.int64), window_counts)
        hashes = rolling_hashes(tokens, window, NAME_BASE)[positions].view(np.int64)
        bucket_hashes = rolling_hashes(tokens, window, BUCKET_BASE)[positions]

        duplicate_indices = np.flatnonzero(pd.Index(hashes).duplicated())
        is_repeat = pd.Index(hashes).isin(repeated_hashes)
        is_repeat[
            duplicate_indices[pd.Index(hashes[duplicate_indices]).duplicated()]
        ] = True
        repeated_hashes = pd.unique(hashes[is_repeat])
        hashes[is_repeat] = _REPEATS
        bucket_hashes[is_repeat] = pd.util.hash_array(doc_ids[is_repeat])

        bucket_ids = ((bucket_hashes >> np.uint64(32)) % np.uint64(buckets)).astype(
            np.min_scalar_type(buckets)
        )
        emit_indices = np.flatnonzero(
            ~_covered_by_neighbours(is_repeat, starts, window)
        )
        order = emit_indices[np.argsort(bucket_ids[emit_indices], kind="stable")]
        used_buckets, sizes = np.unique(
            bucket_ids[emit_indices].astype(np.int32), return_counts=True
        )
        packed = [
            hashes[order],
            *_split_high_low(doc_ids[order], "doc_id"),
            *_split_high_low(starts[order].astype(np.int32), "start"),
        ]
        yield pa.record_batch(
            [used_buckets, *(to_list_array(values, sizes) for values in packed)],
            names=["bucket", *_PACKED_WINDOW_TYPES],
        )


def _split_high_low(values: np.ndarray, name: str) -> tuple[np.ndarray, np.ndarray]:
    return values >> _LOW_BITS[name], values.astype(f"int{_LOW_BITS[name]}")


def _combine_high_low(name: str) -> Column:
    low = col(f"{name}_low").bitwiseAND((1 << _LOW_BITS[name]) - 1)
    return shiftleft(f"{name}_high", _LOW_BITS[name]).bitwiseOR(low).alias(name)


def _covered_by_neighbours(
    is_repeat: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Flag redundant windows in a run of known repeats: the first, last and every ``window``-th cover all words."""
    return (
        is_repeat
        & np.roll(is_repeat, 1)
        & np.roll(is_repeat & (starts > 0), -1)
        & (starts % window > 0)
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches):
        n_words, n_removed, cleaned_texts = [], [], []
        for text, spans in zip(texts, batch["spans"].to_pylist()):
            words = text.split()
            n_words.append(len(words))
            for span in reversed(spans):
                del words[span["start"] : span["stop"]]
            n_removed.append(n_words[-1] - len(words))
            cleaned_texts.append(b" ".join(words))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "spans": batch["spans"],
                "n_words": n_words,
                "n_removed": n_removed,
                "text": cleaned_texts,
            }
        )
