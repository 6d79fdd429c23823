import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id, xxhash64

from aeromart.llm import lookup as lookups
from aeromart.llm.batches import SLICE_BYTES, map_texts, chunk_ranges, select_utf8_texts
from aeromart.llm.corpus import deduplicate_by_doc_id
from aeromart.llm.lookup import join_lookup
from aeromart.llm.training import sample_training_data
from tests.llm.corpora import documents, generate_text
from tests.support import get_executed_plan, collect_sorted_rows, settings


def test_chunk_ranges_cover_all_items_and_respect_size_limit():
    sizes = np.array([0, 3, 3, 100, 0, 1, 9, 2])
    chunks = list(chunk_ranges(sizes, 5))
    assert [index for start, stop in chunks for index in range(start, stop)] == list(
        range(8)
    )
    assert all(sizes[start : stop - 1].sum() < 5 for start, stop in chunks)
    assert list(chunk_ranges(sizes[:0], 5)) == []


def test_text_larger_than_slice_size_is_not_split(spark):
    docs = documents(spark, [(1, "é" * 3_000_000), (2, None), (None, "abc")]).coalesce(
        1
    )
    sizes = map_texts(docs, lambda texts: [[*map(len, texts)]], "size long")
    assert collect_sorted_rows(sizes) == [(None, 3), (1, 6_000_000), (2, 0)]


def test_arrow_batch_size_is_bounded(spark):
    texts = select_utf8_texts(
        spark.range(0, 100, numPartitions=1).selectExpr(
            "repeat('x', 100000 + int(id)) AS text"
        )
    )
    sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches),
        "size long",
    )
    assert max(size for (size,) in sizes.collect()) < 2 * SLICE_BYTES


def test_deduplication_keeps_one_row_per_doc_id(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, None), (2, "b"), (None, "c"), (3, None)]
    )
    assert collect_sorted_rows(deduplicate_by_doc_id(docs, "text")) == [
        (1, "a"),
        (2, "b"),
        (3, None),
    ]


def test_single_duplicate_id_does_not_shuffle_other_texts(spark):
    docs = documents(spark, [(max(n, 1), generate_text(n, 5)) for n in range(100)])
    assert "Exchange hashpartitioning" not in get_executed_plan(
        deduplicate_by_doc_id(docs, "text")
    )


@pytest.mark.parametrize(
    ("how", "count"),
    [("inner", 2000), ("left", 3000), ("left_semi", 2000), ("left_anti", 1000)],
)
def test_salted_join_matches_broadcast_join(spark, request, how, count):
    df = spark.range(3000).selectExpr("id AS doc_id", "nullif(id % 3, 0) AS k")
    lookup = spark.createDataFrame(
        [(None, "none"), (1, "one"), (7, "unused")], "k long, name string"
    )
    broadcast = join_lookup(df, lookup, "k", how=how)
    assert (
        "BroadcastHashJoin" in get_executed_plan(broadcast)
        and broadcast.count() == count
    )
    request.getfixturevalue("no_broadcast")
    salted = join_lookup(df, lookup, "k", how=how)
    assert "Broadcast" not in get_executed_plan(salted) and collect_sorted_rows(
        salted
    ) == collect_sorted_rows(broadcast)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bitmap_filter_false_positives_do_not_affect_join_result(
    spark, no_broadcast, monkeypatch, how
):
    monkeypatch.setattr(lookups, "FILTER_BITS", 512)
    docs = spark.range(1000).selectExpr(
        "int(nullif(id, 0)) AS doc_id", "'text' AS text"
    )
    lookup = spark.range(0, 1400, 7).selectExpr("id AS doc_id", "-id AS value")
    assert collect_sorted_rows(
        join_lookup(docs, lookup, "doc_id", how=how)
    ) == collect_sorted_rows(docs.join(lookup, "doc_id", how))


def test_documents_bucketed_by_id_are_never_shuffled(
    spark, no_broadcast, monkeypatch, tmp_path
):
    monkeypatch.setattr(lookups, "FILTER_BITS", 64)
    docs = spark.range(1000).selectExpr("id AS doc_id", "'text' AS text")
    docs.write.bucketBy(8, "doc_id").saveAsTable(
        "bucketed_documents", path=str(tmp_path)
    )
    joined = join_lookup(
        spark.table("bucketed_documents"), docs.select("doc_id").limit(100), "doc_id"
    )
    assert get_executed_plan(joined).count("Exchange") == 1


def test_skewed_join_key_is_spread_across_partitions(spark, no_broadcast):
    df = spark.range(8000).selectExpr("id AS doc_id", "id div 7999 AS k")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = join_lookup(df, spark.range(2).selectExpr("id AS k", "id AS v"), "k")
        assert (
            max(
                size
                for _, size in joined.groupBy(spark_partition_id()).count().collect()
            )
            < 8000 / 3
        )


def test_training_sample_is_bounded_balanced_and_deduplicated(spark):
    rows = [(n, generate_text(n, 20)) for n in range(400)] + [
        (n, "copy") for n in range(400, 500)
    ]
    docs = documents(spark, rows)
    labels = spark.range(500).selectExpr("id AS doc_id", "int(id >= 380) AS label")
    sample = sample_training_data(docs, labels, 60, 10**6, seed=0)
    assert len(sample) == 60 and 15 <= sum(sample["label"].to_pylist()) <= 21
    assert sample == sample_training_data(
        docs.orderBy(desc("doc_id")).repartition(3), labels, 60, 10**6, seed=0
    )
    assert (
        800
        < sum(
            map(
                len,
                sample_training_data(docs, labels, 60, 1000, seed=0)[
                    "text"
                ].to_pylist(),
            )
        )
        <= 1000
    )


def test_training_sample_selects_lowest_hashes_from_large_class(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text")
    sample = sample_training_data(
        docs, docs.selectExpr("doc_id", "1 AS label"), 20, 10**6, seed=0
    )
    expected = docs.orderBy(xxhash64(lit(0), "text")).take(20)
    assert sample["text"].to_pylist() == [row.text.encode() for row in expected]
