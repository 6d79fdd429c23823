from collections import Counter

import pytest

import corpus_pipeline
from aeromart.llm.corpus import read_table
from aeromart.storage.scratch import materialize
from tests.llm.corpora import (
    make_edge_case_rows,
    sample_folder,
    make_dirty_df,
    split_words,
    write_corpus,
)
from tests.llm.test_simhash import brute_force_near_dedup

DOCUMENT_TYPES = list(
    zip(
        "doc_id text lang source n_chars".split(),
        "bigint string string string bigint".split(),
    )
)


def collect_stage_outputs(spark, docs_df, corpus_dir):
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        outputs.append(docs_df)
    assert [output.dtypes for output in outputs[:-1]] == [DOCUMENT_TYPES] * 4
    return [output.collect() for output in outputs]


def test_each_stage_applies_its_transformation(spark):
    corpus_dir = sample_folder("sf0.001")
    docs_df = read_table(spark, corpus_dir, "documents")
    long_docs_df = docs_df.filter("n_chars > 3000")
    docs_df = docs_df.union(
        long_docs_df.selectExpr(
            "doc_id + 1000", "text || ' more'", "lang", "source", "n_chars + 5"
        )
    )
    filtered, exact_deduped, near_deduped, mixed, encoded = collect_stage_outputs(
        spark, docs_df, corpus_dir
    )
    assert (
        set(near_deduped) < set(exact_deduped) < set(filtered) < set(docs_df.collect())
    )
    assert {row.doc_id for row in exact_deduped} == {
        *{row.text.encode().lower(): row.doc_id for row in sorted(filtered)}.values()
    }
    assert {row.doc_id for row in near_deduped} == {
        cluster_id for _, _, cluster_id in brute_force_near_dedup(exact_deduped)
    }
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=16)
    assert all(row.n_chars == len(row.text) for row in mixed) and all(
        row.round_trip for row in encoded
    )
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, name, stage
):
    corpus_dir = write_corpus(
        tmp_path, [], [(9, 1, 0), (9, 1, 0), (11, 1, None), (None, 1, 0), (3, None, 0)]
    )
    result_df = stage(spark, make_dirty_df(spark, make_edge_case_rows()), corpus_dir)
    id_counts = Counter(row.doc_id for row in result_df.collect())
    if name == "sentencepiece":
        assert id_counts.total() == len(make_edge_case_rows()) + 5
    else:
        assert (
            result_df.dtypes == DOCUMENT_TYPES and id_counts[11] and not id_counts[None]
        )
        assert id_counts[-(2**63)] + id_counts[2**63 - 1] == ("dedup" in name)


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
