import os
from dataclasses import replace
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from aeromart.llm import pieces, queries
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    run_duckdb_query,
    sample_folder,
    make_dirty_df,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return pieces.load_vocabulary(model_file)


def small_vocabulary(scores):
    entries = {
        piece: (token_id, score)
        for token_id, (piece, score) in enumerate(scores.items(), 1)
    }
    return pieces.Vocabulary(
        entries, [b"?", *(piece.encode() for piece in scores)], {}, 0
    )


def test_encode_finds_maximum_likelihood_segmentation(spark, vocabulary):
    texts = [
        "Tokenization   isn't étonnamment straightforward.",
        " überraschend",
        "1234 añadiría  ",
    ]
    texts += ['f(a,b)., e.g... é." x ,y']
    scores_by_token_id = dict(vocabulary.pieces.values())
    for doc_id, row in collect_by_id(
        pieces.encode(documents(spark, list(enumerate(texts))), vocabulary)
    ).items():
        text, best_scores = " " + texts[doc_id], [0.0]
        for end in range(1, len(text) + 1):
            starts = [
                start for start in range(end) if text[start:end] in vocabulary.pieces
            ]
            best_scores.append(
                max(
                    best_scores[start] + vocabulary.pieces[text[start:end]][1]
                    for start in starts
                )
            )
        assert sum(map(scores_by_token_id.get, row.ids)) == pytest.approx(
            best_scores[-1]
        )


def test_sample_round_trips_through_both_decoders_with_expected_token_count(
    spark, model_file
):
    corpus_dir = sample_folder("sf0.001")
    reference_tokenizer = SentencePieceProcessor(model_file=model_file)
    encoded = collect_by_id(queries.piece_round_trip(spark, corpus_dir))
    texts = {
        row["doc_id"]: row["text"]
        for row in run_duckdb_query(corpus_dir, "FROM documents")
    }
    assert all(row.round_trip for row in encoded.values())
    assert {
        doc_id: reference_tokenizer.decode(row.ids) for doc_id, row in encoded.items()
    } == texts
    expected_token_count = sum(
        len(reference_tokenizer.encode(text)) for text in texts.values()
    )
    assert sum(row.n_tokens for row in encoded.values()) == pytest.approx(
        expected_token_count, rel=0.03
    )


def test_edge_case_and_duplicate_rows_round_trip(spark, vocabulary):
    docs_df = make_dirty_df(spark, make_edge_case_rows())
    decoded_df = pieces.decode(pieces.encode(docs_df, vocabulary), vocabulary)
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == collect_sorted_rows(
        docs_df.fillna("", ["text"]), "doc_id", "text"
    )
    assert decoded_df.filter("arrays_overlap(ids, array(0, 1, 2))").isEmpty()


def test_encode_handles_ties_cross_word_pieces_and_unknown_characters(spark):
    vocabulary = small_vocabulary(
        {" ": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0, "b a": -1.5}
    )
    docs_df = documents(spark, [(1, "ab"), (2, "b a"), (3, "aéb")])
    assert collect_sorted_rows(pieces.encode(docs_df, vocabulary)) == [
        (1, [1, 4]),
        (2, [1, 5]),
        (3, [1, 2, 0, 3]),
    ]
    assert collect_sorted_rows(
        pieces.encode(docs_df, vocabulary, verify=True).drop("ids")
    ) == [(1, True), (2, True), (3, False)]
    byte_fallback_vocabulary = replace(vocabulary, byte_ids={0xC3: 7, 0xA9: 8})
    assert collect_by_id(pieces.encode(docs_df, byte_fallback_vocabulary))[3].ids == [
        1,
        2,
        7,
        8,
        3,
    ]


def test_decode_handles_missing_special_and_invalid_token_ids(spark, vocabulary):
    rows = [
        (1, None),
        (2, []),
        (3, [1, 2]),
        (4, [vocabulary.byte_ids[0xC3]]),
        (5, [-1, None, 10**6]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>").selectExpr(
        "*", "0 AS text"
    )
    decoded_df = pieces.decode(encoded_df, vocabulary)
    assert [row.text for row in decoded_df.orderBy("doc_id").collect()] == [
        None,
        "",
        "",
        "\ufffd",
        "⁇  ⁇  ⁇ ",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pieces.decode(
        pieces.encode(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()
