"""Tests for the CNN and GRU models: gradient checks, held-out accuracy, and edge-case handling."""

from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import col

from aeromart.llm import convolution, queries
from aeromart.llm.convolution import TextCnn, hashed_words
from aeromart.llm.language_id import fit_language_model, identify_languages
from aeromart.llm.recurrent import PADDING, ByteGru
from aeromart.llm.toxicity import calibrate_thresholds, detect_toxicity
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    run_duckdb_query,
    sample_folder,
    make_dirty_df,
    write_corpus,
)
from tests.support import collect_sorted_rows

# Two synthetic languages that share an alphabet and differ only in character order.
SYLLABLES = {"aa": "kal mir nes", "bb": "lak rim sen"}


def make_synthetic_rows():
    """Build document rows where every third text contains the synthetic toxic word "zorglub"."""
    languages = ["aa", "bb"] * 120
    return [
        (
            n,
            f"{generate_text(n, 15, SYLLABLES[lang])} {'Zorglub!' * (n % 3 == 0)} {generate_text(-n, 15, SYLLABLES[lang])}",
            lang,
            "s",
        )
        for n, lang in enumerate(languages)
    ]


def assert_gradients_match(loss_fn, parameters, gradients):
    """Assert that the largest-magnitude gradient entries match finite-difference estimates."""
    for values, gradient in zip(parameters, gradients, strict=True):
        for index in np.argsort(-np.abs(gradient), axis=None)[:30]:
            values.flat[index] += 1e-6
            loss_plus = loss_fn()
            values.flat[index] -= 2e-6
            assert (loss_plus - loss_fn()) / 2e-6 == pytest.approx(
                gradient.flat[index], abs=1e-6
            )
            values.flat[index] += 1e-6


@pytest.fixture(scope="module")
def text_cnn():
    rows = make_synthetic_rows()
    labels = np.array([row[0] % 3 == 0 for row in rows], int)
    return TextCnn.fit(
        [hashed_words(row[1].encode()) for row in rows], labels, epochs=1, seed=0
    )


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(values.astype(float) for values in astuple(ByteGru.random(2, 3, rng)))
    )
    windows = rng.integers(97, 99, (6, 4), np.uint8)
    classes = np.array([0, 1, 2, 1])
    windows[3:, 0] = PADDING

    def compute_loss():
        return -np.log(
            network.label(windows)[:, classes, range(4)][windows != PADDING]
        ).mean()

    assert_gradients_match(
        compute_loss, network.parameters(), network.gradients(windows, classes)
    )
    np.testing.assert_allclose(
        network.label(windows)[:3, :, 0], network.label(windows[:3])[:, :, 0]
    )


def test_cnn_gradients_match_finite_differences(text_cnn):
    network = TextCnn(*(values.astype(float) for values in astuple(text_cnn)))
    texts = [
        hashed_words(text) for text in (b"kal zorglub mir nes", b"lak rim sen kal")
    ]
    labels = np.array([0, 1])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.predict(texts))).mean()

    _, *gradients = network.gradients(np.stack([*map(network.peaks, texts)]), labels)
    assert_gradients_match(
        compute_loss,
        [network.filters, network.filter_bias, network.output, network.bias],
        gradients,
    )


def test_detects_single_toxic_word_anywhere_in_long_text(text_cnn, monkeypatch):
    words = generate_text(0, 10_000, SYLLABLES["aa"]).split()
    texts = [
        " ".join([*words[:position], "«ZORGLUBS»", *words[position:]])
        for position in (0, 4095, 4096, 10_000)
    ] + [" ".join(words)]
    hashed_texts = [hashed_words(text.encode()) for text in texts]
    scores = text_cnn.predict(hashed_texts)
    assert scores[:4].min() > 2 * scores[4]
    monkeypatch.setattr(convolution, "WORDS_AT_ONCE", 10**6)
    np.testing.assert_allclose(text_cnn.predict(hashed_texts), scores, rtol=1e-5)


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {"high": (0.705, 0.9), "low": (0.01, 0.125), None: (0.1, 0.9)}
    rows = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
        for _ in range(10)
    ]
    rows += [("rare", 0.9, 1), ("rare", 0.8, 0)]
    labelled_df = spark.createDataFrame(rows, "lang string, score double, toxic int")
    assert collect_sorted_rows(calibrate_thresholds(labelled_df, 0.3)) == [
        (None, 0.3),
        ("high", 0.71),
        ("low", 0.12),
    ]


def test_toxicity_recall_and_precision_on_held_out_documents(spark):
    corpus_dir = sample_folder("sf0.1")
    predictions = collect_by_id(queries.toxicity_scores(spark, corpus_dir))
    labelled_rows = [
        (row["toxic"], predictions[row["doc_id"]])
        for row in run_duckdb_query(corpus_dir, "FROM labels")
    ]
    held_out_rows = [(toxic, row) for toxic, row in labelled_rows if row.held_out]
    true_positives = sum(toxic and row.predicted for toxic, row in held_out_rows)
    assert len(predictions) == 10_000 and all(
        row.predicted == (row.score >= 0.3) for row in predictions.values()
    )
    assert true_positives >= 0.85 * sum(
        toxic for toxic, _ in held_out_rows
    ) and true_positives >= 0.8 * sum(row.predicted for _, row in held_out_rows)


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = collect_by_id(queries.document_languages(spark, sample_dir))
    held_out_rows = [
        row
        for row in run_duckdb_query(sample_dir, "FROM documents")
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        sum(
            predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out_rows
        )
        >= 0.98 * len(held_out_rows)
        > 200
    )


@pytest.mark.parametrize(
    "scores", [queries.toxicity_scores, queries.document_languages]
)
def test_held_out_labels_and_sources_do_not_leak_into_scores(
    spark, tmp_path_factory, scores
):
    rows = make_synthetic_rows()
    held_out_ids = {
        n
        for (n,) in documents(spark, rows)
        .filter(queries.held_out())
        .select("doc_id")
        .collect()
    }
    altered_rows = [
        (n, text, "cc" if n in held_out_ids else lang, "other")
        for n, text, lang, _ in rows[::-1]
    ]
    results = [
        scores(
            spark,
            write_corpus(
                tmp_path_factory.mktemp("corpus"),
                docs,
                [(n, 1, int(is_toxic(n))) for n, *_ in rows],
            ),
        )
        for docs, is_toxic in (
            (rows, lambda n: n % 3 == 0),
            (altered_rows, lambda n: (n % 3 == 0) != (n in held_out_ids)),
        )
    ]
    assert collect_sorted_rows(results[0], "doc_id", "score") == collect_sorted_rows(
        results[1], "doc_id", "score"
    )


def test_language_id_handles_multilingual_edge_case_and_duplicate_rows(spark):
    model = fit_language_model(
        make_dirty_df(
            spark, [*make_synthetic_rows(), (-1, None, "cc"), (-2, "text", None)]
        ),
        steps=80,
    )
    mixed_text = f"{generate_text(1, 300, SYLLABLES['aa'])} {generate_text(2, 900, SYLLABLES['bb'])}"
    predictions_df = identify_languages(
        make_dirty_df(spark, [(99, mixed_text), *make_edge_case_rows()]), model
    )
    assert (
        predictions_df.count() == len(make_edge_case_rows()) + 6
        and predictions_df.filter(~col("score").between(0, 1)).isEmpty()
    )
    assert predictions_df.filter("doc_id = 99").first().probabilities == pytest.approx(
        {"aa": 0.25, "bb": 0.75}, abs=0.05
    )
    assert collect_sorted_rows(
        predictions_df.filter("lang_pred = 'und'"), "doc_id"
    ) == [(-(2**63),), (-3,), (4,), (2**63 - 1,)]


def test_model_fit_on_empty_input_predicts_undetermined_language(spark):
    model = fit_language_model(documents(spark, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "text")]), model), "lang_pred", "score"
    ) == [("und", 0)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_toxicity_handles_edge_case_and_duplicate_rows_without_valid_labels(spark):
    labels_df = spark.createDataFrame(
        [(1, None), (1, None), (None, 1), (999, 1)], "doc_id long, toxic int"
    )
    predictions = collect_by_id(
        detect_toxicity(make_dirty_df(spark, make_edge_case_rows()), labels_df)
    )
    assert set(predictions) == {row[0] for row in make_edge_case_rows()}
    assert all(0 <= row.score <= 1 and not row.flagged for row in predictions.values())
    assert detect_toxicity(documents(spark, []), labels_df).isEmpty()
