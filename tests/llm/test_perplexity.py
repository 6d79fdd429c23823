import math
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from aeromart.llm import queries
from aeromart.llm.corpus import read_table
from aeromart.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNey
from aeromart.llm.perplexity import (
    FOLDS,
    classify_quality,
    language_quantiles,
    compute_perplexities,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    run_duckdb_query,
    sample_folder,
    make_dirty_df,
)
from tests.support import collect_sorted_rows

NGRAM_ORDER = 4


def extract_ngrams(text):
    tokens = b"\xfe" * (NGRAM_ORDER - 1) + text.encode() + b"\xff"
    return [
        tokens[start : start + NGRAM_ORDER]
        for start in range(len(tokens) - NGRAM_ORDER + 1)
    ]


class ReferenceModel:
    def __init__(self, texts):
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for order in range(NGRAM_ORDER, 0, -1):
            n = Counter(counts.values())
            estimated_discounts = all(n[k] for k in (1, 2, 3, 4)) and [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            self.discounts[order] = [
                0,
                *(
                    estimated_discounts
                    if estimated_discounts and min(estimated_discounts) > 0
                    else FALLBACK_DISCOUNTS
                ),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        lower_order_prob = self.probability(ngram[1:])
        next_byte_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not next_byte_counts:
            return lower_order_prob
        count = next_byte_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discounts[min(frequency, 3)] for frequency in next_byte_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_byte_counts.values())

    def perplexity(self, text):
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in extract_ngrams(text))
            / len(extract_ngrams(text))
        )


@pytest.fixture(scope="module")
def texts():
    return [
        row["text"]
        for row in run_duckdb_query(
            sample_folder("sf0.001"), "SELECT text FROM documents ORDER BY doc_id"
        )
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    return KneserNey.fit(documents(spark, list(enumerate(texts[:40]))), NGRAM_ORDER)


@pytest.mark.parametrize("hot_grams", [0, 300, 10**6])
def test_perplexities_match_reference_for_any_hot_key_split(
    spark, texts, model, hot_grams
):
    rows = list(enumerate([*texts[38:48], "a", "🙂 ### unseen"]))
    reference_model = ReferenceModel(texts[:40])
    assert (
        model.discounts[-1]
        == pytest.approx(reference_model.discounts[NGRAM_ORDER][1:])
        != FALLBACK_DISCOUNTS
    )
    actual = collect_by_id(
        compute_perplexities(documents(spark, rows).coalesce(2), model, hot_grams)
    )
    assert [actual[n].perplexity for n, _ in rows] == pytest.approx(
        [reference_model.perplexity(text) for _, text in rows]
    )


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(spark, model):
    contexts = [
        int.from_bytes(b"\x01" + context)
        for context in (b" th", b"#th", b"###", b"\xfe\xfe\xfe")
    ]
    ngrams_df = spark.createDataFrame(
        [(256 * context + byte,) for context in contexts for byte in range(256)],
        "gram long",
    )
    sums_df = (
        model.probabilities(ngrams_df)
        .selectExpr("gram div 256 AS context", "probability")
        .groupBy("context")
        .sum()
    )
    assert [row[-1] for row in sums_df.collect()] == pytest.approx([1] * 4)


def test_computes_quantiles_per_language(spark):
    rows = [
        (lang, scale * value)
        for lang, scale in (("aa", 1.0), (None, 10.0))
        for value in range(1, 101)
    ]
    scored_df = spark.createDataFrame(
        [*rows, ("aa", None)], "lang string, perplexity double"
    )
    assert dict(
        collect_sorted_rows(language_quantiles(scored_df, 0.75))
    ) == pytest.approx({"aa": 75, None: 750}, rel=0.003)


def test_keeps_clean_documents_and_rejects_garbled_documents(spark, sample_dir):
    results = collect_by_id(queries.perplexity_verdicts(spark, sample_dir))
    garbled_pattern = r"(?s)(( \| |!!|[#$%&*]{3}).*){5}"
    rows = run_duckdb_query(
        sample_dir,
        f"SELECT doc_id, regexp_matches(text, '{garbled_pattern}') AS garbled FROM documents",
    )
    assert len(results) == len(rows)
    for is_garbled, min_keep_rate, max_keep_rate in ((False, 0.98, 1), (True, 0, 0.1)):
        keep_flags = [
            results[row["doc_id"]].kept for row in rows if row["garbled"] == is_garbled
        ]
        assert min_keep_rate <= sum(keep_flags) / len(keep_flags) <= max_keep_rate


@pytest.mark.parametrize(
    "copies", [False, True], ids=["junk source", "junk copy group"]
)
def test_rejects_garbled_documents_when_one_third_of_rows_are_junk(
    spark, sample_dir, copies
):
    garbled_pattern = r"(?s)(( \| |!!|[#$%&*]{3}).*){5}"
    rows = run_duckdb_query(
        sample_dir,
        f"SELECT *, regexp_matches(text, '{garbled_pattern}') AS garbled FROM documents ORDER BY 1",
    )
    rows = [
        (
            row["doc_id"],
            row["text"],
            row["lang"],
            "garbled" if row["garbled"] else "ordinary",
        )
        for row in rows
    ]
    garbled_texts = [text for _, text, _, source in rows if source == "garbled"]
    # Generate synthetic junk documents from the sample's garbled texts.
    junk_texts = [
        garbled_texts[0] if copies else f"{garbled_texts[n % len(garbled_texts)]} {n}"
        for n in range(len(rows) // 2)
    ]
    rows += [(-1 - n, text, "en", "junk") for n, text in enumerate(junk_texts)]
    results = collect_by_id(
        queries.classify_quality_from_labels(
            documents(spark, rows).coalesce(2), read_table(spark, sample_dir, "labels")
        )
    )
    for source, min_keep_rate, max_keep_rate in (
        ("ordinary", 0.98, 1),
        ("garbled", 0, 0),
        ("junk", 0, 0),
    ):
        keep_flags = [results[row[0]].kept for row in rows if row[3] == source]
        assert min_keep_rate <= sum(keep_flags) / len(keep_flags) <= max_keep_rate


def test_thresholds_use_out_of_fold_scores_of_deduplicated_trusted_texts(spark, texts):
    distinct_rows = [
        (text, "aa" if n % 2 else None)
        for n, text in enumerate(dict.fromkeys(texts[:30]))
    ]
    rows = [
        (n, *row)
        for n, row in enumerate(
            [*distinct_rows, *distinct_rows[:1] * 60, ("", "empty")]
        )
    ]
    reference_models = [
        ReferenceModel(
            [text for _, text, _ in rows if crc32(text.encode()) % FOLDS != fold]
        )
        for fold in range(FOLDS)
    ]
    scores = [
        (lang, reference_models[crc32(text.encode()) % FOLDS].perplexity(text))
        for text, lang in distinct_rows
    ]

    def compute_threshold(*langs):
        sorted_scores = sorted(score for lang, score in scores if lang in langs)
        return 2 * sorted_scores[math.ceil(0.75 * len(sorted_scores)) - 1]

    trusted_df = documents(spark, rows).coalesce(2)
    docs_df = documents(spark, [*rows, (-1, texts[50], "unlabelled")]).coalesce(2)
    result_df = classify_quality(
        docs_df, KneserNey.fit(trusted_df, NGRAM_ORDER), trusted=trusted_df
    )
    pooled_threshold = compute_threshold("aa", None)
    assert {row.lang: row.threshold for row in result_df.collect()} == pytest.approx(
        {
            "aa": compute_threshold("aa"),
            None: compute_threshold(None),
            "empty": pooled_threshold,
            "unlabelled": pooled_threshold,
        },
        rel=0.003,
    )


def test_handles_edge_case_and_duplicate_rows(spark, model):
    results = collect_by_id(
        classify_quality(
            make_dirty_df(spark, make_edge_case_rows()), model, quantile=1, tolerance=1
        )
    )
    assert {
        doc_id: (row.perplexity is not None, row.kept)
        for doc_id, row in results.items()
    } == {row[0]: (bool(row[1]), bool(row[1])) for row in make_edge_case_rows()}


def test_empty_training_set_gives_equal_scores_and_keeps_all_documents(spark):
    uniform_model = KneserNey.fit(documents(spark, []), 2)
    result_df = classify_quality(
        documents(spark, [(1, generate_text(1, 9)), (2, "###")]),
        uniform_model,
        tolerance=1,
    )
    assert collect_sorted_rows(result_df, "perplexity", "kept") == [
        (256, True),
        (256, True),
    ]
    assert classify_quality(documents(spark, []), uniform_model).isEmpty()
