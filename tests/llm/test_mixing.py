from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aeromart.llm import lookup, queries
from aeromart.llm.mixing import (
    allocate_capped_shares,
    mix_sources,
    mixed_texts,
    sainte_lague,
)
from tests import support
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    make_dirty_df,
    split_words,
)
from tests.support import collect_sorted_rows

WEIGHTS = {"hot": 1, "mid": 2, "tiny": 3, None: 1}
SETTINGS = dict(scale=1.0, max_epochs=2, block_words=8, shard_blocks=50)


@pytest.fixture(scope="module")
def rows():
    """Return document rows in which each word has the form ``<doc_id>:<position>``."""
    sources = (
        ["hot"] * 150 + ["mid"] * 80 + ["tiny"] * 5 + [None] * 50 + ["unweighted"] * 15
    )
    return [
        (n, "\n".join(f"{n}:{pos}" for pos in range(n * 7 % 40)), None, source)
        for n, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(documents(spark, rows), WEIGHTS, **SETTINGS)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(0, 12)), min_size=1, max_size=6)
)
def test_sainte_lague_assigns_each_seat_to_highest_quotient(parties):
    votes, limits = map(np.array, zip(*parties))
    allocated = sainte_lague(votes, 0, limits)
    for seats in range(1, limits.sum() + 1):
        delta = sainte_lague(votes, seats, limits) - allocated
        quotients = [
            Fraction(int(v), int(2 * n + 1)) * bool(n < limit)
            for v, n, limit in zip(votes, allocated, limits)
        ]
        assert (delta.min() >= 0, delta.sum(), quotients[delta.argmax()]) == (
            True,
            1,
            max(quotients),
        )
        allocated += delta


def test_sainte_lague_breaks_ties_by_lowest_index():
    assert sainte_lague(np.array([5.0, 5.0, 5.0]), 4, np.array([9, 9, 9])).tolist() == [
        2,
        1,
        1,
    ]


def test_capped_shares_redistribute_excess_within_caps():
    assert allocate_capped_shares(
        100, np.array([1.0, 1, 1, 1]), np.array([10, 28, 90, 90])
    ).tolist() == [10, 28, 31, 31]
    assert allocate_capped_shares(
        100, np.array([1.0, 0]), np.array([10, 10])
    ).tolist() == [10, 0]


def test_source_totals_are_within_one_block_of_targets(mix):
    sources = (
        mix.documents.groupBy("source", "source_size", "target").sum("taken").collect()
    )
    targets = {row.source: row.target for row in sources}
    assert all(abs(row[-1] - row.target) <= 8 for row in sources)
    assert (
        targets["mid"] == pytest.approx(2 * targets["hot"]) == 2 * targets[None]
        and targets["unweighted"] == 0
    )
    assert targets["tiny"] == 2 * next(
        row.source_size for row in sources if row.source == "tiny"
    )
    assert sum(targets.values()) == pytest.approx(
        sum(row.source_size for row in sources)
    )


def test_shards_are_full_and_match_target_proportions_and_quotas(mix):
    quotas = {(shard, source): blocks for shard, source, blocks in mix.quotas.collect()}
    source_blocks = dict(mix.quotas.groupBy("source").sum("blocks").collect())
    for shard in range(max(shard for shard, _ in quotas)):
        assert sum(quotas.get((shard, source), 0) for source in WEIGHTS) == 50
        for source, blocks in source_blocks.items():
            assert quotas.get((shard, source), 0) == pytest.approx(
                50 * blocks / sum(source_blocks.values()), abs=1.5
            )
    word_counts = (
        mix.excerpts.join(mix.documents, "doc_id")
        .groupBy("shard", "source")
        .sum("n_words")
        .collect()
    )
    assert {
        (shard, source): n_words / 8 for shard, source, n_words in word_counts
    } == quotas


def test_mixed_texts_contain_exactly_the_sampled_words(spark, rows, mix):
    texts = mixed_texts(documents(spark, rows), mix).collect()
    word_counts = Counter(word for row in texts for word in split_words(row.text))
    excerpts = mix.excerpts.collect()
    assert word_counts == Counter(
        f"{row.doc_id}:{row.first_word + offset}"
        for row in excerpts
        for offset in range(row.n_words)
    )
    assert max(word_counts.values()) == 2 and sum(
        row.text != rows[row.doc_id][1] for row in texts
    ) <= 2 * len(WEIGHTS)
    assert (
        max(
            count
            for word, count in word_counts.items()
            if int(word.partition(":")[0]) < 150
        )
        == 1
    )


def test_mixed_texts_uses_source_lookup_without_shuffle(spark, rows, mix, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 700 * len(WEIGHTS))
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange hashpartitioning" not in support.get_executed_plan(
            mixed_texts(documents(spark, rows), mix)
        )


@pytest.mark.parametrize(("scale", "seed"), [(0.01, 1), (0.7, 2), (2.9, 3)])
def test_edge_case_texts_match_sampled_word_counts(spark, scale, seed):
    docs = documents(spark, make_edge_case_rows())
    mix = mix_sources(
        docs, {None: 1, "s": 2, "t": 1, "é": 3}, scale, max_epochs=3, seed=seed
    )
    word_counts = Counter()
    for row in mixed_texts(docs, mix).collect():
        word_counts[row.doc_id] += len(split_words(row.text))
    assert dict(word_counts) == dict(
        collect_sorted_rows(mix.documents.filter("taken > 0"), "doc_id", "taken")
    )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(
    spark, rows, mix, no_broadcast
):
    shuffled = documents(spark, rows[::-1]).repartition(5)
    with support.settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_rows(
            mix_sources(shuffled, WEIGHTS, **SETTINGS).excerpts
        ) == collect_sorted_rows(mix.excerpts)
        assert collect_sorted_rows(
            mix_sources(shuffled, WEIGHTS, **SETTINGS, seed=1).excerpts
        ) != collect_sorted_rows(mix.excerpts)


def test_sample_corpus_is_upsampled_to_150_percent(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir)
    sources = (
        result.groupBy("source", "source_size", "target")
        .sum("size", "taken")
        .orderBy("source")
        .collect()
    )
    assert result.count() == 1000 and result.filter("taken > 2 * size").isEmpty()
    assert all(
        row[3] == row.source_size and row[4] == pytest.approx(row.target, abs=32)
        for row in sources
    )
    assert sum(row.target for row in sources) == pytest.approx(
        1.5 * sum(row.source_size for row in sources)
    )
    target_per_weight = max(
        row.target / (3, 1, 2)[n % 3] for n, row in enumerate(sources)
    )
    expected = [
        min(target_per_weight * (3, 1, 2)[n % 3], 2 * row.source_size)
        for n, row in enumerate(sources)
    ]
    assert [row.target for row in sources] == pytest.approx(expected)


def test_handles_edge_case_and_duplicate_rows(spark):
    mix = queries.plan_mix(make_dirty_df(spark, make_edge_case_rows()))
    docs_by_id = collect_by_id(mix.documents)
    assert {doc_id: row["size"] for doc_id, row in docs_by_id.items()} == {
        row[0]: len(split_words(row[1])) for row in make_edge_case_rows()
    }
    assert all(row.taken <= 2 * row["size"] for row in docs_by_id.values())
    sources = mix.documents.groupBy("source", "target").agg(
        F.sum("taken").alias("taken")
    )
    assert sources.filter("abs(taken - target) > 32").isEmpty()


def test_raises_when_source_count_exceeds_limit(spark, rows, monkeypatch):
    monkeypatch.setattr(queries, "MAX_SOURCES", 4)
    with pytest.raises(ValueError, match="at most 4 sources"):
        queries.plan_mix(documents(spark, rows))


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    mix = queries.plan_mix(docs)
    assert mix.documents.isEmpty() and mixed_texts(docs, mix).isEmpty()
