"""Quality classifier that rejects documents with high perplexity under a model of trusted text, per language."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    sha2,
    unhex,
    when,
)

from aeromart.llm.batches import to_list_array, iter_text_slices, select_utf8_texts
from aeromart.llm.corpus import deduplicate_by_doc_id
from aeromart.llm.kneser_ney import KneserNey, count_ngrams, extract_ngrams
from aeromart.llm.lookup import join_lookup
from aeromart.storage.scratch import materialize

# Each entry is 16 bytes, so the broadcast is at most 8 MB.
MAX_HOT_NGRAMS = 500_000

# Costs are fixed-point integers at this scale, so totals do not depend on summation order.
UNITS_PER_BIT = 1 << 24

STEPS_PER_BIT = 256
NGRAMS_PER_BATCH = 1 << 18

# More folds better approximate the model fitted on all trusted text, but each adds a copy of the counts.
FOLDS = 3


def classify_quality(
    docs: DataFrame,
    model: KneserNey,
    quantile: float = 0.75,
    tolerance: float = 2.0,
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with its ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``kept`` flag.

    A language's threshold is ``tolerance`` times the ``quantile`` of the out-of-fold perplexities of its distinct
    texts in ``trusted``, the training data of ``model``. Other low-quality text and duplicates do not affect it.
    Languages without trusted text fall back to the quantile over all trusted texts. A tolerance above one rejects
    only outliers, leaving a clean corpus intact. A perplexity equal to the threshold is kept.

    Without any trusted text, the quantiles are computed from ``docs``, which suits only a mostly clean corpus.

    Null or empty texts have null perplexity and are rejected; long texts are not truncated. A null language forms
    its own group. Rows with a null id are dropped, the rest are deduplicated by id, and empty input returns
    no rows.
    """
    scored = materialize(
        compute_perplexities(deduplicate_by_doc_id(docs, "text", "lang"), model)
    )
    baseline = (
        None
        if trusted is None
        else materialize(out_of_fold_perplexities(trusted, model.order))
    )
    if baseline is None or baseline.isEmpty():
        baseline = scored
    global_quantile = lit(baseline.agg(_histogram_quantile(quantile)).first()[0]).cast(
        "double"
    )
    with_quantiles = join_lookup(
        scored, language_quantiles(baseline, quantile), "lang", how="left"
    )
    within_threshold = coalesce(col("perplexity") <= col("threshold"), lit(False))
    threshold = tolerance * coalesce("quantile", global_quantile)
    return (
        with_quantiles.withColumn("threshold", threshold)
        .drop("quantile")
        .withColumn("kept", within_threshold)
    )


def out_of_fold_perplexities(
    trusted: DataFrame, order: int, folds: int = FOLDS
) -> DataFrame:
    """Score each language's distinct, non-empty texts out of fold with :func:`compute_perplexities`.

    A model assigns lower perplexity to its training texts than to unseen texts of the same quality.
    """
    model = KneserNey.fit(trusted, order, folds)
    texts = deduplicate_by_doc_id(trusted, "text", "lang").where(col("text") != "")
    distinct_texts = texts.groupBy("lang", unhex(sha2("text", 256))).agg(
        F.min("doc_id").alias("doc_id")
    )
    return compute_perplexities(texts, model).join(
        distinct_texts.select("doc_id"), "doc_id", "left_semi"
    )


def compute_perplexities(
    docs: DataFrame, model: KneserNey, max_hot_ngrams: int = MAX_HOT_NGRAMS
) -> DataFrame:
    """Return each ``doc_id`` and ``lang`` with its ``n_tokens`` and per-token ``perplexity``.

    The corpus's distinct n-grams are joined to the sharded counts once to get their costs (negative log
    probabilities). Joining the costs back to documents is heavily skewed, so up to ``max_hot_ngrams`` of the most
    frequent are broadcast and the rest are joined by key. The result does not depend on this cutoff.
    """
    ngram_counts = materialize(count_ngrams(docs, model.order, model.folds))
    cost = F.round(-log2("probability") * UNITS_PER_BIT).cast("long")
    costs = materialize(
        model.probabilities(ngram_counts).select("gram", cost.alias("cost"))
    )
    hot_costs = costs.join(
        _most_frequent_ngrams(ngram_counts, max_hot_ngrams), "gram", "left_semi"
    ).toArrow()
    hot_costs = docs.sparkSession.sparkContext.broadcast(
        (hot_costs["gram"].to_numpy(), hot_costs["cost"].to_numpy())
    )
    texts = select_utf8_texts(docs, "doc_id", "lang")
    partial_scores = materialize(
        texts.mapInArrow(
            partial(
                _score_hot_ngrams, order=model.order, folds=model.folds, hot=hot_costs
            ),
            f"{texts.drop('text').schema.toDDL()}, n_tokens long, hot_cost long, rare array<long>",
        )
    )
    rare_ngrams = partial_scores.select("doc_id", explode("rare").alias("gram"))
    rare_costs = (
        rare_ngrams.join(costs, "gram")
        .groupBy("doc_id")
        .agg(F.sum("cost").alias("rare_cost"))
    )
    total_bits = (col("hot_cost") + coalesce("rare_cost", lit(0))) / UNITS_PER_BIT
    perplexity = when(col("n_tokens") > 1, F.pow(2.0, total_bits / col("n_tokens")))
    return partial_scores.join(rare_costs, "doc_id", "left").select(
        "doc_id", "lang", "n_tokens", perplexity.alias("perplexity")
    )


def language_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Return the perplexity ``quantile`` for each ``lang``, rounded up by at most 0.3%.

    Each task builds a perplexity histogram with a few thousand bins, and only the bin counts are merged.
    """
    return scored.groupBy("lang").agg(_histogram_quantile(quantile).alias("quantile"))


def _histogram_quantile(quantile: float) -> Column:
    bin_expr = f"floor(log2(perplexity) * {STEPS_PER_BIT}) + 1"
    quantile_bin = expr(
        f"percentile_disc({float(quantile)}) WITHIN GROUP (ORDER BY {bin_expr})"
    )
    return F.pow(2.0, quantile_bin / STEPS_PER_BIT)


def _most_frequent_ngrams(ngram_counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent n-grams, using a histogram of a few hundred rows to avoid a sort."""
    count_bin = floor(8 * log2("count"))
    for bin_index, bin_size in sorted(
        ngram_counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        limit -= bin_size
        if limit < 0:
            return ngram_counts.where(count_bin > bin_index)
    return ngram_counts


def _score_hot_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, folds: int, hot: Broadcast
) -> Iterator[pa.RecordBatch]:
    hot_ngrams = pd.Index(hot.value[0])
    hot_costs = np.append(hot.value[1], 0)
    for rows, texts in iter_text_slices(batches, NGRAMS_PER_BATCH):
        ngrams = extract_ngrams(texts, order, folds)
        token_counts = np.array([len(text) + 1 for text in texts])
        offsets = np.cumsum(token_counts) - token_counts
        hot_indices = hot_ngrams.get_indexer(ngrams)
        rare_positions = np.flatnonzero(hot_indices < 0)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "lang": rows["lang"],
                "n_tokens": token_counts,
                "hot_cost": np.add.reduceat(hot_costs[hot_indices], offsets),
                "rare": to_list_array(
                    ngrams[rare_positions],
                    np.diff(
                        np.searchsorted(rare_positions, offsets),
                        append=len(rare_positions),
                    ),
                ),
            }
        )
