"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) with counts stored in a sharded Spark table.

Tokens are UTF-8 bytes, so no vocabulary or word segmentation is needed for any language. Each n-gram is packed
into one integer: a leading byte, then one byte per token. Its context is extracted with a shift and its suffixes
with a mask, and no join between orders has more than 256 rows per join key.

The leading byte is the text's 1-based fold id, so the models for all folds share the same table and joins.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
    shiftright,
)

from aeromart.llm.batches import iter_text_slices, select_utf8_texts
from aeromart.storage.scratch import materialize, materialize_with_metrics

# Start and end markers, using two bytes that never occur in valid UTF-8.
START, END = b"\xfe", b"\xff"
MAX_ORDER = 7
MAX_FOLDS = 127

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]


@dataclass(frozen=True)
class KneserNey:
    """A fitted byte-level n-gram model.

    ``counts`` has the columns ``order``, ``gram`` and ``count``; lower orders hold continuation counts.
    ``discounts`` has one entry per fold and order, grouped by fold.
    """

    order: int
    counts: DataFrame
    discounts: list[list[float]]
    folds: int = 1

    @classmethod
    def fit(
        cls, reference_docs: DataFrame, order: int = 5, folds: int = 1
    ) -> "KneserNey":
        """Fit on all n-grams in the ``text`` of ``reference_docs``. Empty input gives a uniform byte distribution.

        With multiple ``folds``, each text is scored using out-of-fold counts. Folds are assigned by content hash,
        so neither the text nor its exact duplicates leak into those counts.
        """
        if not 2 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be between 2 and {MAX_ORDER}")
        if not 1 <= folds <= MAX_FOLDS:
            raise ValueError(f"the number of folds must be between 1 and {MAX_FOLDS}")
        top_order_counts = count_ngrams(reference_docs, order, folds)
        top_order_counts = materialize(
            _out_of_fold_counts(top_order_counts, order, folds)
            if folds > 1
            else top_order_counts
        )
        lower_order = col("order") - 1
        continuations = (
            _distinct_suffixes(top_order_counts, order)
            .filter("order > 1")
            .groupBy(
                lower_order.alias("order"),
                _suffix(lower_order, col("order")).alias("gram"),
            )
            .count()
        )
        discount_index = _discount_index(order)
        counts_of_counts = [
            array(
                *(
                    count_if((col("count") == count) & (discount_index == n))
                    for count in range(1, 5)
                )
            )
            for n in range(folds * order)
        ]
        counts, metrics = materialize_with_metrics(
            continuations.unionByName(top_order_counts.withColumn("order", lit(order))),
            tallies=array(*counts_of_counts),
        )
        return cls(
            order,
            counts,
            [_estimate_discounts(count_freqs) for count_freqs in metrics["tallies"]],
            folds,
        )

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return each distinct top-order ``gram`` with the ``probability`` of its last token given its context."""
        count = col("count")
        discount = lit(self.discounts)[_discount_index(self.order)][
            least(count, lit(3)).cast("int") - 1
        ]
        context = shiftright("gram", 8).alias("context")
        contexts = self.counts.groupBy(context).agg(
            F.sum(count).alias("total"), F.sum(discount).alias("freed")
        )
        terms = materialize(
            _distinct_suffixes(ngrams, self.order)
            .join(self.counts, ["order", "gram"], "left")
            .withColumn("context", context)
            .join(contexts, "context", "left")
            .select(
                "order",
                "gram",
                coalesce((count - discount) / col("total"), lit(0.0)).alias("own"),
                coalesce(col("freed") / col("total"), lit(1.0)).alias("backoff"),
            )
        )
        interpolated = (col("own") + col("backoff") * col("lower")).alias("probability")
        probs_df = (
            terms.filter("order = 1")
            .withColumn("lower", lit(1 / 256))
            .select("gram", interpolated)
        )
        for order in range(2, self.order + 1):
            order_terms = terms.filter(col("order") == order).withColumn(
                "suffix", _suffix(lit(order - 1), lit(order))
            )
            probs_df = order_terms.join(
                probs_df.toDF("suffix", "lower"), "suffix"
            ).select("gram", interpolated)
        return probs_df


def count_ngrams(docs: DataFrame, order: int, folds: int = 1) -> DataFrame:
    """Count the n-grams of the given ``order`` in the texts, returning ``gram`` and ``count``."""
    partial_counts = select_utf8_texts(docs).mapInArrow(
        partial(_count_ngrams_per_slice, order=order, folds=folds),
        "gram long, count long",
    )
    return partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))


def extract_ngrams(texts: list[bytes], order: int, folds: int = 1) -> np.ndarray:
    """Return the packed n-grams ending at each byte of each text, including its end marker."""
    padding = START * (order - 1)
    tokens = np.frombuffer(b"".join(padding + text + END for text in texts), np.uint8)
    fold_ids = np.array([1 + crc32(text) % folds for text in texts], np.int64)
    ngrams = np.repeat(fold_ids, [len(text) + order for text in texts])[
        : len(tokens) - order + 1
    ]
    for offset in range(order):
        ngrams <<= 8
        ngrams |= tokens[offset : offset + len(ngrams)]
    text_boundaries = np.cumsum(
        [len(text) + order for text in texts[:-1]], dtype=np.int64
    )
    return np.delete(ngrams, (text_boundaries[:, None] - np.arange(1, order)).ravel())


def _count_ngrams_per_slice(
    batches: Iterable[pa.RecordBatch], order: int, folds: int
) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_slices(batches):
        ngrams, counts = np.unique(
            extract_ngrams(texts, order, folds), return_counts=True
        )
        yield pa.record_batch({"gram": ngrams, "count": counts})


def _out_of_fold_counts(counts: DataFrame, order: int, folds: int) -> DataFrame:
    """For each fold, sum the n-gram counts from all other folds."""
    length = lit(order)
    replicated = counts.withColumn("fold", explode(sequence(lit(1), lit(folds))))
    out_of_fold = replicated.filter(col("fold") != _extract_fold(length))
    return out_of_fold.groupBy(
        _suffix_with_fold(col("fold"), length).alias("gram")
    ).agg(F.sum("count").alias("count"))


def _extract_fold(length: Column) -> Column:
    return call_function("shiftright", col("gram"), 8 * length)


def _suffix_with_fold(fold: Column, order: Column) -> Column:
    """Return the last ``order`` tokens of ``gram``, packed with ``fold`` as the leading byte."""
    modulus = call_function("shiftleft", lit(1).cast("long"), 8 * order)
    return col("gram") % modulus + fold * modulus


def _suffix(order: Column, length: Column) -> Column:
    return _suffix_with_fold(_extract_fold(length), order)


def _distinct_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    exploded = ngrams.select(
        "gram", explode(sequence(lit(1), lit(order))).alias("order")
    )
    return exploded.select(
        "order", _suffix(col("order"), lit(order)).alias("gram")
    ).distinct()


def _discount_index(top_order: int) -> Column:
    return ((_extract_fold(col("order")) - 1) * top_order + col("order") - 1).cast(
        "int"
    )


def _estimate_discounts(count_freqs: list[int]) -> list[float]:
    """Estimate the three discounts for one order from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(count_freqs):
        return FALLBACK_DISCOUNTS
    scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = [
        count - (count + 1) * scale * count_freqs[count] / count_freqs[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS
