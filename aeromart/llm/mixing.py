"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order, treated as a circular sequence that can be read for
multiple epochs, and split into blocks. Every shard of the mix is allocated a whole number of blocks from each
source, so the weights hold per shard as well as overall.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from aeromart.llm.batches import map_texts
from aeromart.llm.corpus import (
    WHITESPACE_CHARS,
    deduplicate_by_doc_id,
    get_shuffle_partitions,
)
from aeromart.llm.lookup import join_lookup
from aeromart.storage.scratch import materialize, materialize_with_metrics


class Mix(NamedTuple):
    """A sampling plan at three levels of detail, plus the ``seed`` used to order its documents.

    ``quotas`` has the number of ``blocks`` per ``shard`` and ``source``. ``documents`` has each ``doc_id`` with
    its ``source``, ``size``, ``source_size``, its source's ``target`` and the words ``taken``, including repeats.
    ``excerpts`` assigns word ranges (``first_word``, ``n_words``) of a ``doc_id`` to a ``shard``; ``lap`` is the
    index of the pass over the source.
    """

    quotas: DataFrame
    documents: DataFrame
    excerpts: DataFrame
    seed: int


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    scale: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 16,
    shard_blocks: int = 1 << 16,
    seed: int = 0,
) -> Mix:
    """Sample ``scale`` times the corpus word count by source weight, using each word at most ``max_epochs`` times.

    A source's shortfall is redistributed among the others. Each source's sample is within about one block of its
    target. The result is deterministic for a given seed, regardless of row order or partitioning.

    A null source uses the weight under the key None, and sources without a weight are not sampled. Ties go to
    the source listed first in ``weights``. Null or empty texts have size zero, and long texts span many blocks.
    Rows with a null id are dropped, the rest are deduplicated by id, and empty input returns no rows.
    """
    if (
        any(weight < 0 for weight in weights.values())
        or scale < 0
        or min(max_epochs, block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "weights and scale must not be negative, and epochs, blocks and shards must be positive"
        )
    spark = docs.sparkSession
    doc_sizes = map_texts(
        deduplicate_by_doc_id(docs, "text", "source"),
        lambda texts: [[len(text.split()) for text in texts]],
        "size long",
        carried=("doc_id", "source"),
    )
    doc_offsets, metrics = materialize_with_metrics(
        _with_word_offsets(materialize(doc_sizes), seed), words=F.sum("size")
    )

    source_names = pa.array(list(weights), pa.string())
    weighted_docs = join_lookup(
        doc_offsets,
        spark.createDataFrame(pa.table({"source": source_names})),
        "source",
        how="left_semi",
    )
    words_by_source = dict(weighted_docs.groupBy("source").agg(F.sum("size")).collect())
    source_sizes = np.array(
        [words_by_source.get(source, 0) for source in weights], np.int64
    )
    targets = allocate_capped_shares(
        scale * (metrics["words"] or 0),
        np.array([*weights.values()], float),
        max_epochs * source_sizes,
    )
    block_limits = np.where(targets > 0, max_epochs * source_sizes // block_words, 0)
    n_blocks = int(min(round(targets.sum() / block_words), block_limits.sum()))
    n_shards = -(-n_blocks // shard_blocks)
    quotas = spark.range(n_shards, numPartitions=1 + n_shards // 1000).mapInArrow(
        partial(
            _compute_shard_quotas,
            names=source_names,
            votes=targets,
            limits=block_limits,
            blocks=n_blocks,
            shard_blocks=shard_blocks,
        ),
        "shard long, source string, blocks_before long, blocks long",
    )

    plan = {
        "source": source_names,
        "target": targets,
        "first_block": np.random.default_rng(seed).integers(
            np.maximum(source_sizes // block_words, 1)
        ),
        "quota_words": np.maximum(targets // max(n_shards, 1), block_words).astype(
            np.int64
        ),
    }
    plan = spark.createDataFrame(pa.table(plan))
    doc_offsets = join_lookup(doc_offsets, plan, "source", how="left")
    quotas = join_lookup(quotas, plan, "source")
    excerpts = materialize(_select_blocks(doc_offsets, quotas, max_epochs, block_words))
    sampled_counts = excerpts.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    documents = doc_offsets.join(sampled_counts, "doc_id", "left").fillna(
        0, ["target", "taken"]
    )
    return Mix(
        quotas.select("shard", "source", "blocks"),
        documents.select("doc_id", "source", "size", "source_size", "target", "taken"),
        excerpts,
        seed,
    )


def mixed_texts(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each row of ``docs`` as many times as the mix samples it. Expects one row per document in the mix.

    A source's sample starts and ends on a block boundary, so up to two of its texts are truncated.
    Each pass covers a contiguous range of the seeded order, so documents can be filtered with a few range bounds
    per source. This avoids shuffling the texts for a join on ``doc_id``.
    """
    sort_key = struct(_shuffle_key(mix.seed).alias("lot"), "doc_id")
    sampled_ranges = (
        mix.excerpts.groupBy("doc_id", "lap")
        .agg(F.min("first_word").alias("first"), F.sum("n_words").alias("words"))
        .join(mix.documents.select("doc_id", "source", "size"), "doc_id")
        .groupBy(
            "source",
            "lap",
            when(col("words") < col("size"), array("first", "words")).alias("part"),
        )
        .agg(F.min(sort_key).alias("lowest"), F.max(sort_key).alias("highest"))
        .groupBy("source")
        .agg(collect_list(struct("part", "lowest", "highest")).alias("takes"))
    )
    non_blank_docs = docs.filter(col("text").rlike(f"[^{WHITESPACE_CHARS}]"))
    docs_with_ranges = join_lookup(
        non_blank_docs.select(
            "source", sort_key.alias("place"), struct("*").alias("row")
        ),
        sampled_ranges,
        "source",
    )
    words = regexp_extract_all(
        "row.text", lit(f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"), 0
    )
    word_slice = col("part").cast("array<int>")
    text = when(word_slice.isNull(), col("row.text")).otherwise(
        concat_ws("", F.slice(words, word_slice[0] + 1, word_slice[1]))
    )
    sampled_docs = docs_with_ranges.select("row", "place", inline("takes")).filter(
        "place >= lowest AND place <= highest"
    )
    return sampled_docs.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no share exceeds its cap."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        shares = np.where(
            is_capped,
            caps,
            (total - caps[is_capped].sum())
            * weights
            / (weights[~is_capped].sum() or 1),
        )
        if not (shares > caps).any():
            return shares
        is_capped |= shares > caps


def sainte_lague(votes: np.ndarray, seats: int, limits: np.ndarray) -> np.ndarray:
    """Allocate ``seats`` to the highest quotients votes/1, votes/3, votes/5, ..., up to each party's limit.

    The lowest winning quotient is found by bisection, so the cost does not depend on the number of seats.
    Ties go to the earlier party. Increasing ``seats`` never reduces a party's allocation.
    """

    def count_quotients_at_least(threshold: float) -> np.ndarray:
        return np.minimum((votes / threshold + 1) // 2, limits).astype(np.int64)

    if not seats:
        return np.zeros(len(votes), np.int64)
    low = votes[votes > 0].min() / (2 * seats + 1)
    high = 2 * votes.max()
    while low < (middle := (low + high) / 2) < high:
        low, high = (
            (middle, high)
            if count_quotients_at_least(middle).sum() >= seats
            else (low, middle)
        )
    guaranteed = count_quotients_at_least(high)
    tied = count_quotients_at_least(low) - guaranteed
    return guaranteed + np.clip(
        seats - guaranteed.sum() - (np.cumsum(tied) - tied), 0, tied
    )


def _compute_shard_quotas(
    batches: Iterable[pa.RecordBatch],
    names: pa.Array,
    votes: np.ndarray,
    limits: np.ndarray,
    blocks: int,
    shard_blocks: int,
) -> Iterator[pa.RecordBatch]:
    """Compute shard quotas as differences of cumulative allocations, so rounding errors do not accumulate."""
    for batch in batches:
        for shard in batch["id"].to_pylist():
            before, after = (
                sainte_lague(votes, min(n * shard_blocks, blocks), limits)
                for n in (shard, shard + 1)
            )
            quotas = {
                "shard": [shard] * len(names),
                "source": names,
                "blocks_before": before,
                "blocks": after - before,
            }
            yield pa.record_batch(quotas).filter(after > before)


def _shuffle_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id")


def _with_word_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add the ``source_size`` and each document's ``offset`` in words, in the seeded order of its source.

    Running totals are computed per hash range (``stripe``), so a large source is never sorted in a single task.
    """
    shuffle_key = _shuffle_key(seed)
    striped_docs = doc_sizes.withColumn(
        "stripe",
        shiftright(shuffle_key, 64 - get_shuffle_partitions(doc_sizes).bit_length()),
    )
    source_window = Window.partitionBy("source")
    stripes = striped_docs.groupBy("source", "stripe").agg(F.sum("size").alias("words"))
    stripes = stripes.select(
        "source",
        "stripe",
        (F.sum("words").over(source_window.orderBy("stripe")) - col("words")).alias(
            "offset"
        ),
        F.sum("words").over(source_window).alias("source_size"),
    )
    offset_in_stripe = F.sum("size").over(
        Window.partitionBy("source", "stripe").orderBy(shuffle_key, "doc_id")
    ) - col("size")
    return (
        join_lookup(striped_docs, stripes, "source", "stripe")
        .withColumn("offset", col("offset") + offset_in_stripe)
        .drop("stripe")
    )


def _select_blocks(
    doc_offsets: DataFrame, quotas: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Fill the quotas with consecutive blocks from each source's seeded start, and range join them to documents.

    Every block is equally likely to be selected, yet documents stay whole, and none repeats before all are used.
    """
    quota_start = (col("first_block") + col("blocks_before")) * block_words
    quota_spans = _explode_span_cells(
        quotas.select(
            "source",
            "shard",
            "quota_words",
            _span(quota_start, col("blocks") * block_words),
        )
    )
    doc_spans = doc_offsets.filter("size > 0 AND target > 0").withColumn(
        "lap", explode(sequence(lit(0), lit(max_epochs)))
    )
    offset = col("lap") * col("source_size") + col("offset")
    doc_spans = _explode_span_cells(
        doc_spans.select(
            "source", "doc_id", "lap", "quota_words", _span(offset, col("size"))
        )
    )
    start = greatest("doc.span.start", "run.span.start")
    stop = least("doc.span.stop", "run.span.stop")
    first_word = start - col("doc.span.start")
    join_condition = expr("doc.source <=> run.source AND doc.cell = run.cell")
    return (
        doc_spans.alias("doc")
        .join(
            quota_spans.alias("run"),
            join_condition
            & (start < stop)
            & (_cell_index(start, "doc.quota_words") == col("doc.cell")),
        )
        .select(
            "shard",
            "doc_id",
            "lap",
            first_word.alias("first_word"),
            (stop - start).alias("n_words"),
        )
    )


def _span(start: Column, length: Column) -> Column:
    return struct(start.alias("start"), (start + length).alias("stop")).alias("span")


def _cell_index(position: Column, width_col: str = "quota_words") -> Column:
    return call_function("div", position, col(width_col))


def _explode_span_cells(spans: DataFrame) -> DataFrame:
    """Emit a row per range join bin (``cell``) a span overlaps. Bins are about one quota wide, so each has few spans."""
    return spans.withColumn(
        "cell",
        explode(
            sequence(_cell_index(col("span.start")), _cell_index(col("span.stop") - 1))
        ),
    )
