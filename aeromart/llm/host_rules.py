"""Document quality rules, and filtering of hosts with a high failure rate."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from aeromart.llm.batches import map_texts
from aeromart.llm.lookup import join_lookup
from aeromart.storage.scratch import materialize, materialize_with_metrics

# Characters that are common in markup and spam but rare in prose.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_duplicate_lines_per_word: float = 0.05
    mean_word_length: tuple[float, float] = (2, 12)
    max_host_failure_rate: float = 0.5

    def fails_base(self) -> Column:
        """Flag documents that are too short or too repetitive; these are rejected regardless of host."""
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def fails_any(self) -> Column:
        n_words = col("n_words")
        return (
            self.fails_base()
            | (col("n_symbols") > self.max_symbols_per_word * n_words)
            | (col("n_dup_lines") > self.max_duplicate_lines_per_word * n_words)
            | ~col("word_chars").between(
                *(length * n_words for length in self.mean_word_length)
            )
        )


def apply_host_rules(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's quality metrics, rule failure flags, smoothed host failure rate and ``kept`` flag.

    ``host`` can be any expression, such as ``F.try_parse_url("url", F.lit("HOST"))``. Each host's failure rate is
    shrunk toward the corpus rate using a beta prior fitted to all hosts, so a small host is not rejected over a few
    bad pages. A document is kept unless it fails the base rules or its host's rate exceeds the threshold.

    Null or empty text has no words and fails. Rows with a null host are filtered by the base rules only. Texts are
    measured without truncation. Every row is counted and returned, including duplicates and rows with a null id.
    """
    metrics_df = map_texts(
        docs.select("doc_id", host.alias("host"), "text"),
        lambda texts: zip(
            *(_compute_text_metrics(text, rules.repeat_window) for text in texts)
        ),
        _METRICS_SCHEMA,
        carried=("doc_id", "host"),
    )
    flagged_df = materialize(
        metrics_df.withColumns(
            {"base_failed": rules.fails_base(), "any_failed": rules.fails_any()}
        )
    )
    is_host_rejected = coalesce(
        col("host_failure_rate") > rules.max_host_failure_rate, lit(False)
    )
    return (
        join_lookup(flagged_df, host_failure_rates(flagged_df), "host", how="left")
        .withColumn("host_rejected", is_host_rejected)
        .withColumn("kept", ~col("base_failed") & ~is_host_rejected)
    )


def host_failure_rates(flagged_df: DataFrame) -> DataFrame:
    """Return the posterior mean ``any_failed`` rate for each ``host``, under an empirical beta prior."""
    size = col("size").cast("double")
    failures = col("failures").cast("double")
    hosts, metrics = materialize_with_metrics(
        flagged_df.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(count("*").alias("size"), count_if("any_failed").alias("failures")),
        hosts=count("*"),
        documents=F.sum(size),
        failures=F.sum(failures),
        squared_sizes=F.sum(size * size),
        squared_rates=F.sum(failures * failures / size),
    )
    alpha, beta = _fit_beta_prior(**metrics)
    return hosts.select(
        "host", ((failures + alpha) / (size + alpha + beta)).alias("host_failure_rate")
    )


def _fit_beta_prior(
    hosts: int,
    documents: float,
    failures: float,
    squared_sizes: float,
    squared_rates: float,
) -> tuple[float, float]:
    """Fit a beta-binomial by the method of moments (Kleinman, 1973).

    Falls back to a uniform prior when the between-host variance cannot be estimated.
    """
    if hosts < 2 or hosts == documents or failures in (0, documents):
        return 1.0, 1.0
    mean = failures / documents
    overdispersion = (squared_rates - documents * mean**2) / (mean * (1 - mean)) - (
        hosts - 1
    )
    correlation = overdispersion / (documents - squared_sizes / documents - (hosts - 1))
    concentration = 1 / min(max(correlation, 1e-9), 1.0) - 1
    return mean * concentration, (1 - mean) * concentration


def _compute_text_metrics(text: bytes, window: int) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_words_in_repeats(words, window),
    )


def _count_words_in_repeats(words: list[bytes], ngram_size: int) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(ngram_size))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return ngram_size + sum(
        min(next_start - start, ngram_size)
        for start, next_start in zip(starts, starts[1:])
    )
