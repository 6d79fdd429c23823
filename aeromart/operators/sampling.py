"""Deterministic, fixed-size sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, xxhash64

from aeromart.operators.ranking import top_n_per_group
from aeromart.storage.scratch import materialize_with_metrics

OVERSAMPLING_FACTOR = 4


def sample_per_group(
    rows: DataFrame,
    group_sizes: DataFrame,
    group_col: str,
    id_col: str,
    sample_size: int,
    seed: int = 0,
) -> DataFrame:
    """Return a uniform sample of exactly ``sample_size`` rows per group, or all rows of smaller groups.

    ``group_sizes`` must contain the exact ``group_size`` of every group. That column is included in the output.

    Each row gets a score between 0 and 1 from the hash of its unique id, and the lowest scores are selected, so
    the result is independent of row order. Only rows below a score threshold are shuffled and ranked, a small
    multiple of ``sample_size`` per group. If that yields too few rows, the threshold is raised, so the result
    always matches that of ranking every row.
    """
    group_size = col("group_size")
    group_sizes, size_metrics = materialize_with_metrics(
        group_sizes,
        smallest=F.min(group_size),
        largest=F.max(group_size),
        wanted=F.sum(least(group_size, lit(sample_size))),
    )
    score = xxhash64(id_col, lit(seed)) / 2.0**64 + 0.5
    candidates_per_group = sample_size
    while True:
        candidates_per_group *= OVERSAMPLING_FACTOR
        # The loosest threshold is group-independent, so Spark applies it at the scan, before any join.
        candidates = rows.filter(
            score <= candidates_per_group / (size_metrics["smallest"] or 1)
        ).join(group_sizes, group_col)
        top_rows = top_n_per_group(
            candidates.filter(score * group_size <= candidates_per_group),
            sample_size,
            [group_col],
            [score, col(id_col)],
        )
        sample, sample_metrics = materialize_with_metrics(
            top_rows.select(*rows.columns, group_size), count=count("*")
        )
        if (
            sample_metrics["count"] >= (size_metrics["wanted"] or 0)
            or candidates_per_group >= size_metrics["largest"]
        ):
            return sample
