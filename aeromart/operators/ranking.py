"""Top-k selection and case- and accent-insensitive grouping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number

from aeromart.functions.text import collate_ci_ai


def top_n(
    rows: DataFrame, limit: int, measure: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the top ``limit`` rows by ``measure``, with ``rank_no`` as the first column.

    Ties are broken by ``tie_breakers`` ascending, nulls last. The limit is applied before the ranking window.
    """
    order = [desc(measure), *(asc_nulls_last(name) for name in tie_breakers)]
    rank_no = row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(limit).select(rank_no.alias("rank_no"), "*")


def top_n_per_group(
    rows: DataFrame, limit: int, group_columns: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``rank_no``.

    Spark applies the limit within each task before the shuffle, so a large group is never sent to one task in full.
    """
    rank_no = row_number().over(Window.partitionBy(*group_columns).orderBy(*order))
    return rows.withColumn("rank_no", rank_no).filter(col("rank_no") <= limit)


def group_by_collated(
    rows: DataFrame, columns: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate by ``columns``, ignoring case and accents, and label each group with its minimum original values."""
    string_columns = {name for name, dtype in rows.dtypes if dtype == "string"}
    keys = {
        f"{name}_group": collate_ci_ai(name) if name in string_columns else col(name)
        for name in columns
    }
    display_columns = [F.min(name).alias(name) for name in columns]
    return (
        rows.withColumns(keys)
        .groupBy(*keys)
        .agg(*display_columns, *measures)
        .drop(*keys)
    )
