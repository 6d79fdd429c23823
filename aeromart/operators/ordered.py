"""Skew-resistant operators over ordered rows that avoid sending all of a key's rows to one task.

Each splits a key's rows into blocks, contiguous ranges of the sort order, and processes them in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    lag,
    lead,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec


def with_previous(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null for its first row.

    ``order`` must be unique within a key. Range partitioning produces evenly sized blocks, even when many of a
    key's rows share a timestamp. The lag is computed within each block first; then only the first and last row
    of each block are windowed together to fill in the values across block boundaries.
    """
    value = struct(*columns)
    block_window = Window.partitionBy(*key, "block").orderBy(*order)
    is_boundary = col("previous").isNull() | col("ends_block")
    boundary_window = Window.partitionBy(
        *key, when(~is_boundary, col("block"))
    ).orderBy(*order)
    return (
        rows.repartitionByRange(*key, *order)
        .withColumn("block", spark_partition_id())
        .withColumns(
            {
                "previous": lag(value).over(block_window),
                "ends_block": lead(lit(1)).over(block_window).isNull(),
            }
        )
        .withColumn("previous", coalesce("previous", lag(value).over(boundary_window)))
        .drop("block", "ends_block")
    )


def assign_overlapping_blocks(
    rows: DataFrame, position: str, block_length: int, reach: Column | int
) -> DataFrame:
    """Assign each row a ``block`` by its non-negative ``position``, with overlap for forward-looking windows.

    A row within ``reach`` after the end of a block is also replicated into that block, with ``at_home`` false.
    """
    primary_block = call_function("div", col(position), lit(block_length))
    first_block = call_function("div", col(position) - reach, lit(block_length))
    replicated = rows.withColumn("block", explode(sequence(first_block, primary_block)))
    return replicated.withColumn("at_home", col("block") == primary_block)


def forward_rolling_sum(column: str, window: WindowSpec, reach: int) -> Column:
    """Sum ``column`` over the range from the current position to ``reach`` ahead, inclusive.

    Spark recomputes a sliding frame for every row; the difference of two cumulative sums takes linear time.
    """
    sum_through_end = F.sum(column).over(
        window.rangeBetween(Window.unboundedPreceding, reach)
    )
    sum_before_start = F.sum(column).over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return sum_through_end - coalesce(sum_before_start, lit(0))


def exact_median(
    rows: DataFrame,
    key: Sequence[str],
    value: str,
    block_width: int,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute the exact ``median`` of ``value`` per key, averaging the two middle values for an even count.

    Each row counts as ``weight`` occurrences of its value.

    Spark's built-in median holds all of a key's distinct values in memory. This counts values per block of
    ``block_width``, finds the one or two blocks containing the median, and sorts only their values.
    """
    counts = (
        rows.dropna(subset=[*key, value])
        .groupBy(*key, value)
        .agg(F.sum(lit(weight)).alias("count"))
    )
    counts = counts.withColumn(
        "block", coalesce(floor(col(value) / block_width), lit(0))
    )

    def running_count(partition_columns: Sequence[str], order: str) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(order)
        return F.sum("count").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    preceding_count = col("through") - col("count")
    cumulative_count = col("through")
    total = col("total")
    contains_median = (2 * preceding_count <= total) & (2 * cumulative_count >= total)
    median_blocks = (
        counts.groupBy(*key, "block")
        .agg(F.sum("count").alias("count"))
        .withColumn("through", running_count(key, "block"))
        .withColumn("total", F.sum("count").over(Window.partitionBy(*key)))
        .filter(contains_median)
        .select(*key, "block", preceding_count.alias("below_block"), "total")
    )
    return (
        counts.join(median_blocks, [*key, "block"])
        .withColumn(
            "through", col("below_block") + running_count([*key, "block"], value)
        )
        .filter(contains_median)
        .groupBy(*key)
        .agg(avg(value).cast("double").alias("median"))
    )
