"""Training set reduction by weighted grid aggregation, without discarding rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, floor


def aggregate_to_grid(
    rows: DataFrame, categorical_cols: Sequence[str], bin_widths: Mapping[str, float]
) -> DataFrame:
    """Group by categorical and binned numeric columns, returning each cell's means and its row count as ``weight``.

    The number of cells depends on the range of the values rather than on the number of rows, so a single
    aggregation avoids repeated scans of the full table during training.
    """
    bins = {
        f"{name}_cell": floor(col(name) / width) for name, width in bin_widths.items()
    }
    means = [avg(col(name).cast("double")).alias(name) for name in bin_widths]
    return (
        rows.withColumns(bins)
        .groupBy(*categorical_cols, *bins)
        .agg(*means, count("*").alias("weight"))
        .drop(*bins)
    )
