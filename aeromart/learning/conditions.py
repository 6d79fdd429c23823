"""Weather condition classification from measurements, to validate or impute manually entered labels."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lit,
    min_by,
    posexplode,
    struct,
    substring_index,
    try_divide,
)

from aeromart.days import Days
from aeromart.functions.dates import date_from_key
from aeromart.functions.text import normalize_text
from aeromart.star.model import StarSchema
from aeromart.storage.scratch import materialize

CLEAR = "clear"

# Base bin width per feature. The model does not distinguish values within the same bin.
_RESOLUTION = {"temperature": 1.0, "humidity": 2.0, "airpressure": 5.0, "wind": 2.0}

# Each grid has cells 1, 2 or 4 base bins wide over a subset of the features; 0 means the feature is ignored.
_GRIDS = sorted(
    {
        cell_sizes
        for size in (1, 2, 4)
        for cell_sizes in product((0, size), repeat=len(_RESOLUTION))
    }
)

_OUTPUT_COLUMNS = ["log_date", "log_time", "station", "observed"]


def classify_conditions(star: StarSchema, held_out: Days) -> DataFrame:
    """Return the observed and predicted condition for each reading in ``held_out``, training on earlier readings.

    Training readings are binned into grids of varying resolution. Each grid is scored by how often readings in the
    same cell share a label. The prediction is the most frequent condition in the reading's cell, using the
    highest-scoring grid where that cell is non-empty. Labels are free text and are not limited to a fixed set.
    """
    readings_df = materialize(
        star.weather().select(
            date_from_key("date_key").alias("log_date"),
            col("weather_time").alias("log_time"),
            "station",
            coalesce(
                normalize_text(substring_index("weather", ",", 1)), lit(CLEAR)
            ).alias("observed"),
            *(
                floor(col(name).cast("double") / width).alias(name)
                for name, width in _RESOLUTION.items()
            ),
        )
    )
    train_counts_df = (
        readings_df.filter(col("log_date") < held_out.first)
        .groupBy("observed", *_RESOLUTION)
        .count()
    )
    count = col("count")
    cell_agreement = F.sum(count * (count - 1.0)) / greatest(F.sum(count) - 1, lit(1))
    cells_df = materialize(
        _explode_grid_cells(train_counts_df)
        .groupBy("grid", "cell", "observed")
        .agg(F.sum(count).alias("count"))
        .groupBy("grid", "cell")
        .agg(
            _argmax_condition("observed", "count"),
            cell_agreement.cast("decimal(20,2)").alias("agreeing"),
        )
    )
    grid_scores_df = cells_df.groupBy("grid").agg(F.sum("agreeing").alias("agreement"))
    holdout_df = readings_df.filter(held_out.covers("log_date"))
    predictions_df = (
        _explode_grid_cells(holdout_df.select(*_RESOLUTION).distinct())
        .join(cells_df, ["grid", "cell"])
        .join(grid_scores_df, "grid")
        .groupBy(*_RESOLUTION)
        .agg(_argmax_condition("predicted", "agreement"))
    )
    classified_df = holdout_df.join(predictions_df, list(_RESOLUTION), "left").fillna(
        {"predicted": CLEAR}
    )
    return classified_df.select(*_OUTPUT_COLUMNS, "predicted")


def _explode_grid_cells(df: DataFrame) -> DataFrame:
    grids = expr(f"array({', '.join(f'array{cell_sizes}' for cell_sizes in _GRIDS)})")
    coords = [
        floor(try_divide(name, col("steps")[axis])).alias(name)
        for axis, name in enumerate(_RESOLUTION)
    ]
    return df.select("*", posexplode(grids).alias("grid", "steps")).withColumn(
        "cell", struct(*coords)
    )


def _argmax_condition(condition_col: str, score_col: str) -> Column:
    return min_by(condition_col, struct(-col(score_col), condition_col)).alias(
        "predicted"
    )
