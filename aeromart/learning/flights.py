"""Regression models for flight duration, mean fare and bookings.

Each function trains on flights departing before ``held_out`` and returns the actual and predicted values
for flights departing within it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofweek, hour, log, log1p, when

from aeromart.days import Days, key_of
from aeromart.learning.effects import EffectsModel
from aeromart.star.dimensions import with_distance
from aeromart.star.model import StarSchema
from aeromart.storage.scratch import materialize

PLAUSIBLE_DURATION_MINUTES = (1, 1440)

# Approximate time and cost overhead of taxiing, climbing and landing, expressed as extra distance.
DISTANCE_OFFSET_KM = 300


def predict_duration(star: StarSchema, held_out: Days) -> DataFrame:
    """Predict minutes from distance, capacity and airline, for flights with coordinates and a plausible duration."""
    flights_df = with_distance(star.flights(), star.airports())
    flights_df = flights_df.filter(
        col("distance_km").isNotNull() & _has_plausible_duration()
    )
    numeric_features = {
        "log_distance": _log_distance(),
        "log_capacity": _log_capacity(),
    }
    predictions_df = _fit_and_predict(
        flights_df,
        held_out,
        "duration_minutes",
        numeric_features,
        ["airline_id"],
        default=90.0,
    )
    return predictions_df.select(
        "flight_id", "duration_minutes", col("predicted").alias("predicted_minutes")
    )


def predict_mean_fare(star: StarSchema, held_out: Days) -> DataFrame:
    """Predict a booked flight's mean fare from airline, weekday and distance (or duration if distance is null)."""
    flights_df = with_distance(star.booked_flights(), star.airports())
    distance_proxy = when(
        col("distance_km").isNull() & _has_plausible_duration(), log("duration_minutes")
    )
    numeric_features = {"log_distance": _log_distance(), "log_duration": distance_proxy}
    predictions_df = _fit_and_predict(
        flights_df,
        held_out,
        "average_price",
        numeric_features,
        ["airline_id", "weekday"],
        0.0,
    )
    return predictions_df.select(
        "flight_id", "average_price", col("predicted").alias("predicted_price")
    )


def predict_bookings(star: StarSchema, held_out: Days) -> DataFrame:
    """Predict bookings from capacity, airline, weekday and hour, for flights with positive capacity."""
    flights_df = star.flight_sales().filter(col("capacity") > 0)
    categorical_cols = ["airline_id", "weekday", "hour"]
    predictions_df = _fit_and_predict(
        flights_df,
        held_out,
        "bookings",
        {"log_capacity": _log_capacity()},
        categorical_cols,
        0.0,
    )
    return predictions_df.select(
        "flight_id",
        "capacity",
        "bookings",
        col("predicted").alias("predicted_bookings"),
    )


def _fit_and_predict(
    flights_df: DataFrame,
    held_out: Days,
    target_col: str,
    numeric_features: Mapping[str, Column],
    categorical_cols: Sequence[str],
    default: float,
) -> DataFrame:
    time_features = {
        "weekday": dayofweek("departure_datetime"),
        "hour": hour("departure_datetime"),
    }
    columns = [
        "flight_id",
        "departure_date_key",
        "capacity",
        target_col,
        *numeric_features,
        *categorical_cols,
    ]
    features_df = materialize(
        flights_df.withColumns({**numeric_features, **time_features}).select(*columns)
    )
    train_df = features_df.filter(col("departure_date_key") < key_of(held_out.first))
    model = EffectsModel.fit(
        train_df, target_col, list(numeric_features), categorical_cols, default
    )
    return model.predict(
        features_df.filter(held_out.covers_key("departure_date_key")), "predicted"
    )


def _has_plausible_duration() -> Column:
    return col("duration_minutes").between(*PLAUSIBLE_DURATION_MINUTES)


def _log_distance() -> Column:
    return log(col("distance_km") + DISTANCE_OFFSET_KM)


def _log_capacity() -> Column:
    return when(col("capacity") > 0, log1p("capacity"))
