"""Standalone model queries. Predictive models hold out the last two weeks of source data and train on the rest."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.days import Days
from aeromart.learning import airports, conditions, flights
from aeromart.learning.holdout import get_holdout_range
from aeromart.sources.tables import WEATHER
from aeromart.star.model import DerivedStar


def predict_flight_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return actual and predicted duration for each holdout flight, using distance and airplane as features."""
    star = DerivedStar.of_files(spark, source_dir)
    return flights.predict_duration(star, get_holdout_range(star.departure_days()))


def predict_mean_fare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return actual and predicted mean fare for each holdout flight, using distance, airline and weekday."""
    star = DerivedStar.of_files(spark, source_dir)
    return flights.predict_mean_fare(star, get_holdout_range(star.departure_days()))


def predict_flight_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return actual and predicted bookings for each holdout flight, using capacity, airline, weekday and hour."""
    star = DerivedStar.of_files(spark, source_dir)
    return flights.predict_bookings(star, get_holdout_range(star.departure_days()))


def forecast_airport_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return actual and forecast departures per airport and holdout day, using the airport's historical traffic."""
    star = DerivedStar.of_files(spark, source_dir)
    return airports.forecast_departures(star, get_holdout_range(star.departure_days()))


def classify_weather_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the reported and predicted condition for each holdout weather reading, using its measurements."""
    star = DerivedStar.of_files(spark, source_dir)
    return conditions.classify_conditions(
        star, get_holdout_range(Days.spanning(star.source.read(WEATHER), "log_date"))
    )


def cluster_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster airports into five segments by traffic, reach, bookings per flight and fare level, over all dates."""
    return airports.segment_airports(DerivedStar.of_files(spark, source_dir))
