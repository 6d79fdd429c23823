"""Build the four fact tables from source rows. Airlines, airplanes and airports are referenced by source id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from aeromart.functions.dates import MINUTE, date_key, elapsed_units
from aeromart.functions.money import mean_price, money_sum, price_sum
from aeromart.operators.joins import salted_join
from aeromart.operators.merge import first_per_key, first_per_key_in_groups
from aeromart.star.tables import BOOKING_MEASURES, FACT_WEATHER

MOVEMENT_SIDES = ("departure", "arrival")


def build_flight_facts(
    flights: DataFrame,
    airlines: DataFrame,
    airplanes: DataFrame,
    airports: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Build fact rows for flights whose airline, airplane and both airports exist, keeping ``extra_columns``.

    Only the airplane dimension can be too large to broadcast, so that join is salted to handle skewed keys.
    """
    valid_flights = (
        salted_join(
            flights,
            airplanes.select("airplane_id", "capacity"),
            "airplane_id",
            "flight_id",
        )
        .join(airlines.select("airline_id"), "airline_id", "left_semi")
        .join(
            airports.selectExpr("airport_id AS from_airport"),
            "from_airport",
            "left_semi",
        )
        .join(
            airports.selectExpr("airport_id AS to_airport"), "to_airport", "left_semi"
        )
    )
    return valid_flights.select(
        "flight_id",
        "flightno",
        date_key("departure").alias("departure_date_key"),
        date_key("arrival").alias("arrival_date_key"),
        "airline_id",
        "airplane_id",
        col("from_airport").alias("from_airport_id"),
        col("to_airport").alias("to_airport_id"),
        col("departure").alias("departure_datetime"),
        col("arrival").alias("arrival_datetime"),
        elapsed_units("departure", "arrival", MINUTE)
        .cast("int")
        .alias("duration_minutes"),
        "capacity",
        lit(1).alias("flight_count"),
        *extra_columns,
    )


def booking_measures(bookings: DataFrame) -> DataFrame:
    """Aggregate booking counts and fares per ``flight_id``.

    Aggregating before any join lets partial aggregation reduce each flight's bookings to one row per task.
    """
    totals = bookings.groupBy("flight_id").agg(
        count("*").alias("booking_count"),
        count("seat").alias("booked_seat_count"),
        price_sum("price").alias("total_revenue"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return totals.withColumn("average_price", average_price()).select(
        "flight_id", *BOOKING_MEASURES
    )


def average_price() -> Column:
    return mean_price("total_revenue", "booking_count")


def with_sales(flights: DataFrame, measures: DataFrame) -> DataFrame:
    """Add ``flights`` = 1 to each flight, plus ``bookings`` and ``revenue``, which are 0 if it has no bookings."""
    sales = measures.selectExpr(
        "flight_id", "booking_count AS bookings", "total_revenue AS revenue"
    )
    flights_with_count = flights.withColumn("flights", lit(1))
    return flights_with_count.join(sales, "flight_id", "left").fillna(
        0, ["bookings", "revenue"]
    )


def explode_movements(flights: DataFrame) -> DataFrame:
    """Explode flights into departure and arrival rows with ``side``, ``airport_id``, ``date_key`` and ``instant``."""

    def select_by_side(departure_col: str, arrival_col: str) -> Column:
        return when(col("side") == "departure", col(departure_col)).otherwise(
            col(arrival_col)
        )

    return flights.withColumn("side", explode(lit(list(MOVEMENT_SIDES)))).withColumns(
        {
            "airport_id": select_by_side("from_airport_id", "to_airport_id"),
            "date_key": select_by_side("departure_date_key", "arrival_date_key"),
            "instant": select_by_side("departure_datetime", "arrival_datetime"),
        }
    )


def build_traffic_facts(flight_sales: DataFrame) -> DataFrame:
    """Aggregate flights, bookings and revenue per date and airport. A flight counts in full at both airports."""
    is_side = {side: col("side") == side for side in MOVEMENT_SIDES}
    return (
        explode_movements(flight_sales)
        .groupBy("date_key", "airport_id")
        .agg(
            *(count_if(is_side[side]).alias(f"{side}_flights") for side in is_side),
            *(
                F.sum(when(is_side[side], col("bookings")).otherwise(0)).alias(
                    f"{side}_bookings"
                )
                for side in is_side
            ),
            *(
                money_sum(when(is_side[side], col("revenue")).otherwise(0)).alias(
                    f"{side}_revenue"
                )
                for side in is_side
            ),
        )
    )


def build_weather_facts(
    readings: DataFrame,
    first_received_wins: bool = False,
    grouped_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate readings by date, time and station.

    Keeps the reading that sorts first by value, or the earliest received if ``first_received_wins`` is set.
    If ``grouped_by``, a subset of the key columns, is given, the result is partitioned by it.
    """
    order_by = ["received_at"] if first_received_wins else []
    renamed = (
        readings.withColumn("date_key", date_key("log_date"))
        .withColumnsRenamed({"log_time": "weather_time", "temp_c": "temperature"})
        .select(*FACT_WEATHER.columns, *order_by)
    )
    if grouped_by:
        return first_per_key_in_groups(
            renamed, FACT_WEATHER.key, grouped_by, order_by
        ).select(*FACT_WEATHER.columns)
    return first_per_key(renamed, FACT_WEATHER.key, order_by).select(
        *FACT_WEATHER.columns
    )
