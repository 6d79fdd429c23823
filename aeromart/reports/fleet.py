"""Fleet utilization reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from aeromart.functions.dates import MINUTE, elapsed_units
from aeromart.functions.money import bucket_start
from aeromart.operators.ordered import with_previous
from aeromart.star.model import StarSchema, sales_totals


def flight_duration_distribution(star: StarSchema, band_minutes: int = 30) -> DataFrame:
    """Return a histogram of flights by duration, with overnight flight counts and sales per band."""
    is_overnight = col("arrival_date_key") > col("departure_date_key")
    return (
        star.flight_sales()
        .groupBy(
            bucket_start(col("duration_minutes"), band_minutes).alias(
                "band_start_minutes"
            )
        )
        .agg(*sales_totals(), count_if(is_overnight).alias("overnight_flights"))
        .select(
            "band_start_minutes", "flights", "overnight_flights", "bookings", "revenue"
        )
    )


def fleet_type_utilization(star: StarSchema) -> DataFrame:
    """Return fleet size, idle airplane count, flight activity and sales per airplane type."""
    agg_exprs = [*sales_totals(), F.sum("flown_minutes").alias("flown_minutes")]
    airplane_totals = (
        star.flight_sales()
        .withColumn("flown_minutes", greatest("duration_minutes", lit(0)))
        .groupBy("airplane_id")
        .agg(*agg_exprs, count_distinct("departure_date_key").alias("airplane_days"))
    )
    return (
        star.airplanes()
        .join(airplane_totals, "airplane_id", "left")
        .groupBy("type_id", "type_identifier")
        .agg(
            count("*").alias("airplanes"),
            count_if(col("flights").isNull()).alias("idle_airplanes"),
            F.sum("airplane_days").alias("airplane_days"),
            *agg_exprs,
        )
        .fillna(0)
        .select(
            "type_id",
            "type_identifier",
            "airplanes",
            "idle_airplanes",
            "flights",
            "airplane_days",
            "flown_minutes",
            "bookings",
            "revenue",
        )
    )


def airplane_turnarounds(star: StarSchema) -> DataFrame:
    """Return the ground time and link type between each flight and the same airplane's previous flight."""
    departure = col("departure_datetime")
    previous_arrival = col("previous.arrival_datetime")
    link_type = (
        when(departure < previous_arrival, "overlap")
        .when(col("from_airport_id") != col("previous.to_airport_id"), "repositioned")
        .otherwise("turnaround")
    )
    flights_with_previous = with_previous(
        star.flights(),
        key=["airplane_id"],
        order=["departure_datetime", "flight_id"],
        columns=["flight_id", "arrival_datetime", "to_airport_id"],
    )
    return flights_with_previous.filter(col("previous").isNotNull()).select(
        "flight_id",
        "airplane_id",
        col("previous.flight_id").alias("previous_flight_id"),
        elapsed_units(previous_arrival, departure, MINUTE).alias("ground_minutes"),
        link_type.alias("link"),
    )
