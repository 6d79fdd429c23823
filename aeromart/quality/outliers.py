"""Outlier detection for loaded data that is valid but implausible."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    dayofweek,
    greatest,
    lit,
    median,
    try_divide,
    when,
)

from aeromart.functions.text import normalize_text
from aeromart.operators.joins import find_hot_keys
from aeromart.operators.merge import union_all
from aeromart.reports.traffic import daily_departures
from aeromart.star.model import StarSchema

# Scale factor and standard outlier threshold for the Iglewicz-Hoaglin modified z-score.
MAD_TO_Z = 0.6745
ANOMALY_THRESHOLD = 3.5

# Aggregating half a million seats needs a hash table of a few tens of megabytes.
BOOKINGS_PER_TASK = 500_000


def overbooked_flights(star: StarSchema, bookings: DataFrame) -> DataFrame:
    """Return flights with more bookings than capacity or a double-sold seat. Blank seats count as unassigned."""
    flights = star.flights()
    return (
        union_all(
            flights.join(_aggregate_seat_counts(seats), "flight_id")
            for seats in _partition_seats_by_skew(bookings)
        )
        .withColumn(
            "excess_bookings", greatest(col("bookings") - col("capacity"), lit(0))
        )
        .filter((col("excess_bookings") > 0) | (col("double_sold_seats") > 0))
        .select(
            "flight_id",
            "capacity",
            "bookings",
            "excess_bookings",
            "unassigned",
            "double_sold_seats",
        )
    )


def _partition_seats_by_skew(bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split booked seats into non-skewed and hot-key flights to limit the aggregation size per task.

    Seats are nearly unique on a non-skewed flight, so map-side aggregation saves nothing. These rows are
    repartitioned by flight, with the partition count scaled to booking volume. Hot-key flights repeat seats, so they
    stay in their input partitions for map-side aggregation. The choice of hot keys never affects the result.
    """
    seats = bookings.filter(col("flight_id").isNotNull()).select(
        "flight_id", normalize_text("seat").alias("seat")
    )
    is_hot_key = col("flight_id").isin(find_hot_keys(seats, "flight_id"))
    shuffle_partitions = int(
        bookings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        shuffle_partitions, math.ceil(bookings.count() / BOOKINGS_PER_TASK)
    )
    return seats.filter(~is_hot_key).repartition(
        num_partitions, "flight_id"
    ), seats.filter(is_hot_key)


def _aggregate_seat_counts(seats: DataFrame) -> DataFrame:
    is_assigned = col("seat").isNotNull()
    return (
        seats.groupBy("flight_id", "seat")
        .count()
        .groupBy("flight_id")
        .agg(
            F.sum("count").alias("bookings"),
            F.sum(when(is_assigned, 0).otherwise(col("count"))).alias("unassigned"),
            count_if(is_assigned & (col("count") > 1)).alias("double_sold_seats"),
        )
    )


def traffic_anomalies(star: StarSchema) -> DataFrame:
    """Compute a modified z-score for each airport's daily departing bookings against its weekday median.

    The score is null if the airport's median absolute deviation is zero. Each airport has one row per day
    regardless of traffic volume, so the exact medians run over small window partitions.
    """
    airport_window = Window.partitionBy("airport_id")
    weekday_window = Window.partitionBy("airport_id", dayofweek("business_date"))
    deviation = col("bookings") - col("expected")
    return (
        daily_departures(
            star.flight_sales(), star.departure_days(), bookings=F.sum("bookings")
        )
        .withColumn("expected", median("bookings").over(weekday_window))
        .withColumn(
            "score",
            try_divide(
                MAD_TO_Z * deviation, median(F.abs(deviation)).over(airport_window)
            ),
        )
        .withColumn(
            "anomalous", coalesce(F.abs("score") > ANOMALY_THRESHOLD, lit(False))
        )
    )
