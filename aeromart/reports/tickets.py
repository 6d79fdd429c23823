"""Booking-level summaries that stay small at any data volume: sketches, heavy hitters and samples."""

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
)

from aeromart.days import Days
from aeromart.functions.dates import date_from_key, month_start
from aeromart.functions.money import ratio
from aeromart.operators.joins import prefilter_by_keys, salted_join
from aeromart.operators.sampling import OVERSAMPLING_FACTOR, sample_per_group
from aeromart.schema import Field, TableSchema
from aeromart.star.model import StarSchema
from aeromart.star.tables import ROUTE_KEY_COLUMNS
from aeromart.storage.scratch import materialize, materialize_with_metrics
from aeromart.storage.table import Table

FARE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2**13 registers give a standard error of 1.15% in about 4 kB.
SKETCH_SIZE_LOG2 = 13

PASSENGER_SKETCH = TableSchema(
    "passenger_sketch",
    (
        Field("departure_date_key", "int"),
        Field("airline_id", "bigint"),
        Field("bookings", "bigint"),
        Field("passengers", "binary"),
    ),
    key=("departure_date_key", "airline_id"),
    day_column="departure_date_key",
)


def fare_percentiles(star: StarSchema, bookings: DataFrame) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile ticket price per airline and month."""
    quantiles = percentile_approx(
        "price", list(FARE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        star.tickets(
            bookings,
            "airline_id",
            month_start("departure_datetime").alias("month_start"),
        )
        .groupBy("airline_id", "month_start")
        .agg(
            count("*").alias("bookings"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(FARE_QUANTILES)
            ),
        )
    )


def store_passenger_sketches(
    star: StarSchema, bookings: DataFrame, table: Table, days: Days | None = None
) -> int:
    """Write a HyperLogLog sketch of non-null passenger IDs per airline and day, overwriting those for ``days``."""
    tickets = star.tickets(bookings, *PASSENGER_SKETCH.key).filter(
        col("passenger_id").isNotNull()
    )
    if days is not None:
        tickets = tickets.filter(days.covers_key("departure_date_key"))
    sketches = tickets.groupBy(*PASSENGER_SKETCH.key).agg(
        count("*").alias("bookings"),
        hll_sketch_agg("passenger_id", SKETCH_SIZE_LOG2).alias("passengers"),
    )
    return table.replace(sketches, days)


def estimate_distinct_passengers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct passengers per airline, by month and overall (period ``all``)."""
    periods = array(
        date_format(date_from_key("departure_date_key"), "yyyy-MM"), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("airline_id", "period")
        .agg(
            F.sum("bookings").alias("bookings"),
            hll_sketch_estimate(hll_union_agg("passengers")).alias("passengers"),
        )
    )


def busiest_routes(star: StarSchema, min_share: float = 0.0015) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all bookings.

    Counts are exact: bookings are already aggregated per flight, so a sketch would be no cheaper.
    """
    per_route = (
        star.booked_flights()
        .groupBy(*ROUTE_KEY_COLUMNS)
        .agg(F.sum("booking_count").alias("estimated_bookings"))
    )
    per_route, metrics = materialize_with_metrics(
        per_route, total=F.sum("estimated_bookings")
    )
    total = lit(metrics["total"]).cast("long")
    return per_route.filter(col("estimated_bookings") >= total * min_share).withColumn(
        "total_bookings", total
    )


def sample_bookings(
    star: StarSchema, bookings: DataFrame, per_airline: int = 200
) -> DataFrame:
    """Return a deterministic sample of bookings stratified by airline; ``weight`` scales it to airline totals.

    To keep join inputs small, large airlines' bookings are downsampled at the scan and small airlines' bookings
    are prefiltered by flight ID. The size threshold is the point at which both strategies retain equally many rows.
    """
    flights = materialize(
        star.booked_flights().select("flight_id", "airline_id", "booking_count")
    )
    sizes = flights.groupBy("airline_id").agg(
        F.sum("booking_count").alias("group_size")
    )
    sizes, metrics = materialize_with_metrics(sizes, mean=avg("group_size"))
    is_small = col("group_size") < sqrt(
        OVERSAMPLING_FACTOR * per_airline * (metrics["mean"] or 0)
    )

    def sample(candidates: DataFrame, airline_sizes: DataFrame) -> DataFrame:
        tickets = salted_join(
            candidates, flights.drop("booking_count"), "flight_id", "booking_id"
        )
        return sample_per_group(
            tickets, airline_sizes, "airline_id", "booking_id", per_airline
        )

    bookings = bookings.select("booking_id", "flight_id", "price")
    small_airline_bookings = prefilter_by_keys(
        bookings,
        flights.join(sizes.filter(is_small), "airline_id", "left_semi"),
        "flight_id",
    )
    sampled = sample(bookings, sizes.filter(~is_small)).unionByName(
        sample(small_airline_bookings, sizes.filter(is_small))
    )
    group_size = col("group_size")
    weight = ratio(group_size, least(group_size, lit(per_airline))).alias("weight")
    return sampled.select(
        "booking_id",
        "airline_id",
        "flight_id",
        "price",
        group_size.alias("airline_bookings"),
        weight,
    )
