"""Self-contained jobs that build each dimension and fact table over all source dates.

The date dimension and the facts are written to a scratch warehouse by the regular load steps and read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from aeromart.days import Days
from aeromart.sources.readers import FileSource, Source
from aeromart.sources.tables import FLIGHT
from aeromart.star import dimensions, loading
from aeromart.star.model import DerivedStar
from aeromart.star.tables import (
    BOOKING_MEASURES,
    DIM_DATE,
    DIM_ROUTE,
    FACT_BOOKING,
    ROUTE_KEY_COLUMNS,
)
from aeromart.star.warehouse import Warehouse


def build_flight_warehouse(source: Source) -> Warehouse:
    """Build a scratch warehouse with the flight facts for all dates and the dimensions needed to load them."""
    warehouse = Warehouse.in_scratch(source.spark)
    loading.load_airports_then_dependents(source, warehouse)
    loading.load_flights(source, warehouse)
    return warehouse


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the date dimension spanning all flight dates, including overnight arrivals."""
    warehouse = Warehouse.in_scratch(spark)
    flights = FileSource(spark, source_dir).read(FLIGHT)
    loading.load_date_dimension(
        warehouse, Days.spanning(flights, "departure", "arrival")
    )
    return warehouse.read(DIM_DATE)


def dim_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every airport with its display label and, where available, its geography."""
    return DerivedStar.of_files(spark, source_dir).airports()


def dim_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every airline with the label of its base airport."""
    return DerivedStar.of_files(spark, source_dir).airlines()


def dim_airplane(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every airplane with its capacity, type attributes and airline name."""
    return DerivedStar.of_files(spark, source_dir).airplanes()


def dim_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every origin-destination pair flown between known airports, with both airports' attributes."""
    star = DerivedStar.of_files(spark, source_dir)
    return dimensions.build_route_dimension(
        dimensions.distinct_airport_pairs(star.source.read(FLIGHT)), star.airports()
    )


def stable_route_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the first month's routes, then all routes, and return each route's surrogate key after each load."""
    source = FileSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    first_month = Days.months_from(source.departure_days().first, 1)
    loading.load_airports(source, warehouse)
    loading.load_routes(source.read(FLIGHT, first_month), warehouse)
    initial_keys = warehouse.read(DIM_ROUTE).select(
        *ROUTE_KEY_COLUMNS, col("route_key").alias("key_after_first")
    )
    loading.load_routes(source.read(FLIGHT), warehouse)
    first_load = when(col("key_after_first").isNull(), 2).otherwise(1)
    routes = warehouse.read(DIM_ROUTE).join(initial_keys, ROUTE_KEY_COLUMNS, "left")
    return routes.select(
        *ROUTE_KEY_COLUMNS,
        first_load.alias("first_load"),
        "key_after_first",
        "route_key"
    )


def fact_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each flight whose airline, airplane and airports exist, with date keys, duration and capacity."""
    return (
        build_flight_warehouse(FileSource(spark, source_dir))
        .flights()
        .drop("route_key")
    )


def fact_booking_by_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate bookings to one row of counts and fares per loaded flight."""
    source = FileSource(spark, source_dir)
    warehouse = build_flight_warehouse(source)
    loading.load_bookings(source, warehouse)
    bookings_with_routes = warehouse.read(FACT_BOOKING).join(
        warehouse.read(DIM_ROUTE), "route_key"
    )
    return bookings_with_routes.selectExpr(
        "flight_id",
        "departure_date_key",
        "airline_key AS airline_id",
        *ROUTE_KEY_COLUMNS,
        *BOOKING_MEASURES
    )


def fact_daily_airport_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return flights, bookings and revenue per date and airport, split into departures and arrivals."""
    warehouse = Warehouse.in_scratch(spark)
    loading.store_traffic(
        warehouse, DerivedStar.of_files(spark, source_dir).flight_sales()
    )
    return warehouse.traffic()


def fact_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one reading per date, time and station, from the first through the last departure date."""
    source = FileSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    loading.load_weather(source, warehouse, source.departure_days())
    return warehouse.weather()
