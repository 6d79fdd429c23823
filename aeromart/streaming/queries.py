"""Standalone entry points for the streaming jobs. Each streams a source table once and returns the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aeromart.quality.validation import daily_volumes
from aeromart.sources.readers import FileSource
from aeromart.sources.tables import BOOKING, BOOKING_CORRECTION, FLIGHT, WEATHER
from aeromart.star.model import DerivedStar
from aeromart.star.warehouse import Warehouse
from aeromart.storage.scratch import create_scratch_folder
from aeromart.streaming.bookings import apply_booking_corrections, update_booking_rollup
from aeromart.streaming.flights import (
    count_closed_days,
    route_late_flights,
    update_hourly_traffic,
)
from aeromart.streaming.warehouse import load_streamed_weather, refresh_from_stream


def stream_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load closed business days from the flight stream and return the fact table volumes per loaded day."""
    source = FileSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    refresh_from_stream(
        source.stream(FLIGHT), source, warehouse, create_scratch_folder(spark)
    )
    volumes = daily_volumes(warehouse).filter(col("flights") > 0)
    return volumes.select(
        "business_date",
        "flights",
        "booked_flights",
        "bookings",
        "revenue",
        "weather_rows",
    )


def stream_closed_day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count flights per business day, excluding late records. Each day is emitted once, when it closes."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", "4")
    return count_closed_days(
        FileSource(isolated_session, source_dir).stream(FLIGHT),
        create_scratch_folder(spark),
    )


def stream_late_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the repair queue of flights received after their business day closed."""
    _, repair_queue = route_late_flights(
        FileSource(spark, source_dir).stream(FLIGHT), create_scratch_folder(spark)
    )
    return repair_queue.select(
        "flight_id", "business_date", "closed_at", "received_at", "minutes_late"
    )


def stream_airport_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return hourly departure and arrival counts per airport, including open business days."""
    source = FileSource(spark, source_dir)
    return update_hourly_traffic(
        source.stream(FLIGHT), source, create_scratch_folder(spark)
    ).drop("date_key")


def stream_booking_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return booking counts and fares per flight, aggregated incrementally from the booking stream."""
    source = FileSource(spark, source_dir)
    rollup = update_booking_rollup(
        source.stream(BOOKING), DerivedStar(source), create_scratch_folder(spark)
    )
    return rollup.drop("departure_date_key")


def stream_booking_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return booking and revenue totals and deltas for the flights affected by streamed corrections."""
    source = FileSource(spark, source_dir)
    return apply_booking_corrections(
        source.stream(BOOKING_CORRECTION),
        source.read(BOOKING),
        create_scratch_folder(spark),
    )


def stream_weather_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the weather fact table, deduplicating streamed readings by keeping the first received."""
    warehouse = Warehouse.in_scratch(spark)
    load_streamed_weather(
        FileSource(spark, source_dir).stream(WEATHER),
        warehouse,
        create_scratch_folder(spark),
    )
    return warehouse.weather()
