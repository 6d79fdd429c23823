"""Apply late-arriving rows and corrections to already loaded days, which the daily refresh never reprocesses."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aeromart.days import Days
from aeromart.functions.dates import date_key, date_from_key, timestamp_ntz_lit
from aeromart.operators.joins import prefilter_by_keys
from aeromart.operators.merge import anti_join
from aeromart.plans.control import Run, read_control
from aeromart.plans.refresh import backfill
from aeromart.sources.changes import latest_booking_corrections
from aeromart.sources.readers import Source
from aeromart.sources.tables import BOOKING, BOOKING_CORRECTION, FLIGHT, WEATHER
from aeromart.star.loading import build_new_flight_facts
from aeromart.star.tables import APPLIED_BOOKING_CORRECTION, FACT_WEATHER
from aeromart.star.warehouse import Warehouse


def find_incomplete_days(source: Source, warehouse: Warehouse) -> Days:
    """Return the days through the watermark with valid flights or weather readings missing from the warehouse."""
    loaded_days = Days(
        source.departure_days().first, read_control(warehouse).last_loaded_date
    )
    missing_flights = build_new_flight_facts(
        warehouse.amend(source).read(FLIGHT, loaded_days), source, warehouse
    )
    readings = (
        source.read(WEATHER, loaded_days)
        .select(date_key("log_date"), "log_time", "station")
        .distinct()
    )
    missing_readings = anti_join(
        readings.toDF(*FACT_WEATHER.key), warehouse.weather(), FACT_WEATHER.key
    )
    return _days_from_date_keys(
        missing_readings.select("date_key").union(
            missing_flights.select("departure_date_key")
        )
    )


def repair_late_rows(source: Source, warehouse: Warehouse) -> Run | None:
    """Backfill only the days with missing rows, in one run. Return None if there are none."""
    days = find_incomplete_days(source, warehouse)
    return backfill(source, warehouse, days) if days else None


def find_corrected_days(
    source: Source, warehouse: Warehouse, since: datetime = datetime.min
) -> Days:
    """Return the days of stored flights referenced by any version of a booking corrected at or after ``since``."""
    corrections = source.read(BOOKING_CORRECTION)
    corrected_ids = (
        corrections.filter(col("changed_at") >= timestamp_ntz_lit(since))
        .select("booking_id")
        .distinct()
    )
    original_bookings = prefilter_by_keys(
        source.read(BOOKING), corrected_ids, "booking_id"
    )
    changes = corrections.unionByName(
        warehouse.read(APPLIED_BOOKING_CORRECTION)
    ).select(*BOOKING.columns)
    booking_versions = original_bookings.unionByName(changes).join(
        corrected_ids, "booking_id", "left_semi"
    )
    flights = warehouse.flights().join(
        booking_versions.select("flight_id").distinct(), "flight_id"
    )
    return _days_from_date_keys(flights.select("departure_date_key"))


def replay_corrected_days(
    source: Source, warehouse: Warehouse, since: datetime = datetime.min
) -> Run | None:
    """Apply booking corrections to the booking and traffic facts by reprocessing only the affected days.

    Each booking's latest correction is persisted, so later loads apply it even if the feed no longer contains it.
    The affected days are checkpointed first, so that a restart completes an interrupted run.
    """
    checkpointed_days = map(
        date.fromisoformat, warehouse.notes.read().get("correcting", ())
    )
    days = Days.of([*find_corrected_days(source, warehouse, since), *checkpointed_days])
    warehouse.notes.update(correcting=[*map(str, days)])
    corrections_table = warehouse.table(APPLIED_BOOKING_CORRECTION)
    recent_corrections = source.read(BOOKING_CORRECTION).filter(
        col("changed_at") >= timestamp_ntz_lit(since)
    )
    corrections_table.replace(
        latest_booking_corrections(
            corrections_table.read().unionByName(recent_corrections)
        )
    )
    run = backfill(source, warehouse, days) if days else None
    warehouse.notes.update(correcting=[])
    return run


def _days_from_date_keys(date_keys: DataFrame) -> Days:
    return Days.occurring(
        date_keys.toDF("key").distinct().select(date_from_key("key").alias("day")),
        "day",
    )
