"""Standalone data quality queries. Those that need stored facts load a scratch warehouse first."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.plans.refresh import full_rebuild, initial_load
from aeromart.quality import feeds, outliers, rules, validation
from aeromart.quality.quarantine import Quarantine
from aeromart.sources.changes import without_late_rows
from aeromart.sources.readers import FileSource
from aeromart.sources.tables import BOOKING, FLIGHT_REVISION, WEATHER
from aeromart.star import loading
from aeromart.star.model import DerivedStar
from aeromart.star.queries import build_flight_warehouse
from aeromart.star.warehouse import Warehouse
from aeromart.storage.scratch import create_scratch_folder


def _run_initial_load(
    spark: SparkSession, source_dir: str
) -> tuple[FileSource, Warehouse]:
    source = FileSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    initial_load(source, warehouse)
    return source, warehouse


def validate_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the first three months and validate the stored flights and bookings against the source."""
    return validation.validate_load(*_run_initial_load(spark, source_dir))


def loaded_flight_extent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the initial load and return the loaded flight count with the earliest and latest departure."""
    _, warehouse = _run_initial_load(spark, source_dir)
    return validation.loaded_flight_extent(warehouse)


def source_flights_in_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the initial load and count source flights up to and including the watermark."""
    completeness = validation.window_completeness(*_run_initial_load(spark, source_dir))
    return completeness.select("source_flights_loaded_window")


def missing_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the initial load and count source flights through the watermark that are missing from the warehouse."""
    completeness = validation.window_completeness(*_run_initial_load(spark, source_dir))
    return completeness.select("missing_flights_in_loaded_window")


def booking_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the initial load and return the booked flight count, total bookings and total revenue."""
    _, warehouse = _run_initial_load(spark, source_dir)
    return validation.booking_totals(warehouse)


def missing_flights_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load flights without late-arriving rows and count the missing source flights per departure date."""
    source = FileSource(spark, source_dir)
    warehouse = build_flight_warehouse(without_late_rows(source))
    return validation.missing_flights_by_date(
        source, warehouse, through=source.departure_days().last
    )


def constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full rebuild and count the rows violating each rule type per dimension and fact table."""
    warehouse = Warehouse.in_scratch(spark)
    full_rebuild(FileSource(spark, source_dir), warehouse)
    return rules.constraint_summary(warehouse)


def warehouse_rule_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full rebuild and count violations per rule across all twelve warehouse tables."""
    warehouse = Warehouse.in_scratch(spark)
    full_rebuild(FileSource(spark, source_dir), warehouse)
    return rules.audit_warehouse(warehouse)


def source_rule_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the source rows that would violate each warehouse rule."""
    return rules.audit_source(FileSource(spark, source_dir))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all days and reconcile daily source bookings and revenue with the booking and traffic facts."""
    source = FileSource(spark, source_dir)
    warehouse = build_flight_warehouse(source)
    loading.load_bookings(source, warehouse)
    loading.load_traffic(warehouse)
    return validation.revenue_reconciliation(source, warehouse)


def rejected_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine flights with an unknown airline, airplane or airport, and return the lost sales per flight."""
    source = FileSource(spark, source_dir)
    quarantine = Quarantine(spark, create_scratch_folder(spark))
    quarantine.screen_flights(source)
    return quarantine.lost_sales(source)


def orphan_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine bookings for unknown or rejected flights and return them with the rejection reason."""
    quarantine = Quarantine(spark, create_scratch_folder(spark))
    quarantine.screen_bookings(FileSource(spark, source_dir))
    return quarantine.orphan_bookings.read().select(
        "booking_id", "flight_id", "price", "reason"
    )


def stale_flight_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return loaded flights with later source updates, which insert-only loading never picks up."""
    star = DerivedStar.of_files(spark, source_dir)
    return validation.stale_flights(star, star.source.read(FLIGHT_REVISION))


def safety_delay_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the flights, readings and corrections that each safety delay from 0 to 24 hours would miss."""
    return feeds.safety_delay_coverage(FileSource(spark, source_dir))


def weather_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate weather keys, distinguishing identical readings from conflicting ones."""
    return feeds.weather_key_conflicts(FileSource(spark, source_dir).read(WEATHER))


def weather_station_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gaps of more than three hours between consecutive readings from each station."""
    return feeds.weather_station_gaps(FileSource(spark, source_dir).read(WEATHER))


def overbooked_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return flights with more bookings than capacity or a double-sold seat."""
    star = DerivedStar.of_files(spark, source_dir)
    return outliers.overbooked_flights(star, star.source.read(BOOKING))


def detect_traffic_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily departing bookings per airport, flagging outliers relative to the weekday median."""
    return outliers.traffic_anomalies(DerivedStar.of_files(spark, source_dir))
