"""Read-only post-load checks that compare the warehouse with the source.

The loaded window covers all departure dates through the control row's watermark, with no lower bound.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, struct, when

from aeromart.functions.dates import (
    MINUTE,
    date_key,
    date_from_key,
    to_date,
    elapsed_units,
)
from aeromart.functions.money import MONEY_TYPE, money_sum
from aeromart.operators.keys import ForeignKey, flag_missing_parents
from aeromart.operators.merge import align_by_key
from aeromart.plans.control import read_control
from aeromart.sources.changes import latest_flight_revisions
from aeromart.sources.readers import Source
from aeromart.sources.tables import BOOKING, FLIGHT
from aeromart.star.facts import booking_measures, with_sales
from aeromart.star.model import StarSchema
from aeromart.star.tables import DIM_DATE, FACT_BOOKING
from aeromart.star.warehouse import Warehouse

# Maps source flight columns to their names in the flight fact table.
_COMPARED_COLUMNS = {
    "flightno": "flightno",
    "from_airport": "from_airport_id",
    "to_airport": "to_airport_id",
    "departure": "departure_datetime",
    "arrival": "arrival_datetime",
    "airline_id": "airline_id",
    "airplane_id": "airplane_id",
}


def validate_load(source: Source, warehouse: Warehouse) -> DataFrame:
    """Return flight extent, completeness and booking totals in one row; ``passed`` means no flight is missing."""
    checks = [
        loaded_flight_extent(warehouse),
        window_completeness(source, warehouse),
        booking_totals(warehouse),
    ]
    return align_by_key(checks).select(
        lit(read_control(warehouse).last_loaded_date).alias("last_loaded_date"),
        "*",
        (col("missing_flights_in_loaded_window") == 0).alias("passed"),
    )


def loaded_flight_extent(warehouse: Warehouse) -> DataFrame:
    """Return one row with the loaded flight count and the earliest and latest departure."""
    return warehouse.flights().agg(
        count("*").alias("dw_flights"),
        F.min("departure_datetime").alias("dw_min_departure"),
        F.max("departure_datetime").alias("dw_max_departure"),
    )


def window_completeness(source: Source, warehouse: Warehouse) -> DataFrame:
    """Return one row counting source flights in the loaded window and those missing from the warehouse."""
    return _flag_missing_flights_in_window(source, warehouse).agg(
        count("*").alias("source_flights_loaded_window"),
        count_if("missing").alias("missing_flights_in_loaded_window"),
    )


def booking_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row with total booked flights, bookings and revenue. The sums are null if no flight is booked."""
    return warehouse.booking_measures().agg(
        count("*").alias("dw_booking_flight_rows"),
        F.sum("booking_count").alias("dw_total_bookings"),
        money_sum("total_revenue").alias("dw_total_revenue"),
    )


def missing_flights_by_date(
    source: Source, warehouse: Warehouse, through: date | None = None
) -> DataFrame:
    """Count missing source flights per departure date, up to and including ``through`` (default: the watermark)."""
    return (
        _flag_missing_flights_in_window(source, warehouse, through)
        .filter("missing")
        .groupBy(to_date("departure").alias("missing_departure_date"))
        .agg(count("*").alias("missing_flights"))
        .orderBy("missing_departure_date")
    )


def daily_volumes(warehouse: Warehouse) -> DataFrame:
    """Return row counts and totals from the four fact tables for each date in the date dimension."""
    departure_date_key = col("departure_date_key").alias("date_key")
    volumes = [
        warehouse.read(DIM_DATE).select(
            "date_key", col("full_date").alias("business_date")
        ),
        warehouse.flights()
        .groupBy(departure_date_key)
        .agg(count("*").alias("flights")),
        warehouse.read(FACT_BOOKING)
        .groupBy(departure_date_key)
        .agg(
            count("*").alias("booked_flights"),
            F.sum("booking_count").alias("bookings"),
            money_sum("total_revenue").alias("revenue"),
        ),
        warehouse.traffic()
        .groupBy("date_key")
        .agg(
            F.sum("arrival_flights").alias("arrival_flights"),
            count("*").alias("active_airports"),
        ),
        warehouse.weather().groupBy("date_key").agg(count("*").alias("weather_rows")),
    ]
    return align_by_key(volumes, ["date_key"]).fillna(0)


def revenue_reconciliation(source: Source, warehouse: Warehouse) -> DataFrame:
    """Reconcile bookings and revenue per departure date across the source, booking fact and traffic fact."""
    totals = [
        with_sales(source.read(FLIGHT), booking_measures(source.read(BOOKING)))
        .groupBy(date_key("departure").alias("date_key"))
        .agg(
            F.sum("bookings").alias("source_bookings"),
            money_sum("revenue").alias("source_revenue"),
        ),
        warehouse.read(FACT_BOOKING)
        .groupBy(col("departure_date_key").alias("date_key"))
        .agg(
            F.sum("booking_count").alias("fact_bookings"),
            money_sum("total_revenue").alias("fact_revenue"),
        ),
        warehouse.traffic()
        .filter(col("departure_flights") > 0)
        .groupBy("date_key")
        .agg(money_sum("departure_revenue").alias("traffic_revenue")),
    ]
    revenue_gap = col("source_revenue") - col("fact_revenue")
    is_balanced = (
        (col("source_bookings") == col("fact_bookings"))
        & (revenue_gap == 0)
        & (col("traffic_revenue") == col("fact_revenue"))
    )
    return (
        align_by_key(totals, ["date_key"])
        .fillna(0)
        .select(date_from_key("date_key").alias("departure_date"), "*")
        .withColumns(
            {"revenue_gap": revenue_gap.cast(MONEY_TYPE), "balanced": is_balanced}
        )
        .drop("date_key")
    )


def stale_flights(star: StarSchema, revisions: DataFrame) -> DataFrame:
    """Return loaded flights that differ from their latest revision, listing the changed columns."""
    stored_flights = star.flights().select(
        "flight_id", struct(*_COMPARED_COLUMNS.values()).alias("stored")
    )
    changed_columns = [
        when(col(source_col) != col("stored")[fact_col], source_col)
        for source_col, fact_col in _COMPARED_COLUMNS.items()
    ]
    return (
        latest_flight_revisions(revisions)
        .join(stored_flights, "flight_id")
        .select(
            "flight_id",
            "revision_id",
            concat_ws(",", *changed_columns).alias("changed_columns"),
            to_date("stored.departure_datetime").alias("stored_date"),
            to_date("departure").alias("revised_date"),
            elapsed_units("stored.departure_datetime", "departure", MINUTE).alias(
                "shift_minutes"
            ),
        )
        .filter(col("changed_columns") != "")
    )


def _flag_missing_flights_in_window(
    source: Source, warehouse: Warehouse, through: date | None = None
) -> DataFrame:
    through = through or read_control(warehouse).last_loaded_date
    flights = source.read(FLIGHT).filter(to_date("departure") <= through)
    foreign_key = ForeignKey(
        "flight_id", warehouse.flights().select("flight_id"), "missing"
    )
    return flag_missing_parents(flights, [foreign_key])
