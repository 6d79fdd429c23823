"""Schemas for the twelve warehouse tables and three working tables that persist state between loads.

The airport, airline and airplane dimensions reuse the source id as their surrogate key, which is stable
without a lookup. Routes have a composite natural key, so their surrogate key is generated.
"""

from aeromart.functions.money import MONEY_TYPE, PRICE_TYPE
from aeromart.schema import Field, TableSchema
from aeromart.sources.tables import (
    AIRPORT,
    AIRPORT_GEO,
    BOOKING_CORRECTION,
    FLIGHT_REVISION,
)

DIM_DATE = TableSchema(
    "dim_date",
    (
        Field("date_key", "int"),
        Field("full_date", "date"),
        Field("year", "int"),
        Field("quarter", "int"),
        Field("month", "int"),
        Field("month_name", "string", max_length=12),
        Field("day_of_month", "int"),
        Field("day_of_week", "int"),
        Field("day_name", "string", max_length=12),
        Field("is_weekend", "boolean"),
    ),
    key=("date_key",),
)

DIM_AIRPORT = TableSchema(
    "dim_airport",
    (
        Field("airport_key", "bigint"),
        *AIRPORT.fields,
        *AIRPORT_GEO.fields[1:],
        Field("airport_label", "string", max_length=120),
    ),
    key=("airport_id",),
    surrogate_key="airport_key",
)

DIM_AIRLINE = TableSchema(
    "dim_airline",
    (
        Field("airline_key", "bigint"),
        Field("airline_id", "bigint"),
        Field("iata", "string", max_length=2),
        Field("airline_name", "string", nullable=True, max_length=30),
        Field("base_airport_id", "bigint"),
        Field("base_airport_label", "string", nullable=True, max_length=120),
    ),
    key=("airline_id",),
    surrogate_key="airline_key",
)

DIM_AIRPLANE = TableSchema(
    "dim_airplane",
    (
        Field("airplane_key", "bigint"),
        Field("airplane_id", "bigint"),
        Field("capacity", "int", unsigned=True),
        Field("type_id", "bigint"),
        Field("type_identifier", "string", nullable=True, max_length=50),
        Field("type_description", "string", nullable=True),
        Field("airline_id", "bigint"),
        Field("airline_name", "string", nullable=True, max_length=30),
    ),
    key=("airplane_id",),
    surrogate_key="airplane_key",
)

DIM_ROUTE = TableSchema(
    "dim_route",
    (
        Field("route_key", "bigint"),
        Field("from_airport_id", "bigint"),
        Field("to_airport_id", "bigint"),
        Field("from_airport_label", "string", max_length=120),
        Field("to_airport_label", "string", max_length=120),
        Field("from_city", "string", nullable=True, max_length=50),
        Field("from_country", "string", nullable=True, max_length=50),
        Field("to_city", "string", nullable=True, max_length=50),
        Field("to_country", "string", nullable=True, max_length=50),
        Field("route_label", "string", max_length=255),
    ),
    key=("from_airport_id", "to_airport_id"),
    surrogate_key="route_key",
)

# The route's airport ids are denormalized here to avoid a join in the traffic fact and most reports.
FACT_FLIGHT = TableSchema(
    "fact_flight",
    (
        Field("flight_id", "bigint"),
        Field("flightno", "string", max_length=8),
        Field("departure_date_key", "int", parent=DIM_DATE),
        Field("arrival_date_key", "int", parent=DIM_DATE),
        Field("airline_key", "bigint", parent=DIM_AIRLINE),
        Field("airplane_key", "bigint", parent=DIM_AIRPLANE),
        Field("route_key", "bigint", parent=DIM_ROUTE),
        Field("from_airport_id", "bigint"),
        Field("to_airport_id", "bigint"),
        Field("departure_datetime", "timestamp_ntz"),
        Field("arrival_datetime", "timestamp_ntz"),
        Field("duration_minutes", "int"),
        Field("capacity", "int", unsigned=True),
        Field("flight_count", "int"),
    ),
    key=("flight_id",),
    day_column="departure_date_key",
)

BOOKING_MEASURE_FIELDS = (
    Field("booking_count", "bigint"),
    Field("booked_seat_count", "bigint"),
    Field("total_revenue", MONEY_TYPE),
    Field("average_price", PRICE_TYPE),
    Field("min_price", PRICE_TYPE),
    Field("max_price", PRICE_TYPE),
)
BOOKING_MEASURES = [field.name for field in BOOKING_MEASURE_FIELDS]

FACT_BOOKING = TableSchema(
    "fact_booking_by_flight",
    (
        Field("flight_id", "bigint", parent=FACT_FLIGHT),
        Field("departure_date_key", "int", parent=DIM_DATE),
        Field("airline_key", "bigint", parent=DIM_AIRLINE),
        Field("route_key", "bigint", parent=DIM_ROUTE),
        *BOOKING_MEASURE_FIELDS,
    ),
    key=("flight_id",),
    day_column="departure_date_key",
)

FACT_TRAFFIC = TableSchema(
    "fact_daily_airport_traffic",
    (
        Field("date_key", "int", parent=DIM_DATE),
        Field("airport_key", "bigint", parent=DIM_AIRPORT),
        Field("departure_flights", "bigint"),
        Field("arrival_flights", "bigint"),
        Field("departure_bookings", "bigint"),
        Field("arrival_bookings", "bigint"),
        Field("departure_revenue", MONEY_TYPE),
        Field("arrival_revenue", MONEY_TYPE),
    ),
    key=("date_key", "airport_key"),
    day_column="date_key",
)

FACT_WEATHER = TableSchema(
    "fact_weather",
    (
        Field("date_key", "int", parent=DIM_DATE),
        Field("weather_time", "string"),
        Field("station", "bigint"),
        Field("temperature", "decimal(3,1)"),
        Field("humidity", "decimal(4,1)"),
        Field("airpressure", "decimal(10,2)"),
        Field("wind", "decimal(5,2)"),
        Field("weather", "string", nullable=True, max_length=40),
        Field("winddirection", "int"),
    ),
    key=("date_key", "weather_time", "station"),
    day_column="date_key",
)

CONTROL = TableSchema(
    "etl_control",
    (
        Field("load_name", "string", max_length=80),
        Field("as_of", "timestamp_ntz"),
        Field("closed_until_date", "date"),
        Field("last_loaded_date", "date"),
        Field("initial_load_months", "int"),
        Field("rolling_window_months", "int"),
        Field("batch_days", "int"),
        Field("safety_delay_hours", "int"),
        Field(
            "last_status",
            "string",
            allowed=("INITIALIZING", "SUCCESS", "SKIPPED", "FAILED"),
        ),
        Field("last_message", "string", max_length=255),
        Field("updated_at", "timestamp"),
    ),
    key=("load_name",),
)

DAY_STATUS = TableSchema(
    "source_business_day_status",
    (
        Field("business_date", "date"),
        Field("status", "string", allowed=("OPEN", "CLOSED")),
        Field("closed_at", "timestamp_ntz", nullable=True),
        Field("source_flights", "bigint"),
        Field("source_weather_rows", "bigint"),
        Field("updated_at", "timestamp"),
    ),
    key=("business_date",),
)

RUN_LOG = TableSchema(
    "etl_run_log",
    (
        Field("run_id", "bigint"),
        Field("load_name", "string", max_length=80),
        Field("started_at", "timestamp_ntz"),
        Field("finished_at", "timestamp_ntz", nullable=True),
        Field("status", "string", allowed=("RUNNING", "SUCCESS", "SKIPPED", "FAILED")),
        Field("requested_from_date", "date"),
        Field("requested_to_date", "date"),
        Field("loaded_from_date", "date", nullable=True),
        Field("loaded_to_date", "date", nullable=True),
        Field("message", "string", max_length=255),
        Field("rows_fact_flight", "bigint"),
        Field("rows_fact_booking_by_flight", "bigint"),
        Field("rows_fact_daily_airport_traffic", "bigint"),
        Field("rows_fact_weather", "bigint"),
    ),
    key=("run_id",),
)

# Flown airport pairs that could not be loaded as routes because an airport was unknown.
PENDING_ROUTE = TableSchema(
    "waiting_route",
    (
        Field("from_airport_id", "bigint"),
        Field("to_airport_id", "bigint"),
        Field("first_flown", "date"),
    ),
    key=DIM_ROUTE.key,
)

# The latest change applied to the fact tables for each booking or flight.
APPLIED_BOOKING_CORRECTION = BOOKING_CORRECTION.extended(
    name="applied_booking_correction", key=("booking_id",)
)
APPLIED_FLIGHT_REVISION = FLIGHT_REVISION.extended(
    name="applied_flight_revision", key=("flight_id",)
)

WORKING_TABLES = (PENDING_ROUTE, APPLIED_BOOKING_CORRECTION, APPLIED_FLIGHT_REVISION)
DIMENSIONS = (DIM_DATE, DIM_AIRPORT, DIM_AIRLINE, DIM_AIRPLANE, DIM_ROUTE)
FACTS = (FACT_FLIGHT, FACT_BOOKING, FACT_TRAFFIC, FACT_WEATHER)
STAR_TABLES = DIMENSIONS + FACTS
WAREHOUSE_TABLES = (*STAR_TABLES, CONTROL, DAY_STATUS, RUN_LOG)

ROUTE_KEY_COLUMNS = list(DIM_ROUTE.key)
