"""Schemas of the eight operational tables, the three change feeds and the text export.

Length limits and foreign keys are constraints that the warehouse expects. The source does not enforce them.
"""

from aeromart.functions.money import PRICE_TYPE
from aeromart.schema import Field, TableSchema

COORDINATE = "decimal(11,8)"

AIRPORT = TableSchema(
    "airport",
    (
        Field("airport_id", "bigint"),
        Field("iata", "string", nullable=True, max_length=3),
        Field("icao", "string", max_length=4),
        Field("airport_name", "string", max_length=50),
    ),
    key=("airport_id",),
)

AIRPORT_GEO = TableSchema(
    "airport_geo",
    (
        Field("airport_id", "bigint"),
        Field("city", "string", nullable=True, max_length=50),
        Field("country", "string", nullable=True, max_length=50),
        Field("latitude", COORDINATE, nullable=True),
        Field("longitude", COORDINATE, nullable=True),
    ),
    key=("airport_id",),
)

AIRLINE = TableSchema(
    "airline",
    (
        Field("airline_id", "bigint"),
        Field("iata", "string", max_length=2),
        Field("airlinename", "string", nullable=True, max_length=30),
        Field("base_airport", "bigint"),
    ),
    key=("airline_id",),
)

AIRPLANE_TYPE = TableSchema(
    "airplane_type",
    (
        Field("type_id", "bigint"),
        Field("type_identifier", "string", nullable=True, max_length=50),
        Field("type_description", "string", nullable=True),
    ),
    key=("type_id",),
)

AIRPLANE = TableSchema(
    "airplane",
    (
        Field("airplane_id", "bigint"),
        Field("capacity", "int", unsigned=True),
        Field("type_id", "bigint"),
        Field("airline_id", "bigint"),
    ),
    key=("airplane_id",),
)

FLIGHT = TableSchema(
    "flight",
    (
        Field("flight_id", "bigint"),
        Field("flightno", "string", max_length=8),
        Field("from_airport", "bigint", parent=AIRPORT),
        Field("to_airport", "bigint", parent=AIRPORT),
        Field("departure", "timestamp_ntz"),
        Field("arrival", "timestamp_ntz"),
        Field("airline_id", "bigint", parent=AIRLINE),
        Field("airplane_id", "bigint", parent=AIRPLANE),
        Field("received_at", "timestamp_ntz"),
    ),
    key=("flight_id",),
)

BOOKING = TableSchema(
    "booking",
    (
        Field("booking_id", "bigint"),
        Field("flight_id", "bigint", parent=FLIGHT),
        Field("seat", "string", nullable=True),
        Field("passenger_id", "bigint", nullable=True),
        Field("price", PRICE_TYPE),
    ),
    key=("booking_id",),
)

# Stations re-send readings, so the source contains duplicate keys.
WEATHER = TableSchema(
    "weatherdata",
    (
        Field("log_date", "date"),
        Field("log_time", "string"),
        Field("station", "bigint"),
        Field("temp_c", "decimal(3,1)"),
        Field("humidity", "decimal(4,1)"),
        Field("airpressure", "decimal(10,2)"),
        Field("wind", "decimal(5,2)"),
        Field("weather", "string", nullable=True, max_length=40),
        Field("winddirection", "int"),
        Field("received_at", "timestamp_ntz"),
    ),
    key=("log_date", "log_time", "station"),
)

AIRPORT_REVISION = TableSchema(
    "airport_revision",
    (
        Field("revision_id", "bigint"),
        *AIRPORT.fields,
        *AIRPORT_GEO.fields[1:],
        Field("changed_at", "timestamp_ntz"),
    ),
    key=("revision_id",),
)

FLIGHT_REVISION = TableSchema(
    "flight_revision",
    (Field("revision_id", "bigint"), *FLIGHT.fields),
    key=("revision_id",),
)

BOOKING_CORRECTION = TableSchema(
    "booking_correction",
    (
        Field("correction_id", "bigint"),
        Field("booking_id", "bigint"),
        Field("change_type", "string"),
        *BOOKING.fields[1:],
        Field("changed_at", "timestamp_ntz"),
    ),
    key=("correction_id",),
)

DUMP_LINE = TableSchema(
    "dump_line",
    (
        Field("line_id", "bigint"),
        Field("source_table", "string"),
        Field("line_text", "string", nullable=True),
    ),
    key=("line_id",),
)

MASTER_DATA_TABLES = (AIRPORT, AIRPORT_GEO, AIRLINE, AIRPLANE_TYPE, AIRPLANE)
EVENT_TABLES = (FLIGHT, BOOKING, WEATHER)
OPERATIONAL_TABLES = MASTER_DATA_TABLES + EVENT_TABLES
