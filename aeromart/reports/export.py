"""Denormalized export with one row per flight, so that dashboard tools need no joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from aeromart.functions.dates import to_date
from aeromart.functions.money import MONEY_TYPE, ratio
from aeromart.functions.text import route_label
from aeromart.operators.joins import salted_join
from aeromart.schema import Field, TableSchema
from aeromart.star.dimensions import with_distance
from aeromart.star.facts import with_sales
from aeromart.star.model import StarSchema
from aeromart.storage.names import create_database, register_table
from aeromart.storage.table import Table

FLIGHT_PERFORMANCE = TableSchema(
    "flight_performance",
    (
        Field("flight_id", "bigint"),
        Field("departure_date", "date"),
        Field("airline_name", "string", nullable=True),
        Field("route_label", "string"),
        Field("type_identifier", "string", nullable=True),
        Field("capacity", "int"),
        Field("duration_minutes", "int"),
        Field("bookings", "bigint"),
        Field("revenue", MONEY_TYPE),
        Field("load_factor_pct", "double", nullable=True),
        Field("distance_km", "double", nullable=True),
    ),
    key=("flight_id",),
)


def flight_performance(star: StarSchema) -> DataFrame:
    """Return every flight with its airline, route, airplane type, sales, load factor and distance."""
    # Run the large joins first, while the rows are still narrow.
    airplane_types = star.airplanes().select("airplane_id", "type_identifier")
    sales = with_sales(
        salted_join(star.flights(), airplane_types, "airplane_id", "flight_id"),
        star.booking_measures(),
    )
    flights = sales.join(
        star.airlines().select("airline_id", "airline_name"), "airline_id"
    )
    capacity = col("capacity")
    return (
        with_distance(flights, star.airports(), "airport_label")
        .withColumn("departure_date", to_date("departure_datetime"))
        .withColumn(
            "route_label", route_label("from_airport_label", "to_airport_label")
        )
        .withColumn(
            "load_factor_pct",
            when(capacity > 0, ratio(col("bookings") * 100, capacity)),
        )
        .select(*FLIGHT_PERFORMANCE.columns)
    )


def export_flight_performance(
    star: StarSchema, folder: str, database: str | None = None
) -> Table:
    """Write the export to ``folder``, overwriting any previous export.

    Dashboards query ``flight_performance`` in the catalog ``database``, which always points to the latest export.
    Without a database, it is registered as a temporary view. For tools without catalog access, the returned
    table's ``folders()`` gives the path of a single plain Parquet folder.
    """
    table = Table(star.spark, folder, FLIGHT_PERFORMANCE)
    table.replace(flight_performance(star))
    if database:
        create_database(star.spark, database)
    register_table(table, database)
    return table
