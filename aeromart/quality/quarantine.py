"""Quarantine for source rows that a load would silently drop, stored in full with the rejection reason."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from aeromart.functions.dates import to_date
from aeromart.operators.joins import prefilter_by_keys, salted_join
from aeromart.operators.keys import (
    ForeignKey,
    has_missing_parent,
    flag_missing_parents,
    split_orphans,
)
from aeromart.schema import Field
from aeromart.session import run_concurrently
from aeromart.sources.readers import Source
from aeromart.sources.tables import BOOKING, FLIGHT
from aeromart.star.facts import booking_measures, with_sales
from aeromart.storage.table import Table

_MISSING_PARENT_FLAGS = {
    "airline_id": "missing_airline",
    "airplane_id": "missing_airplane",
    "from_airport": "missing_from_airport",
    "to_airport": "missing_to_airport",
}

VALID_FLIGHT = FLIGHT.extended(name="kept_flight")
REJECTED_FLIGHT = FLIGHT.extended(
    *(Field(flag, "boolean") for flag in _MISSING_PARENT_FLAGS.values()),
    name="rejected_flight"
)
ORPHAN_BOOKING = BOOKING.extended(Field("reason", "string"), name="orphan_booking")


class Quarantine:
    """Flight and booking validation results stored in ``folder``. Each run overwrites the previous results."""

    def __init__(self, spark: SparkSession, folder: str):
        self.kept_flights = Table(spark, folder, VALID_FLIGHT)
        self.rejected_flights = Table(spark, folder, REJECTED_FLIGHT)
        self.orphan_bookings = Table(spark, folder, ORPHAN_BOOKING)

    def screen_flights(self, source: Source) -> None:
        """Write valid and rejected flights to separate tables, flagging each failed foreign key lookup."""
        valid, rejected = split_orphans(
            source.read(FLIGHT), _flight_foreign_keys(source), "flight_id"
        )
        run_concurrently(
            source.spark,
            partial(self.kept_flights.replace, valid),
            partial(self.rejected_flights.replace, rejected),
        )

    def screen_bookings(self, source: Source) -> None:
        """Write orphan bookings with the reason ``unknown_flight`` or ``rejected_flight``."""
        foreign_keys = _flight_foreign_keys(source)
        flights = flag_missing_parents(source.read(FLIGHT), foreign_keys, "flight_id")
        rejection_flags = flights.select(
            "flight_id", has_missing_parent(foreign_keys).alias("rejected")
        )
        reason = when(col("rejected").isNull(), "unknown_flight").when(
            col("rejected"), "rejected_flight"
        )
        bookings = salted_join(
            source.read(BOOKING), rejection_flags, "flight_id", "booking_id", "left"
        )
        self.orphan_bookings.replace(
            bookings.withColumn("reason", reason).filter(col("reason").isNotNull())
        )

    def lost_sales(self, source: Source) -> DataFrame:
        """Return each rejected flight with its missing-parent flags, lost bookings and lost revenue."""
        rejected = self.rejected_flights.read()
        sales = booking_measures(
            prefilter_by_keys(source.read(BOOKING), rejected, "flight_id")
        )
        return with_sales(rejected, sales).select(
            "flight_id",
            to_date("departure").alias("departure_date"),
            *_MISSING_PARENT_FLAGS.values(),
            "bookings",
            "revenue"
        )


def _flight_foreign_keys(source: Source) -> list[ForeignKey]:
    parents = {column: FLIGHT.field(column).parent for column in _MISSING_PARENT_FLAGS}
    return [
        ForeignKey(
            column,
            source.read(parent).select(parent.primary_key),
            _MISSING_PARENT_FLAGS[column],
        )
        for column, parent in parents.items()
    ]
