"""Point-in-time views of the source, with change feeds applied or late-arriving rows excluded.

The feeds deliver full rows, out of order and sometimes duplicated. The latest change per record takes precedence.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from aeromart.days import SAFETY_DELAY_HOURS, Days
from aeromart.functions.dates import is_late_arriving
from aeromart.operators.joins import prefilter_by_keys
from aeromart.operators.merge import anti_join, last_per_key, replace_by_key
from aeromart.schema import TableSchema
from aeromart.sources.readers import DATE_COLUMN_BY_TABLE, Source, select_for_days
from aeromart.sources.tables import (
    AIRPORT,
    AIRPORT_GEO,
    AIRPORT_REVISION,
    BOOKING,
    BOOKING_CORRECTION,
    FLIGHT,
    FLIGHT_REVISION,
)


def latest_airport_revisions(revisions: DataFrame) -> DataFrame:
    return last_per_key(revisions, ["airport_id"], ["changed_at", "revision_id"])


def latest_flight_revisions(revisions: DataFrame) -> DataFrame:
    return last_per_key(revisions, ["flight_id"], ["received_at", "revision_id"])


def latest_booking_corrections(corrections: DataFrame) -> DataFrame:
    return last_per_key(corrections, ["booking_id"], ["changed_at", "correction_id"])


def is_deletion() -> Column:
    return col("change_type") == "DELETE"


def corrected_bookings(bookings: DataFrame, deciding: DataFrame) -> DataFrame:
    """Apply the corrections in ``deciding``, which holds at most one row per booking.

    A deletion removes the booking; any other change upserts it with ``corrected`` set to true.
    """
    if "corrected" not in bookings.columns:
        bookings = bookings.withColumn("corrected", lit(False))
    upserts = deciding.filter(~is_deletion()).select(
        *BOOKING.columns, lit(True).alias("corrected")
    )
    return anti_join(bookings, deciding, BOOKING.key).unionByName(upserts)


def with_airport_revisions(source: Source) -> Source:
    apply_revisions = partial(
        replace_by_key,
        rows=latest_airport_revisions(source.read(AIRPORT_REVISION)),
        key=AIRPORT.key,
    )
    return source.adjusting({AIRPORT: apply_revisions, AIRPORT_GEO: apply_revisions})


def with_flight_revisions(source: Source, deciding: DataFrame | None = None) -> Source:
    """Return the source with ``deciding`` applied: one revision per flight, by default the latest in its feed."""
    if deciding is None:
        deciding = latest_flight_revisions(source.read(FLIGHT_REVISION))
    return _RevisedSource(source, deciding)


def with_booking_corrections(
    source: Source, deciding: DataFrame | None = None
) -> Source:
    """Return the source with ``deciding`` applied: one correction per booking, by default the latest in its feed."""
    if deciding is None:
        deciding = latest_booking_corrections(source.read(BOOKING_CORRECTION))
    return source.adjusting({BOOKING: partial(corrected_bookings, deciding=deciding)})


def without_late_rows(source: Source, delay_hours: int = SAFETY_DELAY_HOURS) -> Source:
    """Return the source as of each daily load's cutoff, excluding late-arriving flights and weather readings."""

    def drop_late_rows(df: DataFrame, date_column: str) -> DataFrame:
        return df.filter(~is_late_arriving(date_column, delay_hours))

    return source.adjusting(
        {
            table: partial(drop_late_rows, date_column=column)
            for table, column in DATE_COLUMN_BY_TABLE.items()
        }
    )


class _RevisedSource(Source):
    def __init__(self, base: Source, revised: DataFrame):
        super().__init__(base.spark)
        self.base = base
        self.revised = revised

    def read(self, table: TableSchema, days: Days | None = None) -> DataFrame:
        df = self.base.read(table, days)
        if table == FLIGHT:
            return select_for_days(
                replace_by_key(df, self.revised, FLIGHT.key), FLIGHT, days
            )
        if (
            table != BOOKING
            or days is None
            or df.sameSemantics(all_bookings := self.base.read(BOOKING))
        ):
            return df
        # A date-partitioned source stores a rescheduled flight's bookings under its original date.
        revised_ids = select_for_days(self.revised, FLIGHT, days).select("flight_id")
        revised_flight_bookings = prefilter_by_keys(
            all_bookings, revised_ids, "flight_id"
        ).join(revised_ids, "flight_id", "left_semi")
        return anti_join(df, revised_ids, FLIGHT.key).unionByName(
            revised_flight_bookings
        )

    def verify_table(self, table: TableSchema) -> None:
        self.base.verify_table(table)
