"""Staging for multi-batch loads, so that all batches share one scan of the source flights and bookings."""

from functools import cached_property

from pyspark.sql import DataFrame

from aeromart.days import EMPTY_DATE_RANGE, Days
from aeromart.functions.dates import to_date
from aeromart.operators.joins import prefilter_by_keys
from aeromart.schema import TableSchema
from aeromart.sources.readers import Source
from aeromart.sources.tables import BOOKING, FLIGHT, WEATHER
from aeromart.star.facts import booking_measures
from aeromart.star.warehouse import Warehouse
from aeromart.storage.scratch import materialize


class Backlog:
    """Flights and booking measures for ``days``, lazily materialized to scratch storage.

    Both are staged so that no batch loads a flight added to the source after the bookings were aggregated.
    ``source_days``, if known, is the date range of all source departures. ``single_days`` are the few days that
    will be loaded individually; their weather readings are staged as well.
    """

    def __init__(
        self,
        source: Source,
        warehouse: Warehouse,
        days: Days,
        source_days: Days | None = None,
        single_days: Days = EMPTY_DATE_RANGE,
    ):
        self.source = source
        self.warehouse = warehouse
        self.days = days
        self.source_days = source_days
        self.single_days = single_days

    def serves(self, batch: Days) -> bool:
        """Return whether ``batch`` should be loaded from the staged flights and measures.

        Staging has no benefit for a single batch or a source that partitions bookings by day. An amended
        warehouse needs row-level bookings to apply its changes to.
        """
        return (
            set(batch) < set(self.days)
            and not self.warehouse.is_amended()
            and self._bookings_are_undated
        )

    def tables(self, batch: Days) -> dict[TableSchema, DataFrame]:
        """Return the staged DataFrames that override source tables when loading ``batch``."""
        if set(batch) < set(self.single_days):
            return {FLIGHT: self.flights, WEATHER: self.readings}
        return {FLIGHT: self.flights}

    @cached_property
    def readings(self) -> DataFrame:
        return materialize(self.source.read(WEATHER, self.single_days))

    @cached_property
    def flights(self) -> DataFrame:
        # A date column enables predicate pushdown, letting the Parquet reader skip pages for other days.
        return materialize(
            self.source.read(FLIGHT, self.days).withColumn(
                "business_date", to_date("departure")
            )
        )

    @cached_property
    def measures(self) -> DataFrame:
        bookings = self.source.read(BOOKING, self.days)
        if not self._holds_every_flight:
            # A stored flight keeps its business date, even if it was later rescheduled or deleted in the source.
            flight_ids = self.flights.select("flight_id").union(
                self.warehouse.flights(self.days).select("flight_id")
            )
            bookings = prefilter_by_keys(bookings, flight_ids, "flight_id")
        return materialize(booking_measures(bookings))

    @property
    def _holds_every_flight(self) -> bool:
        """Whether ``days`` covers the source, so prefiltering would broadcast all flight ids just to drop a few orphans."""
        return self.source_days is not None and all(
            day in self.days for day in self.source_days
        )

    @cached_property
    def _bookings_are_undated(self) -> bool:
        return self.source.read(BOOKING, self.days).sameSemantics(
            self.source.read(BOOKING)
        )
