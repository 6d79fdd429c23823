"""The star schema interface for reports, backed by stored tables or derived from the source on demand."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.days import Days
from aeromart.functions.money import money_sum
from aeromart.operators.joins import salted_join
from aeromart.sources.readers import FileSource, Source
from aeromart.sources.tables import (
    AIRLINE,
    AIRPLANE,
    AIRPLANE_TYPE,
    AIRPORT,
    AIRPORT_GEO,
    BOOKING,
    FLIGHT,
    WEATHER,
)
from aeromart.star import dimensions, facts


class StarSchema(ABC):
    """Dimensions and facts with the join keys ``airport_id``, ``airline_id``, ``airplane_id`` and ``flight_id``."""

    spark: SparkSession

    @abstractmethod
    def departure_days(self) -> Days:
        """Return the range from the first through the last departure date."""

    @abstractmethod
    def airports(self) -> DataFrame: ...

    @abstractmethod
    def airlines(self) -> DataFrame: ...

    @abstractmethod
    def airplanes(self) -> DataFrame: ...

    @abstractmethod
    def flights(self) -> DataFrame: ...

    @abstractmethod
    def booking_measures(self) -> DataFrame:
        """Return booking counts and fares per booked ``flight_id``, for joining to :meth:`flights`."""

    @abstractmethod
    def traffic(self) -> DataFrame: ...

    @abstractmethod
    def weather(self, grouped_by: Sequence[str] = ()) -> DataFrame:
        """Return weather readings. Passing the key columns they will later be ``grouped_by`` can avoid shuffles."""

    def booked_flights(self) -> DataFrame:
        """Return the flights with at least one booking, joined to their booking measures."""
        return self.flights().join(self.booking_measures(), "flight_id")

    def flight_fares(self) -> DataFrame:
        """Return the booking measures for flights present in the flight fact table."""
        return self.booking_measures().join(self.flights(), "flight_id", "left_semi")

    def flight_sales(self) -> DataFrame:
        """Return all flights, booked or not, with the measures ``flights`` (1), ``bookings`` and ``revenue``."""
        return facts.with_sales(self.flights(), self.booking_measures())

    def tickets(self, bookings: DataFrame, *flight_columns: Column | str) -> DataFrame:
        """Join individual source bookings to the flight fact table, adding ``flight_columns``."""
        return salted_join(
            bookings,
            self.flights().select("flight_id", *flight_columns),
            "flight_id",
            "booking_id",
        )


class DerivedStar(StarSchema):
    """A lazily evaluated star schema over all source dates. Nothing is written, and unused columns are pruned."""

    def __init__(self, source: Source):
        self.spark = source.spark
        self.source = source

    @classmethod
    def of_files(cls, spark: SparkSession, source_dir: str) -> "DerivedStar":
        return cls(FileSource(spark, source_dir))

    def departure_days(self) -> Days:
        return self.source.departure_days()

    def airports(self) -> DataFrame:
        return dimensions.build_airport_dimension(
            self.source.read(AIRPORT), self.source.read(AIRPORT_GEO)
        )

    def airlines(self) -> DataFrame:
        return dimensions.build_airline_dimension(
            self.source.read(AIRLINE), self.source.read(AIRPORT)
        )

    def airplanes(self) -> DataFrame:
        return dimensions.build_airplane_dimension(
            *map(self.source.read, (AIRPLANE, AIRPLANE_TYPE, AIRLINE))
        )

    def flights(self) -> DataFrame:
        return facts.build_flight_facts(
            *map(self.source.read, (FLIGHT, AIRLINE, AIRPLANE, AIRPORT))
        )

    def booking_measures(self) -> DataFrame:
        return facts.booking_measures(self.source.read(BOOKING))

    def traffic(self) -> DataFrame:
        return facts.build_traffic_facts(self.flight_sales())

    def weather(self, grouped_by: Sequence[str] = ()) -> DataFrame:
        return facts.build_weather_facts(
            self.source.read(WEATHER), grouped_by=grouped_by
        )


def sales_totals() -> list[Column]:
    """Return sums of ``flights``, ``bookings`` and ``revenue`` for :meth:`StarSchema.flight_sales` or its rollups."""
    return [
        F.sum("flights").alias("flights"),
        F.sum("bookings").alias("bookings"),
        money_sum("revenue").alias("revenue"),
    ]
