"""The persisted warehouse: twelve tables under one root folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from aeromart.days import Days
from aeromart.operators.merge import union_all
from aeromart.schema import TableSchema
from aeromart.sources.changes import with_booking_corrections, with_flight_revisions
from aeromart.sources.readers import Source
from aeromart.star.model import StarSchema
from aeromart.star.tables import (
    APPLIED_BOOKING_CORRECTION,
    APPLIED_FLIGHT_REVISION,
    BOOKING_MEASURES,
    DIM_AIRLINE,
    DIM_AIRPLANE,
    DIM_AIRPORT,
    FACT_BOOKING,
    FACT_FLIGHT,
    FACT_TRAFFIC,
    FACT_WEATHER,
    WAREHOUSE_TABLES,
    WORKING_TABLES,
)
from aeromart.storage.journal import Journal
from aeromart.storage.scratch import create_scratch_folder
from aeromart.storage.table import DayFilter, Table

# Maps source id columns to their foreign key names in the stored fact tables.
ID_TO_KEY_COLUMN = {
    "airline_id": "airline_key",
    "airplane_id": "airplane_key",
    "airport_id": "airport_key",
}
_KEY_TO_ID_COLUMN = {key_col: id_col for id_col, key_col in ID_TO_KEY_COLUMN.items()}


class Warehouse(StarSchema):
    """A handle to the warehouse in ``folder``. All state is stored in files, so any process can open it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        # Tracks publish targets and the days still pending after an interrupted correction or restatement.
        self.notes = Journal(spark, f"{self.folder}/_notes")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that is deleted when the Spark application exits."""
        return cls(spark, create_scratch_folder(spark))

    def table(self, schema: TableSchema) -> Table:
        return Table(self.spark, self.folder, schema)

    def read(self, schema: TableSchema, days: DayFilter | None = None) -> DataFrame:
        return self.table(schema).read(days)

    def exists(self) -> bool:
        return any(self.table(schema).exists() for schema in WAREHOUSE_TABLES)

    def reset(self) -> None:
        """Create or truncate the warehouse tables. Clears the run log and applied changes but keeps publish targets."""
        # Clear the control table before the facts so that no refresh can run on a partially reset warehouse.
        for schema in reversed(WAREHOUSE_TABLES):
            self.table(schema).clear()
        for table in map(self.table, WORKING_TABLES):
            if table.exists():
                table.clear()
        if (metadata := self.notes.read())["number"]:
            self.notes.write(
                {
                    "number": metadata["number"] + 1,
                    "published": metadata.get("published", []),
                }
            )

    def row_counts(self) -> DataFrame:
        return union_all(
            self.read(schema).agg(
                lit(schema.name).alias("table_name"), count("*").alias("row_count")
            )
            for schema in WAREHOUSE_TABLES
        )

    def is_amended(self) -> bool:
        """Return whether any booking corrections or flight revisions have been applied to the fact tables."""
        return any(
            self.table(schema).folders()
            for schema in (APPLIED_BOOKING_CORRECTION, APPLIED_FLIGHT_REVISION)
        )

    def amend(self, source: Source) -> Source:
        """Overlay this warehouse's applied changes on ``source`` so that later loads do not revert them."""
        if self.table(APPLIED_FLIGHT_REVISION).folders():
            source = with_flight_revisions(source, self.read(APPLIED_FLIGHT_REVISION))
        if self.table(APPLIED_BOOKING_CORRECTION).folders():
            source = with_booking_corrections(
                source, self.read(APPLIED_BOOKING_CORRECTION)
            )
        return source

    def departure_days(self) -> Days:
        return Days.of(self.table(FACT_FLIGHT).stored_days()).span

    def airports(self) -> DataFrame:
        return self.read(DIM_AIRPORT)

    def airlines(self) -> DataFrame:
        return self.read(DIM_AIRLINE)

    def airplanes(self) -> DataFrame:
        return self.read(DIM_AIRPLANE)

    def flights(self, days: DayFilter | None = None) -> DataFrame:
        return self.read(FACT_FLIGHT, days).withColumnsRenamed(_KEY_TO_ID_COLUMN)

    def booking_measures(self, days: DayFilter | None = None) -> DataFrame:
        return self.read(FACT_BOOKING, days).select("flight_id", *BOOKING_MEASURES)

    def flight_fares(self) -> DataFrame:
        return self.booking_measures()

    def traffic(self) -> DataFrame:
        return self.read(FACT_TRAFFIC).withColumnsRenamed(_KEY_TO_ID_COLUMN)

    def weather(self, grouped_by: Sequence[str] = ()) -> DataFrame:
        return self.read(FACT_WEATHER)
