"""Typed readers for the operational tables in files or the Spark catalog."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.days import Days
from aeromart.functions.dates import to_date
from aeromart.schema import TableSchema
from aeromart.session import run_concurrently
from aeromart.sources.tables import FLIGHT, OPERATIONAL_TABLES, WEATHER

# The column that determines a row's business date. Bookings have none and inherit their flight's date.
DATE_COLUMN_BY_TABLE = {FLIGHT: "departure", WEATHER: "log_date"}

SELF_DESCRIBING_FORMATS = ("parquet", "orc")


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def require_columns(rows: DataFrame, table: TableSchema) -> None:
    actual_types = dict(rows.dtypes)
    mismatches = [
        f"{field.name} should be {field.type} but is {actual_types.get(field.name, 'missing')}"
        for field in table.fields
        if actual_types.get(field.name) != field.type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")


def select_for_days(
    rows: DataFrame, table: TableSchema, days: Days | None
) -> DataFrame:
    """Select the table's declared columns, filtering to ``days`` if the rows have a business date.

    An optional ``business_date`` column, by which a source may be partitioned, takes precedence for any table.
    """
    date_column = (
        "business_date"
        if "business_date" in rows.columns
        else DATE_COLUMN_BY_TABLE.get(table)
    )
    if days is not None and date_column:
        rows = rows.filter(days.covers(date_column))
    return rows if rows.columns == table.columns else rows.select(*table.columns)


class Source(ABC):
    """Base class for reading from the operational system or a copy of it."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, table: TableSchema, days: Days | None = None) -> DataFrame:
        """Read a table's declared columns, optionally filtered to the business dates in ``days``.

        The filter is exact for flights and weather. Bookings have no date column, so a source may also return
        bookings for other dates, and the caller must join them to the relevant flights.
        """

    def verify(self, tables: Sequence[TableSchema] = OPERATIONAL_TABLES) -> None:
        """Raise unless the tables exist with their declared columns. Jobs call this before writing anything."""
        run_concurrently(
            self.spark, *(partial(self.verify_table, table) for table in tables)
        )

    def verify_table(self, table: TableSchema) -> None:
        require_columns(self.read(table), table)

    def rows_per_day(self, table: TableSchema) -> DataFrame:
        """Return the ``count`` of flights or weather readings per ``business_date``."""
        return (
            self.read(table)
            .groupBy(to_date(DATE_COLUMN_BY_TABLE[table]).alias("business_date"))
            .count()
        )

    def departure_days(self) -> Days:
        """Return the range from the first through the last departure date, empty if there are no flights."""
        return Days.spanning(self.read(FLIGHT), "departure")

    def latest_departure(self) -> datetime | None:
        return self.read(FLIGHT).agg(F.max("departure")).first()[0]

    def replacing(self, tables: Mapping[TableSchema, DataFrame]) -> Source:
        """Return a source that overrides the given tables with the supplied DataFrames."""
        return _ReplacedSource(self, tables)

    def adjusting(
        self, transforms: Mapping[TableSchema, Callable[[DataFrame], DataFrame]]
    ) -> Source:
        """Return a source that applies the given per-table transforms on read."""
        return _AdjustedSource(self, transforms)


class FileSource(Source):
    """A source with one file or folder per table, named ``<table>.<format>``: Parquet, ORC, CSV or JSON."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")
        self.file_format = file_format
        self.options = dict(options or {})

    def read(self, table: TableSchema, days: Days | None = None) -> DataFrame:
        df = self.spark.read.load(
            self._path(table), self.file_format, table.ddl, **self.options
        )
        return select_for_days(df, table, days)

    def stream(
        self, table: TableSchema, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly arriving files."""
        options = {
            **self.options,
            **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}),
        }
        # The file stream source only accepts a single file if its path is a glob pattern.
        pattern = f"{self.folder}/{{{table.name}}}.{self.file_format}"
        return self.spark.readStream.load(
            pattern, self.file_format, table.ddl, **options
        )

    def verify_table(self, table: TableSchema) -> None:
        # Reading with the declared schema would fill missing columns with nulls, so infer it from the files.
        if self.file_format in SELF_DESCRIBING_FORMATS:
            require_columns(
                self.spark.read.load(
                    self._path(table), self.file_format, **self.options
                ),
                table,
            )
        else:
            super().verify_table(table)

    def _path(self, table: TableSchema) -> str:
        return f"{self.folder}/{table.name}.{self.file_format}"


class CatalogSource(Source):
    """A source backed by one database in the Spark catalog."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark)
        self.database = database

    def read(self, table: TableSchema, days: Days | None = None) -> DataFrame:
        df = self.spark.table(f"{self.database}.{table.name}")
        require_columns(df, table)
        return select_for_days(df, table, days)


class _ReplacedSource(Source):
    def __init__(self, base: Source, tables: Mapping[TableSchema, DataFrame]):
        super().__init__(base.spark)
        self.base = base
        self.tables = dict(tables)

    def read(self, table: TableSchema, days: Days | None = None) -> DataFrame:
        if table in self.tables:
            return select_for_days(self.tables[table], table, days)
        return self.base.read(table, days)

    def verify_table(self, table: TableSchema) -> None:
        if table in self.tables:
            require_columns(self.tables[table], table)
        else:
            self.base.verify_table(table)


class _AdjustedSource(Source):
    def __init__(
        self,
        base: Source,
        transforms: Mapping[TableSchema, Callable[[DataFrame], DataFrame]],
    ):
        super().__init__(base.spark)
        self.base = base
        self.adjustments = dict(transforms)

    def read(self, table: TableSchema, days: Days | None = None) -> DataFrame:
        df = self.base.read(table, days)
        return (
            select_for_days(self.adjustments[table](df), table, days)
            if table in self.adjustments
            else df
        )

    def verify_table(self, table: TableSchema) -> None:
        self.base.verify_table(table)
