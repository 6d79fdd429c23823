"""Table schema definitions shared by the readers, writers, text import and audits."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class Field:
    """A column with its Spark type and the constraints that Parquet cannot enforce."""

    name: str
    type: str
    nullable: bool = False
    max_length: int | None = None
    unsigned: bool = False
    allowed: tuple[str, ...] = ()
    parent: TableSchema | None = None


@dataclass(frozen=True)
class TableSchema:
    """A table's columns, natural key and optional date partition or bucket column."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    surrogate_key: str | None = None
    day_column: str | None = None
    bucket_column: str | None = None

    @property
    def partition_column(self) -> str | None:
        return self.day_column or self.bucket_column

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def primary_key(self) -> str:
        """The column referenced by foreign keys in other tables."""
        return self.surrogate_key or self.key[0]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def extended(self, *fields: Field, **overrides: Any) -> TableSchema:
        """Return a copy with ``fields`` appended, optionally overriding attributes such as name, key or day column."""
        return replace(self, fields=self.fields + fields, **overrides)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns from ``rows`` in schema order and cast them to the declared types."""
        return rows.selectExpr(
            *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in self.fields)
        )

    def single_row(self, spark: SparkSession, values: Mapping[str, Any]) -> DataFrame:
        """Build a single-row DataFrame. Values are passed as string literals to avoid time zone conversion."""
        string_values = {
            name: None if values.get(name) is None else str(values[name])
            for name in self.columns
        }
        df = spark.range(0, 1, numPartitions=1).select(
            *(lit(v).alias(n) for n, v in string_values.items())
        )
        return self.conform(df)

    def no_rows(self, spark: SparkSession) -> DataFrame:
        return self.single_row(spark, {}).limit(0)
