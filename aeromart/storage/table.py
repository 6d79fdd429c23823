"""A versioned, copy-on-write Parquet table with atomic commits.

Spark's overwrite mode deletes old files before the new ones are committed, so a failure mid-write loses
data. Instead, each write here goes to a new folder and then commits a small manifest that lists the
table's active folders::

    fact_flight/write=v2-5f0c1a7e/departure_date_key=20240229/part-....parquet
    fact_flight/write=v3-91be44d0/departure_date_key=20240301/part-....parquet
    fact_flight/_versions/0000000003.json

Writes are therefore atomic and reads have snapshot isolation: a DataFrame stays pinned to the version it
was read from. Files are never deleted. Only one writer per table is supported at a time.
"""

from collections.abc import Callable, Container, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import lru_cache, partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count, lit

from aeromart.operators.merge import anti_join, get_changed_rows, replace_by_key
from aeromart.schema import TableSchema
from aeromart.session import default_settings
from aeromart.storage.files import list_folder
from aeromart.storage.journal import Journal
from aeromart.storage.scratch import materialize_with_metrics

DAY_PARTITION_SETTINGS = {
    # Each date partition has a fixed write overhead, so even small ones benefit from separate tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4KB",
    # Listing a few months of date partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

DayFilter = Container[date | int | None]


class Changes(NamedTuple):
    """The rows merged into a table, and their count."""

    rows: DataFrame
    row_count: int


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    delivery: int = 0


class Table:
    """The table ``schema.name`` under ``folder``, partitioned by date if the schema has a day column.

    ``days`` is a partition filter, where None selects the whole table. ``delivery`` is a batch number that is
    committed atomically with the data, so a stream can apply each delivery exactly once. For a table with a
    bucket column, ``days`` holds bucket numbers instead of dates.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: TableSchema):
        self.spark = spark
        self.schema = schema
        self.folder = folder.rstrip("/")
        self.path = f"{self.folder}/{schema.name}"
        self._versions = Journal(spark, f"{self.path}/_versions")

    def read(self, days: DayFilter | None = None) -> DataFrame:
        """Read the current snapshot. Partitions outside ``days`` are pruned before file listing."""
        return _scan_folders(
            self.spark, self.schema, self.path, tuple(self.folders(days))
        )

    def folders(self, days: DayFilter | None = None) -> list[str]:
        """Return the paths of the active Parquet folders for ``days``."""
        return [
            f"{self.path}/{folder}"
            for folder in self._current().folders
            if self._falls_on(folder, days)
        ]

    def partition_of(self, folder: str) -> date | int | None:
        """Return the partition value (date or bucket number) of one of the table's folders."""
        return (
            self._parse(folder.rpartition("=")[2])
            if self.schema.partition_column
            else None
        )

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded and uncommitted writes, for use by an external cleanup job."""
        active_folders = set(self._current().folders)
        active_writes = {folder.partition("/")[0] for folder in active_folders}
        unused = []
        for write in _list_partition_folders(self.spark, self.path):
            if write not in active_writes:
                unused.append(write)
            elif self.schema.partition_column:
                unused += [
                    f"{write}/{child}"
                    for child in _list_partition_folders(
                        self.spark, f"{self.path}/{write}"
                    )
                ]
        return [
            f"{self.path}/{folder}" for folder in unused if folder not in active_folders
        ]

    def stored_days(self) -> set[date | None]:
        return {self.partition_of(folder) for folder in self._current().folders}

    def exists(self) -> bool:
        return self._current().number > 0

    def last_delivery(self) -> int:
        return self._current().delivery

    def record_delivery(self, delivery: int) -> None:
        current = self._current()
        self._publish(current, current.folders, delivery)

    def clear(self) -> None:
        """Create the table, or truncate it if it exists."""
        self._publish(self._current(), [], delivery=0)

    def append(self, rows: DataFrame, delivery: int | None = None) -> int:
        """Append ``rows`` and return the number of rows written."""
        return self.replace(rows, days=(), delivery=delivery)

    def replace(
        self,
        rows: DataFrame,
        days: DayFilter | None = None,
        delivery: int | None = None,
    ) -> int:
        """Overwrite the partitions in ``days`` with ``rows`` and return the number of rows written.

        Any partition in ``days`` that receives no new rows is dropped.
        """
        current = self._current()
        new_folders, row_count = self._write(
            rows, f"write=v{current.number + 1}-{uuid4().hex[:8]}"
        )
        retained_folders = [
            folder for folder in current.folders if not self._falls_on(folder, days)
        ]
        self._publish(current, retained_folders + new_folders, delivery)
        return row_count

    def insert_absent(
        self,
        rows: DataFrame,
        days: DayFilter | None = None,
        delivery: int | None = None,
    ) -> int:
        """Insert only the rows whose key is not already in the ``days`` partitions. ``rows`` must be unique by key."""
        return self.append(anti_join(rows, self.read(days), self.schema.key), delivery)

    def upsert(
        self,
        rows: DataFrame,
        days: DayFilter | None = None,
        columns: Sequence[str] = (),
    ) -> Changes:
        """Insert new keys and update ``columns`` (default: all) for keys matched in the ``days`` partitions.

        ``rows`` must be unique by key. Returns the changed rows with an ``outcome`` column.
        """
        if not self.folders(days):
            row_count = self.append(rows)
            return Changes(
                self.read(days).withColumn("outcome", lit("inserted")), row_count
            )
        return self.put(
            get_changed_rows(
                self.read(days), self.schema.conform(rows), self.schema.key, columns
            )
        )

    def put(self, rows: DataFrame) -> Changes:
        """Upsert full rows, matching on key within the affected partitions. ``rows`` must be unique by key."""
        return self.merge(rows, partial(replace_by_key, key=self.schema.key))

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        delivery: int | None = None,
    ) -> Changes:
        """Rewrite only the partitions present in ``rows`` with the result of ``merge_fn(existing, rows)``.

        If the table is empty, ``rows`` is appended without calling ``merge_fn``.
        """
        if not self.folders():
            row_count = self.append(rows, delivery)
            return Changes(self.read(), row_count)
        partition_col = self.schema.partition_column
        aggs = {"row_count": count("*")}
        if partition_col:
            aggs["days"] = collect_set(
                coalesce(col(partition_col).cast("string"), lit(_NULL_PARTITION_VALUE))
            )
        rows, metrics = materialize_with_metrics(rows, **aggs)
        if metrics["row_count"]:
            days = (
                {self._parse(value) for value in metrics["days"]}
                if partition_col
                else None
            )
            self.replace(merge_fn(self.read(days), rows), days, delivery)
        elif delivery is not None:
            self.record_delivery(delivery)
        return Changes(rows, metrics["row_count"])

    def _write(self, rows: DataFrame, name: str) -> tuple[list[str], int]:
        partition_col = self.schema.partition_column
        rows = self.schema.conform(rows)
        if partition_col:
            # Rebalance to colocate each partition's rows while splitting skewed partitions across tasks.
            rows = rows.hint("rebalance", partition_col)
        observation = Observation()
        with default_settings(
            self.spark, DAY_PARTITION_SETTINGS if partition_col else {}
        ):
            observed = rows.observe(observation, count("*").alias("rows"))
            observed.write.parquet(f"{self.path}/{name}", partitionBy=partition_col)
        row_count = observation.get["rows"]
        if not partition_col:
            return [name] if row_count else [], row_count
        return [
            f"{name}/{child}"
            for child in _list_partition_folders(self.spark, f"{self.path}/{name}")
        ], row_count

    def _parse(self, value: str) -> date | int | None:
        """Parse a partition value: a bucket number, an ISO date or a ``yyyyMMdd`` date key."""
        if value == _NULL_PARTITION_VALUE:
            return None
        return (
            int(value)
            if self.schema.bucket_column
            else date.fromisoformat(value.zfill(8))
        )

    def _falls_on(self, folder: str, days: DayFilter | None) -> bool:
        return days is None or self.partition_of(folder) in days

    def _current(self) -> _Version:
        return _Version(**self._versions.read())

    def _publish(
        self, previous: _Version, folders: list[str], delivery: int | None
    ) -> None:
        version = _Version(
            previous.number + 1,
            folders,
            previous.delivery if delivery is None else delivery,
        )
        self._versions.write(asdict(version))


@lru_cache(maxsize=32)
def _scan_folders(
    spark: SparkSession, schema: TableSchema, path: str, folders: tuple[str, ...]
) -> DataFrame:
    """Read Parquet folders. They are immutable, so the steps of a load can share one cached file listing."""
    if not folders:
        return schema.no_rows(spark)
    with default_settings(spark, DAY_PARTITION_SETTINGS):
        return (
            spark.read.schema(schema.ddl)
            .option("basePath", path)
            .parquet(*folders)
            .selectExpr(*schema.columns)
        )


def _list_partition_folders(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in list_folder(spark, folder) if "=" in name]
