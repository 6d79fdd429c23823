"""Exactly-once ingestion from a stream into staging files, and from there into a table.

Aggregates that accept arbitrarily late data cannot use a watermark, so their streaming state would be unbounded.
They are stored in a table instead: the stream stages new rows in an inbox, and a batch step merges them in.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from aeromart.storage.files import list_folder
from aeromart.storage.table import Table


def append_available_now(
    stream: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append all currently available stream data to the Parquet sink in ``folder`` and return its full contents.

    Spark's file sink logs the files of each committed batch, so output from an interrupted batch is never read.
    """
    writer = stream.writeStream.format("parquet").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    writer.partitionBy(*partition_by).trigger(availableNow=True).start(
        f"{folder}/rows"
    ).awaitTermination()
    return (
        stream.sparkSession.read.schema(stream.schema)
        .parquet(f"{folder}/rows")
        .select(*stream.columns)
    )


class Inbox(NamedTuple):
    """Staged ``rows``, partitioned by ``delivery``. ``handled`` is the last delivery committed to the target table."""

    rows: DataFrame
    handled: int
    last_delivery: int

    def deliveries(self, start_exclusive: int, end_inclusive: int) -> DataFrame:
        """Return the rows for a range of deliveries. Partition pruning skips the files of all others."""
        return self.rows.filter(
            col("delivery").between(start_exclusive + 1, end_inclusive)
        ).drop("delivery")

    @property
    def pending(self) -> DataFrame:
        return self.deliveries(self.handled, self.last_delivery)


def ingest_delivery(stream: DataFrame, folder: str, target: Table) -> Inbox:
    """Stage the stream's new rows in the inbox under ``folder`` as the next delivery (a numbered batch).

    The caller must merge the pending rows into ``target`` and record ``last_delivery`` in the same commit.
    """
    last_committed = target.last_delivery()

    def get_last_delivery() -> int:
        names = list_folder(stream.sparkSession, f"{folder}/rows")
        return max(
            [
                last_committed,
                *(
                    int(name.partition("=")[2])
                    for name in names
                    if name.startswith("delivery=")
                ),
            ]
        )

    staged = append_available_now(
        stream.withColumn("delivery", lit(get_last_delivery() + 1)),
        folder,
        ["delivery"],
    )
    return Inbox(staged, last_committed, get_last_delivery())
