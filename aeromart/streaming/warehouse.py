"""Streaming ingestion into the warehouse."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count

from aeromart.days import ONE_DAY, SAFETY_DELAY_HOURS, Days, last_closed_day
from aeromart.functions.dates import to_date
from aeromart.plans.control import (
    ControlState,
    NotInitialized,
    Run,
    read_control,
    write_control,
)
from aeromart.plans.refresh import backfill, iter_refreshes
from aeromart.schema import Field, TableSchema
from aeromart.sources.readers import Source, select_for_days, require_columns
from aeromart.sources.tables import FLIGHT
from aeromart.star.facts import build_weather_facts
from aeromart.star.loading import load_date_dimension
from aeromart.star.tables import FACT_FLIGHT, FACT_WEATHER
from aeromart.star.warehouse import Warehouse
from aeromart.storage.table import Table
from aeromart.streaming.inbox import Inbox, ingest_delivery

BACKLOG_BATCH_DAYS = 366

RECEIVED_DAYS = TableSchema(
    "received_days",
    (
        Field("delivery", "int"),
        Field("business_date", "date"),
        Field("count", "bigint"),
        Field("latest_departure", "timestamp_ntz"),
    ),
    key=("delivery", "business_date"),
)


class ReceivedFlights(Source):
    """A source that reads flights from an inbox and delegates other tables to a base source.

    Each delivery is aggregated by business date once. These summaries provide the latest departure and the daily
    row counts, and identify which deliveries to scan for a given date.
    """

    def __init__(self, base: Source, inbox: Inbox, state_dir: str):
        super().__init__(base.spark)
        self.base, self.inbox = base, inbox
        table = Table(self.spark, state_dir, RECEIVED_DAYS)
        if table.last_delivery() < inbox.last_delivery:
            new_groups = inbox.rows.filter(
                col("delivery") > table.last_delivery()
            ).groupBy(*RECEIVED_DAYS.key)
            table.replace(
                table.read().union(new_groups.agg(count("*"), F.max("departure"))),
                delivery=inbox.last_delivery,
            )
        self.summaries = table.read()

    def read(self, table: TableSchema, days: Days | None = None) -> DataFrame:
        if table != FLIGHT:
            return self.base.read(table, days)
        flights = self.inbox.rows
        if days is not None:
            delivery_ids = (
                self.summaries.filter(days.covers("business_date"))
                .agg(collect_set("delivery"))
                .first()[0]
            )
            flights = flights.filter(col("delivery").isin(delivery_ids))
        return select_for_days(flights, table, days)

    def verify_table(self, table: TableSchema) -> None:
        if table == FLIGHT:
            require_columns(self.inbox.rows, table)
        else:
            self.base.verify_table(table)

    def rows_per_day(self, table: TableSchema) -> DataFrame:
        if table != FLIGHT:
            return self.base.rows_per_day(table)
        return self.summaries.groupBy("business_date").agg(
            F.sum("count").alias("count")
        )

    def departure_days(self) -> Days:
        return Days.spanning(self.summaries, "business_date")

    def latest_departure(self) -> datetime | None:
        return self.summaries.agg(F.max("latest_departure")).first()[0]

    def reopened_days(self, watermark: date) -> Days:
        """Return the dates on or before the watermark that need a backfill for late-arriving flights.

        These are the pending flights' business dates and, if any precede all previously processed flights, the
        dates in between.
        """
        is_pending = col("delivery") > self.inbox.handled
        days = Days.occurring(
            self.summaries.filter(is_pending & (col("business_date") <= watermark)),
            "business_date",
        )
        if not days:
            return days
        processed = Days.spanning(self.summaries.filter(~is_pending), "business_date")
        return (
            days.including(Days(days.first, min(processed.first - ONE_DAY, watermark)))
            if processed
            else days
        )


def refresh_from_stream(
    flights: DataFrame,
    source: Source,
    warehouse: Warehouse,
    state_dir: str,
    batch_days: int = BACKLOG_BATCH_DAYS,
    delay_hours: int = SAFETY_DELAY_HOURS,
) -> list[Run]:
    """Ingest new flights and load every closed business day, reading the other tables from ``source``.

    The latest departure seen serves as the current time. Flights for open days stay in the inbox until a later
    run, and a late-arriving flight for an already loaded day triggers a backfill of that day. ``batch_days`` and
    ``delay_hours`` are persisted on the first run.
    """
    fact_flight = warehouse.table(FACT_FLIGHT)
    # Parquet statistics on the date column let each load skip files for other dates.
    inbox = ingest_delivery(
        flights.withColumn("business_date", to_date("departure")),
        state_dir,
        fact_flight,
    )
    source = ReceivedFlights(source, inbox, state_dir)
    max_event_time = source.latest_departure()
    if max_event_time is None:
        return []
    control = _get_or_create_control_row(
        source, warehouse, max_event_time, batch_days, delay_hours
    )
    backfill_days = source.reopened_days(control.last_loaded_date)
    runs = [backfill(source, warehouse, backfill_days)] if backfill_days else []
    fact_flight.record_delivery(inbox.last_delivery)
    for run in iter_refreshes(source, warehouse, max_event_time):
        runs.append(run)
        if len(run.loaded) == len(run.requested):
            break
    return runs


def _get_or_create_control_row(
    source: Source,
    warehouse: Warehouse,
    max_event_time: datetime,
    batch_days: int,
    delay_hours: int,
) -> ControlState:
    """Return the stored control row or, on the first run, create one that makes every closed day due for loading."""
    try:
        return read_control(warehouse)
    except NotInitialized:
        closed_until = last_closed_day(max_event_time, delay_hours)
        watermark = min(source.departure_days().first - ONE_DAY, closed_until)
        control = ControlState(
            max_event_time, closed_until, watermark, 0, batch_days, delay_hours
        )
        write_control(warehouse, control)
        return control


def load_streamed_weather(
    readings: DataFrame, warehouse: Warehouse, state_dir: str
) -> int:
    """Insert new readings into the weather fact table, deduplicated by key, and return the number inserted.

    The first reading received for each key is kept. Existing rows are never updated.
    """
    table = warehouse.table(FACT_WEATHER)
    inbox = ingest_delivery(readings, state_dir, table)
    days = Days.occurring(inbox.pending, "log_date")
    if not days:
        return 0
    load_date_dimension(warehouse, days)
    return table.insert_absent(
        build_weather_facts(inbox.pending, first_received_wins=True),
        days,
        inbox.last_delivery,
    )
