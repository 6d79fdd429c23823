"""Streaming jobs for flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_micros, when, window

from aeromart.days import SAFETY_DELAY_HOURS
from aeromart.functions.dates import (
    MICROSECOND,
    MINUTE,
    closed_at,
    to_date,
    elapsed_units,
    hour_start,
    is_late_arriving,
    to_ticks,
)
from aeromart.schema import Field, TableSchema
from aeromart.sources.readers import Source
from aeromart.sources.tables import AIRLINE, AIRPLANE, AIRPORT
from aeromart.star.facts import MOVEMENT_SIDES, build_flight_facts, explode_movements
from aeromart.storage.table import Table
from aeromart.streaming.inbox import append_available_now, ingest_delivery

HOURLY_TRAFFIC = TableSchema(
    "hourly_airport_traffic",
    (
        Field("date_key", "int"),
        Field("airport_id", "bigint"),
        Field("hour_start", "timestamp_ntz"),
        Field("departure_flights", "bigint"),
        Field("arrival_flights", "bigint"),
    ),
    key=("date_key", "airport_id", "hour_start"),
    day_column="date_key",
)


def count_closed_days(
    flights: DataFrame, folder: str, delay_hours: int = SAFETY_DELAY_HOURS
) -> DataFrame:
    """Append one flight count per closed business day, excluding late records, and return all days closed so far.

    The safety delay is the watermark delay: a day closes when a flight departs at or after its closing time. The
    state is one counter per open day. Each shuffle partition gets its own state store, so read the stream
    in a session with few shuffle partitions.
    """
    # Watermarks need a zoned timestamp. Building it from epoch microseconds avoids using the session time zone.
    event_time = timestamp_micros(to_ticks("departure", MICROSECOND))
    daily_counts = (
        flights.filter(~is_late_arriving("departure", delay_hours))
        .select(
            event_time.alias("event_time"), to_date("departure").alias("business_date")
        )
        .withWatermark("event_time", f"{delay_hours} hours")
        .groupBy(window("event_time", "1 day"), "business_date")
        .agg(
            closed_at("business_date", delay_hours).alias("closed_at"),
            count("*").alias("source_flights"),
        )
    )
    return append_available_now(daily_counts.drop("window"), folder)


def route_late_flights(
    flights: DataFrame, folder: str, delay_hours: int = SAFETY_DELAY_HOURS
) -> tuple[DataFrame, DataFrame]:
    """Route flights received after their business day closed to a repair queue, and the rest to a landing table.

    Returns the landing table and the queue. They are two partitions of one sink, written in a single pass,
    so each flight is always in exactly one of them.
    """
    is_late = is_late_arriving("departure", delay_hours)
    routed = flights.withColumn(
        "destination", when(is_late, "repair_queue").otherwise("landing")
    )
    stored = append_available_now(
        routed.withColumn("business_date", to_date("departure")),
        folder,
        ["destination"],
    )
    landing, repair_queue = (
        stored.filter(col("destination") == name).drop("destination")
        for name in ("landing", "repair_queue")
    )
    repair_queue = repair_queue.withColumn(
        "closed_at", closed_at("business_date", delay_hours)
    )
    return landing, repair_queue.withColumn(
        "minutes_late", elapsed_units("closed_at", "received_at", MINUTE)
    )


def update_hourly_traffic(flights: DataFrame, source: Source, folder: str) -> DataFrame:
    """Merge new valid flights into the hourly departure and arrival counts per airport.

    Late-arriving records are always counted. Only the affected date partitions are rewritten.
    """
    table = Table(source.spark, folder, HOURLY_TRAFFIC)
    valid_flights = build_flight_facts(
        flights, *map(source.read, (AIRLINE, AIRPLANE, AIRPORT))
    )
    count_exprs = {
        f"{side}_flights": (col("side") == side).cast("long") for side in MOVEMENT_SIDES
    }
    movements = explode_movements(valid_flights).withColumns(
        {"hour_start": hour_start("instant"), **count_exprs}
    )
    inbox = ingest_delivery(movements.select(*HOURLY_TRAFFIC.columns), folder, table)

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*HOURLY_TRAFFIC.key).agg(
            *(F.sum(name).alias(name) for name in count_exprs)
        )

    table.merge(
        sum_counts(inbox.pending),
        lambda stored, new: sum_counts(stored.unionByName(new)),
        inbox.last_delivery,
    )
    return table.read()
