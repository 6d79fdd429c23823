"""Business day status, batch planning and daily source volumes."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    datediff,
    floor,
    greatest,
    lit,
    when,
)

from aeromart.days import ONE_DAY, SAFETY_DELAY_HOURS, Days, last_closed_day
from aeromart.functions.dates import closed_at, to_date
from aeromart.operators.merge import get_changed_rows
from aeromart.sources.readers import Source
from aeromart.sources.tables import BOOKING, FLIGHT, WEATHER
from aeromart.star.facts import booking_measures, with_sales
from aeromart.star.tables import DAY_STATUS
from aeromart.star.warehouse import Warehouse


def source_volumes(source: Source) -> DataFrame:
    """Count the source flights and weather readings for each ``business_date`` that has a departure."""
    flight_counts = source.rows_per_day(FLIGHT).withColumnRenamed(
        "count", "source_flights"
    )
    weather_counts = source.rows_per_day(WEATHER).withColumnRenamed(
        "count", "source_weather_rows"
    )
    return flight_counts.join(weather_counts, "business_date", "left").fillna(0)


def compute_day_status(
    volumes: DataFrame, as_of: datetime, delay_hours: int = SAFETY_DELAY_HOURS
) -> DataFrame:
    """Mark each row from :func:`source_volumes` as OPEN or CLOSED at ``as_of``."""
    is_closed = col("business_date") <= last_closed_day(as_of, delay_hours)
    return volumes.select(
        "business_date",
        when(is_closed, "CLOSED").otherwise("OPEN").alias("status"),
        when(is_closed, closed_at("business_date", delay_hours)).alias("closed_at"),
        "source_flights",
        "source_weather_rows",
    )


def store_day_status(
    volumes: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    delay_hours: int = SAFETY_DELAY_HOURS,
) -> None:
    """Upsert the day status table, setting ``updated_at`` only on new or changed rows."""
    table = warehouse.table(DAY_STATUS)
    current_status = compute_day_status(volumes, as_of, delay_hours)
    changes = get_changed_rows(
        table.read().drop("updated_at"), current_status, DAY_STATUS.key
    )
    table.put(changes.withColumn("updated_at", current_timestamp()))


def get_pending_days(
    source_days: Days,
    watermark: date,
    as_of: datetime,
    delay_hours: int = SAFETY_DELAY_HOURS,
) -> Days:
    """Return the closed days after the watermark, capped at the source's last departure date. May be empty."""
    return Days(
        watermark + ONE_DAY, min(last_closed_day(as_of, delay_hours), source_days.last)
    )


def plan_batches(source: Source, pending_days: Days, batch_days: int) -> DataFrame:
    """Split ``pending_days`` into refresh batches and return each batch with its source row counts."""

    def batch_no(date_col: str) -> Column:
        day_offset = datediff(to_date(date_col), lit(pending_days.first))
        return (floor(day_offset / batch_days) + 1).cast("int").alias("batch_no")

    batches = (
        pending_days.to_frame(source.spark, "day")
        .groupBy(batch_no("day"))
        .agg(F.min("day").alias("from_date"), F.max("day").alias("to_date"))
        .withColumn("closed_until_date", lit(pending_days.last))
        .withColumn("days_pending", datediff("closed_until_date", "from_date") + 1)
    )
    flight_counts = (
        with_sales(
            source.read(FLIGHT, pending_days),
            booking_measures(source.read(BOOKING, pending_days)),
        )
        .groupBy(batch_no("departure"))
        .agg(
            count("*").alias("source_flights"),
            F.sum("bookings").alias("source_bookings"),
        )
    )
    weather_counts = (
        source.read(WEATHER, pending_days)
        .groupBy(batch_no("log_date"))
        .agg(count("*").alias("source_weather_rows"))
    )
    return (
        batches.join(flight_counts, "batch_no", "left")
        .join(weather_counts, "batch_no", "left")
        .fillna(0)
        .orderBy("batch_no")
    )


def arrival_horizon(source: Source, days: Days) -> DataFrame:
    """Return each business day's latest arrival date, which the date dimension and traffic rebuild must cover."""
    departures = (
        source.read(FLIGHT, days)
        .groupBy(to_date("departure").alias("business_date"))
        .agg(
            count("*").alias("flights"),
            count_if(to_date("arrival") > to_date("departure")).alias(
                "overnight_flights"
            ),
            to_date(F.max("arrival")).alias("horizon_date"),
        )
    )
    return (
        days.to_frame(source.spark, "business_date")
        .join(departures, "business_date", "left")
        .fillna(0)
        .withColumn("horizon_date", greatest("horizon_date", "business_date"))
        .withColumn("extra_days", datediff("horizon_date", "business_date"))
    )
