"""Source feed quality checks: late-arriving data, duplicate keys and reporting gaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    make_dt_interval,
    sequence,
    substring,
    when,
)

from aeromart.functions.dates import (
    HOUR,
    MINUTE,
    closed_at,
    to_date,
    elapsed_units,
    day_start,
    to_ticks,
)
from aeromart.operators.merge import union_all
from aeromart.sources.readers import Source
from aeromart.sources.tables import BOOKING_CORRECTION, FLIGHT, WEATHER

REPORTING_INTERVAL = timedelta(hours=3)

_TIME_OF_DAY_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def safety_delay_coverage(source: Source, max_delay_hours: int = 24) -> DataFrame:
    """Count late-arriving rows and affected days per feed for each safety delay up to ``max_delay_hours``.

    Corrections are attributed to their flight's departure date; corrections for unknown flights are excluded.
    """

    def hour_bucket(timestamp_col: str) -> Column:
        return to_ticks(timestamp_col, HOUR).alias("hour")

    flights = source.read(FLIGHT).withColumn("day", to_date("departure"))
    corrections = (
        source.read(BOOKING_CORRECTION)
        .groupBy("flight_id", hour_bucket("changed_at"))
        .count()
    )
    hourly_counts = {
        FLIGHT: flights.groupBy("day", hour_bucket("received_at")).count(),
        WEATHER: source.read(WEATHER)
        .groupBy(col("log_date").alias("day"), hour_bucket("received_at"))
        .count(),
        BOOKING_CORRECTION: corrections.join(flights, "flight_id")
        .groupBy("day", "hour")
        .agg(F.sum("count").alias("count")),
    }
    # Add a zero-count placeholder row per feed so that empty feeds still appear in the report.
    placeholder = source.spark.range(1).selectExpr(
        "NULL AS day", "NULL AS hour", "0 AS count"
    )
    counts = union_all(
        df.unionByName(placeholder).withColumn("feed", lit(table.name))
        for table, df in hourly_counts.items()
    )
    is_late = col("hour") >= to_ticks(closed_at("day", 0), HOUR) + col("delay_hours")
    return (
        counts.withColumn(
            "delay_hours", explode(sequence(lit(0), lit(max_delay_hours)))
        )
        .groupBy("feed", "delay_hours")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(when(is_late, col("count")).otherwise(0)).alias("late_rows"),
            count_distinct(when(is_late, col("day"))).alias("days_affected"),
        )
    )


def weather_key_conflicts(readings: DataFrame) -> DataFrame:
    """Return duplicate weather keys, flagged as ``conflicting`` if their rows differ in any reading value."""
    versions = readings.groupBy(
        *(name for name in WEATHER.columns if name != "received_at")
    ).agg(
        count("*").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return (
        versions.groupBy(*WEATHER.key)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("versions"),
            (count("*") > 1).alias("conflicting"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
        )
        .filter(col("deliveries") > 1)
    )


def weather_station_gaps(
    readings: DataFrame, interval: timedelta = REPORTING_INTERVAL
) -> DataFrame:
    """Return gaps longer than ``interval`` between consecutive readings from each station.

    Readings with an invalid time of day are skipped. A gap cannot fit inside a time bucket of length ``interval``,
    so readings are pre-aggregated to each bucket's first and last timestamp, however often the station reports.
    """
    hours, minutes, seconds = (
        substring("log_time", start, 2).cast("int") for start in (1, 4, 7)
    )
    reading_ts = day_start("log_date") + make_dt_interval(
        lit(0), hours, minutes, seconds
    )
    buckets = (
        readings.filter(col("log_time").rlike(_TIME_OF_DAY_PATTERN))
        .select("station", reading_ts.alias("instant"))
        .groupBy("station", to_ticks("instant", interval).alias("slot"))
        .agg(F.min("instant").alias("first"), F.max("instant").alias("last"))
    )
    previous_ts = lag("last").over(Window.partitionBy("station").orderBy("slot"))
    return (
        buckets.select(
            "station", previous_ts.alias("gap_start"), col("first").alias("gap_end")
        )
        .filter(col("gap_end") - col("gap_start") > lit(interval))
        .withColumn("gap_minutes", elapsed_units("gap_start", "gap_end", MINUTE))
    )
