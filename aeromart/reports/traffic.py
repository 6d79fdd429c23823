"""Traffic reports by airport and country."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    inline,
    lit,
    max_by,
    sequence,
    struct,
)

from aeromart.days import Days
from aeromart.functions.dates import HOUR, MICROSECOND, to_date, from_ticks, to_ticks
from aeromart.functions.money import ratio
from aeromart.functions.text import collate_ci_ai
from aeromart.operators.ordered import assign_overlapping_blocks, forward_rolling_sum
from aeromart.operators.ranking import top_n_per_group
from aeromart.star.dimensions import with_airport_details
from aeromart.star.facts import MOVEMENT_SIDES, explode_movements
from aeromart.star.model import StarSchema, sales_totals
from aeromart.star.tables import ROUTE_KEY_COLUMNS
from aeromart.storage.scratch import materialize

_SPANS_PER_BLOCK = 6


def airport_countries(airport_geo: DataFrame) -> DataFrame:
    """Return ``airport_id`` and ``country``, normalizing case and accent variants to the one that sorts first."""
    airports = airport_geo.select(
        "airport_id", "country", collate_ci_ai("country").alias("spelling")
    )
    canonical_names = airports.groupBy("spelling").agg(
        F.min("country").alias("country")
    )
    return airports.drop("country").join(canonical_names, "spelling").drop("spelling")


def country_pair_traffic(star: StarSchema, airport_geo: DataFrame) -> DataFrame:
    """Return sales per origin-destination country pair, with the pair's share of the origin's flights."""
    per_route = star.flight_sales().groupBy(*ROUTE_KEY_COLUMNS).agg(*sales_totals())
    origin_flight_count = F.sum("flights").over(Window.partitionBy("from_country"))
    return (
        with_airport_details(per_route, airport_countries(airport_geo), "country")
        .groupBy("from_country", "to_country")
        .agg(
            (col("from_country") == col("to_country")).alias("domestic"),
            *sales_totals(),
        )
        .withColumn(
            "origin_share_pct", ratio(col("flights") * 100, origin_flight_count)
        )
    )


def top_airports_per_country(
    star: StarSchema, airport_geo: DataFrame, limit: int = 3
) -> DataFrame:
    """Return each country's busiest airports, ranked separately by departures and by arrivals."""
    measures = ("flights", "bookings", "revenue")
    side_structs = [
        struct(
            lit(side).alias("side"),
            *(col(f"{side}_{name}").alias(name) for name in measures),
        )
        for side in MOVEMENT_SIDES
    ]
    airport_totals = (
        star.traffic()
        .select("airport_id", inline(array(*side_structs)))
        .filter(col("flights") > 0)
        .groupBy("airport_id", "side")
        .agg(*sales_totals())
        .join(airport_countries(airport_geo), "airport_id")
    )
    top_airports = top_n_per_group(
        airport_totals, limit, ["country", "side"], [desc("flights"), asc("airport_id")]
    )
    return top_airports.select("country", "side", "rank_no", "airport_id", *measures)


def airport_peak_hour(star: StarSchema, span: timedelta = HOUR) -> DataFrame:
    """Return each airport's earliest window of length ``span`` with the most departures and arrivals.

    Each window starts at a movement. Movements are counted per timestamp and partitioned into overlapping blocks
    of a few spans, which distributes hub airports across tasks and avoids a self-join.
    """
    span_micros = span // MICROSECOND
    per_timestamp = (
        explode_movements(star.flights())
        .groupBy("airport_id", to_ticks("instant", MICROSECOND).alias("at"))
        .count()
    )
    block_window = Window.partitionBy("airport_id", "block").orderBy("at")
    earliest_peak = max_by("at", struct("in_span", -col("at")))
    return (
        assign_overlapping_blocks(
            per_timestamp, "at", _SPANS_PER_BLOCK * span_micros, reach=span_micros - 1
        )
        .withColumn(
            "in_span", forward_rolling_sum("count", block_window, span_micros - 1)
        )
        .filter("at_home")
        .groupBy("airport_id")
        .agg(
            F.sum("count").alias("movements"),
            F.max("in_span").alias("peak_movements"),
            from_ticks(earliest_peak, MICROSECOND).alias("peak_start"),
        )
    )


def daily_departures(flights: DataFrame, days: Days, **measures: Column) -> DataFrame:
    """Aggregate departures per airport and day, zero-filling missing days for airports with a departure in ``days``."""
    grouped_departures = flights.filter(days.covers_key("departure_date_key")).groupBy(
        col("from_airport_id").alias("airport_id"),
        to_date("departure_datetime").alias("business_date"),
    )
    daily_totals = materialize(
        grouped_departures.agg(
            *(measure.alias(name) for name, measure in measures.items())
        )
    )
    date_spine = explode(sequence(lit(days.first), lit(days.last))).alias(
        "business_date"
    )
    airport_days = (
        daily_totals.select("airport_id")
        .distinct()
        .select("*", date_spine)
        .filter(days.covers("business_date"))
    )
    return airport_days.join(
        daily_totals, ["airport_id", "business_date"], "left"
    ).fillna(0, list(measures))
