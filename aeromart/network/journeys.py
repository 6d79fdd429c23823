"""Passenger connections and reachability based on actual flight times."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    last,
    lit,
    min_by,
    struct,
    when,
)

from aeromart.functions.dates import (
    MICROSECOND,
    from_ticks,
    timestamp_ntz_lit,
    to_ticks,
)
from aeromart.operators.graph import shortest_path_costs
from aeromart.operators.ordered import assign_overlapping_blocks, forward_rolling_sum
from aeromart.star.model import StarSchema
from aeromart.star.tables import ROUTE_KEY_COLUMNS
from aeromart.storage.scratch import materialize

MIN_LAYOVER = timedelta(minutes=45)
MAX_LAYOVER = timedelta(minutes=240)

_BLOCK_DURATION = timedelta(hours=8)


def onward_connections(
    star: StarSchema,
    min_layover: timedelta = MIN_LAYOVER,
    max_layover: timedelta = MAX_LAYOVER,
) -> DataFrame:
    """For each flight, count the same airline's departures from its destination within the layover limits.

    Flights back to the origin are excluded. Joining arrivals to departures would be quadratic at a hub, so
    both are treated as events partitioned by airline, airport and time block, and window functions count
    the departures that follow each arrival.
    """
    flights = star.flights()
    lookahead = (max_layover - min_layover) // MICROSECOND
    departure_event = {
        "via_airport_id": col("from_airport_id"),
        "far_end": col("to_airport_id"),
        "at": to_ticks("departure_datetime", MICROSECOND),
    }
    arrival_event = {
        "via_airport_id": col("to_airport_id"),
        "far_end": col("from_airport_id"),
        "at": to_ticks("arrival_datetime", MICROSECOND) + min_layover // MICROSECOND,
    }
    event_structs = [
        struct(
            *(value.alias(name) for name, value in event.items()),
            lit(event is departure_event).alias("leaves")
        )
        for event in (departure_event, arrival_event)
    ]
    events = flights.select("airline_id", inline(array(*event_structs)))
    events = events.groupBy(*events.columns).agg(count_if("leaves").alias("departures"))
    connection_counts = _count_onward_departures(events, lookahead)
    joined = flights.withColumns(arrival_event).join(
        connection_counts, ["airline_id", *arrival_event]
    )
    return joined.select(
        "flight_id", "via_airport_id", "connections", "first_onward_departure"
    )


def _count_onward_departures(events: DataFrame, lookahead: int) -> DataFrame:
    """Count departures within ``lookahead`` of each arrival event, excluding those to its origin (``far_end``)."""
    is_departure = col("leaves")
    next_departure = col("upcoming")
    partition_key = ["airline_id", "via_airport_id", "block"]
    total_departures = forward_rolling_sum(
        "departures", Window.partitionBy(*partition_key).orderBy("at"), lookahead
    )
    return_departures = forward_rolling_sum(
        "departures",
        Window.partitionBy(*partition_key, "far_end").orderBy("at"),
        lookahead,
    )
    future_window = (
        Window.partitionBy(*partition_key)
        .orderBy(desc("at"), desc("leaves"), "far_end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_onward = when(
        next_departure["far_end"] != col("far_end"), next_departure["at"]
    )
    # If the next departure is a return flight, fall back to the first later departure to a different airport.
    fallback_onward = last(when(is_departure, next_onward), ignorenulls=True).over(
        future_window
    )
    first_onward = when(col("connections") > 0, coalesce(next_onward, fallback_onward))
    return (
        assign_overlapping_blocks(
            events,
            "at",
            _BLOCK_DURATION // MICROSECOND,
            reach=when(is_departure, lookahead).otherwise(0),
        )
        .withColumn("connections", total_departures)
        .withColumn("connections", col("connections") - return_departures)
        .withColumn(
            "upcoming",
            last(when(is_departure, struct("at", "far_end")), ignorenulls=True).over(
                future_window
            ),
        )
        .withColumn("first_onward_departure", from_ticks(first_onward, MICROSECOND))
        .filter(~is_departure)
    )


def earliest_arrival_from_hub(
    star: StarSchema, min_layover: timedelta = MIN_LAYOVER
) -> DataFrame:
    """Return the earliest arrival at every other reachable airport from the one with the most departures.

    A journey may start at any time and change airlines, and there is no maximum layover. Flights that do not
    arrive after they depart are excluded.
    """
    timetable = materialize(
        star.flights()
        .filter(col("arrival_datetime") > col("departure_datetime"))
        .groupBy(*ROUTE_KEY_COLUMNS, "departure_datetime")
        .agg(
            F.min("arrival_datetime").alias("arrival_datetime"),
            count("*").alias("flights"),
        )
    )
    departures = timetable.groupBy("from_airport_id").agg(
        F.sum("flights").alias("flights")
    )
    busiest_airport = departures.agg(
        min_by("from_airport_id", struct(-col("flights"), "from_airport_id"))
    )
    hub = lit(busiest_airport.first()[0]).cast("long")
    source = star.spark.range(1).select(
        hub.alias("airport_id"),
        timestamp_ntz_lit(datetime.min).alias("earliest_arrival"),
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        onward = timetable.join(
            frontier.withColumnRenamed("airport_id", "from_airport_id"),
            "from_airport_id",
        )
        valid_connections = onward.filter(
            col("departure_datetime") >= col("earliest_arrival") + lit(min_layover)
        )
        return valid_connections.selectExpr(
            "to_airport_id AS airport_id", "arrival_datetime AS earliest_arrival"
        )

    arrivals = shortest_path_costs(
        source, expand_frontier, ["airport_id"], "earliest_arrival"
    )
    destinations = arrivals.filter(col("airport_id") != hub)
    return destinations.select(
        "airport_id", hub.alias("hub_airport_id"), "earliest_arrival"
    )
