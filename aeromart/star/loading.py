"""One load step per warehouse table.

Every step is idempotent: rerunning it on the same source changes nothing, and rerunning it after an
interruption completes the load. ``days=None`` means all dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from aeromart.days import Days, key_of
from aeromart.functions.dates import to_date
from aeromart.operators.joins import prefilter_by_keys
from aeromart.operators.keys import ForeignKey, has_missing_parent, flag_missing_parents
from aeromart.operators.merge import anti_join, get_changed_keys
from aeromart.session import run_concurrently
from aeromart.sources.readers import Source
from aeromart.sources.tables import AIRLINE, AIRPLANE, BOOKING, FLIGHT, WEATHER
from aeromart.star import dimensions, facts
from aeromart.star.flight_ranges import find_overlapping_days
from aeromart.star.model import DerivedStar
from aeromart.star.tables import (
    BOOKING_MEASURES,
    DIM_AIRLINE,
    DIM_AIRPLANE,
    DIM_AIRPORT,
    DIM_DATE,
    DIM_ROUTE,
    FACT_BOOKING,
    FACT_FLIGHT,
    FACT_TRAFFIC,
    FACT_WEATHER,
    ROUTE_KEY_COLUMNS,
    PENDING_ROUTE,
)
from aeromart.star.warehouse import ID_TO_KEY_COLUMN, Warehouse
from aeromart.storage.scratch import materialize_with_metrics
from aeromart.storage.table import Changes


def load_date_dimension(warehouse: Warehouse, days: Days) -> int:
    """Insert the dates in ``days`` that are missing from the date dimension."""
    return warehouse.table(DIM_DATE).insert_absent(
        dimensions.build_date_dimension(warehouse.spark, days)
    )


def load_dimensions(
    source: Source, warehouse: Warehouse, days: Days | None = None
) -> None:
    """Upsert airports, airlines and airplanes, and insert new routes flown on ``days``."""
    run_concurrently(
        source.spark,
        lambda: load_airports_then_dependents(source, warehouse, days),
        lambda: load_airplanes(source, warehouse),
    )


def load_airports_then_dependents(
    source: Source, warehouse: Warehouse, days: Days | None = None
) -> None:
    load_airports(source, warehouse)
    flights = source.read(FLIGHT, days)
    run_concurrently(
        source.spark,
        lambda: load_airlines(source, warehouse),
        lambda: load_routes(flights, warehouse, days),
    )


def load_airports(source: Source, warehouse: Warehouse) -> int:
    return warehouse.table(DIM_AIRPORT).upsert(DerivedStar(source).airports()).row_count


def load_airlines(source: Source, warehouse: Warehouse) -> int:
    """Upsert the airlines, looking up base airport labels in the stored airport dimension."""
    airlines = dimensions.build_airline_dimension(
        source.read(AIRLINE), warehouse.airports()
    )
    return warehouse.table(DIM_AIRLINE).upsert(airlines).row_count


def load_airplanes(source: Source, warehouse: Warehouse) -> int:
    """Upsert the airplanes. The table is large, so change detection avoids shuffling its long descriptions."""
    table = warehouse.table(DIM_AIRPLANE)
    airplanes = DerivedStar(source).airplanes()
    if not table.folders():
        return table.append(airplanes)
    changed_keys = get_changed_keys(table.read(), airplanes, DIM_AIRPLANE.key)
    return table.put(airplanes.join(changed_keys, "airplane_id", "left_semi")).row_count


def load_routes(
    flights: DataFrame, warehouse: Warehouse, days: Days | None = None
) -> int:
    """Insert new routes from the source flights. Existing routes keep their keys and labels.

    A pair with an unknown airport is staged in the small pending route table. It is inserted by the first load in
    which both airports exist and ``days`` ends on or after its first flight, without rereading older flights.
    """
    existing_routes = warehouse.read(DIM_ROUTE)
    pending_table = warehouse.table(PENDING_ROUTE)
    incoming = flights.select("from_airport", "to_airport", to_date("departure")).toDF(
        *PENDING_ROUTE.columns
    )
    pairs = (
        incoming.unionByName(pending_table.read())
        .groupBy(*ROUTE_KEY_COLUMNS)
        .agg(F.min("first_flown").alias("first_flown"))
    )
    airport_fks = [
        ForeignKey(name, warehouse.airports().select("airport_id"), f"unknown_{name}")
        for name in ROUTE_KEY_COLUMNS
    ]
    is_pending = (
        has_missing_parent(airport_fks)
        if days is None
        else has_missing_parent(airport_fks) | (col("first_flown") > days.last)
    )
    new_pairs = flag_missing_parents(
        anti_join(pairs, existing_routes, ROUTE_KEY_COLUMNS), airport_fks
    )
    new_pairs, metrics = materialize_with_metrics(
        new_pairs, ready=count_if(~is_pending), waiting=count_if(is_pending)
    )
    inserted_count = 0
    if metrics["ready"]:
        max_key = existing_routes.agg(F.max("route_key")).first()[0] or 0
        routes = dimensions.build_route_dimension(
            new_pairs.filter(~is_pending).select(*ROUTE_KEY_COLUMNS),
            warehouse.airports(),
            max_key,
        )
        inserted_count = warehouse.table(DIM_ROUTE).append(routes)
    if metrics["waiting"] or pending_table.folders():
        pending_table.replace(new_pairs.filter(is_pending))
    return inserted_count


def load_flights(source: Source, warehouse: Warehouse, days: Days | None = None) -> int:
    """Insert the new, valid flights departing on ``days``."""
    return store_flights(
        warehouse, build_new_flight_facts(source.read(FLIGHT, days), source, warehouse)
    )


def build_new_flight_facts(
    flights: DataFrame, source: Source, warehouse: Warehouse, *carried: str
) -> DataFrame:
    """Build fact rows for valid flights not yet in any partition, so a rescheduled flight is not duplicated.

    A flight is valid if its airline and both airports exist in the warehouse and its airplane exists in the source.
    """
    if warehouse.table(FACT_FLIGHT).folders():
        min_id, max_id = flights.agg(F.min("flight_id"), F.max("flight_id")).first()
        if min_id is not None and (
            candidate_days := find_overlapping_days(
                warehouse, "flight_id", min_id, max_id
            )
        ):
            existing_flights = prefilter_by_keys(
                warehouse.flights(candidate_days), flights, "flight_id"
            )
            flights = anti_join(flights, existing_flights, FACT_FLIGHT.key)
    return facts.build_flight_facts(
        flights,
        warehouse.airlines(),
        source.read(AIRPLANE),
        warehouse.airports(),
        *carried,
    )


def store_flights(warehouse: Warehouse, flights: DataFrame) -> int:
    """Append rows from :func:`build_new_flight_facts`. Their routes must already be loaded."""
    return warehouse.table(FACT_FLIGHT).append(with_dimension_keys(warehouse, flights))


def with_dimension_keys(warehouse: Warehouse, flights: DataFrame) -> DataFrame:
    with_route_key = flights.join(
        warehouse.read(DIM_ROUTE).select(*ROUTE_KEY_COLUMNS, "route_key"),
        ROUTE_KEY_COLUMNS,
    )
    return with_route_key.withColumnsRenamed(ID_TO_KEY_COLUMN)


def load_bookings(
    source: Source,
    warehouse: Warehouse,
    days: Days | None = None,
    precomputed: DataFrame | None = None,
) -> int:
    """Recompute the booking measures for stored flights on ``days`` and return the number of rows written.

    A flight with no bookings left in the source keeps its measures. Once changes have been applied to the
    warehouse, missing bookings are intentional deletes, so the date partitions are overwritten instead.

    If ``precomputed`` measures are given for these flights, or a superset of them, no bookings are read.
    """

    def filter_by_flights(df: DataFrame) -> DataFrame:
        return (
            df
            if days is None
            else prefilter_by_keys(df, warehouse.flights(days), "flight_id")
        )

    measures = (
        facts.booking_measures(filter_by_flights(source.read(BOOKING, days)))
        if precomputed is None
        else filter_by_flights(precomputed)
    )
    if warehouse.is_amended():
        booking_facts = warehouse.read(FACT_FLIGHT, days).join(measures, "flight_id")
        return warehouse.table(FACT_BOOKING).replace(booking_facts, days)
    return store_booking_measures(warehouse, measures, days).row_count


def store_booking_measures(
    warehouse: Warehouse, measures: DataFrame, days: Days | None = None
) -> Changes:
    """Upsert per-flight measures. Existing rows keep their date, airline and route keys."""
    booking_facts = warehouse.read(FACT_FLIGHT, days).join(measures, "flight_id")
    return warehouse.table(FACT_BOOKING).upsert(
        booking_facts, days, columns=BOOKING_MEASURES
    )


def load_traffic(warehouse: Warehouse, days: Days | None = None) -> int:
    """Rebuild traffic for ``days`` from the stored facts, so overnight flights from other loads are included."""
    departure_days = (
        None if days is None else _find_candidate_departure_days(warehouse, days)
    )
    sales = facts.with_sales(
        warehouse.flights(departure_days), warehouse.booking_measures(departure_days)
    )
    return store_traffic(warehouse, sales, days)


def store_traffic(
    warehouse: Warehouse, flight_sales: DataFrame, days: Days | None = None
) -> int:
    """Overwrite the traffic for ``days`` with aggregates of ``flight_sales``. Other dates are left unchanged."""
    if days is None:
        traffic = facts.build_traffic_facts(flight_sales)
    else:
        in_date_range = days.covers_key("departure_date_key") | days.covers_key(
            "arrival_date_key"
        )
        traffic = facts.build_traffic_facts(flight_sales.filter(in_date_range)).filter(
            days.covers_key("date_key")
        )
    return warehouse.table(FACT_TRAFFIC).replace(
        traffic.withColumnsRenamed(ID_TO_KEY_COLUMN), days
    )


def load_weather(source: Source, warehouse: Warehouse, days: Days) -> int:
    """Insert the new weather readings for ``days``."""
    return warehouse.table(FACT_WEATHER).insert_absent(
        facts.build_weather_facts(source.read(WEATHER, days)), days
    )


def _find_candidate_departure_days(warehouse: Warehouse, days: Days) -> Days:
    """Return the departure dates whose partitions may contain flights departing or arriving on ``days``."""
    return Days.of(
        [
            *days,
            *find_overlapping_days(
                warehouse, "arrival_date_key", key_of(days.first), key_of(days.last)
            ),
        ]
    )
