"""Merge a change feed into a single stored table.

Each step updates only its target table. To propagate changes to every fact table, reprocess the affected dates
with ``aeromart.plans.repair`` or ``aeromart.plans.restate``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from aeromart.days import Days
from aeromart.operators.merge import anti_join, first_per_key
from aeromart.schema import Field
from aeromart.session import run_concurrently
from aeromart.sources.changes import (
    corrected_bookings,
    latest_airport_revisions,
    latest_booking_corrections,
)
from aeromart.sources.readers import Source
from aeromart.sources.tables import BOOKING
from aeromart.star import dimensions, facts, loading
from aeromart.star.tables import APPLIED_BOOKING_CORRECTION, DIM_AIRPORT, FACT_FLIGHT
from aeromart.star.warehouse import Warehouse
from aeromart.storage.scratch import materialize
from aeromart.storage.table import Table

CORRECTED_BOOKING = BOOKING.extended(
    Field("corrected", "boolean"), name="corrected_booking"
)
LATEST_CORRECTION = APPLIED_BOOKING_CORRECTION.extended(name="deciding_correction")


def merge_airport_revisions(warehouse: Warehouse, revisions: DataFrame) -> DataFrame:
    """Upsert each airport's latest revision and return the stored airports, each with its ``outcome``."""
    revised_airports = dimensions.build_airport_dimension_rows(
        latest_airport_revisions(revisions)
    )
    changes = warehouse.table(DIM_AIRPORT).upsert(revised_airports)
    return _with_outcome(warehouse.airports(), changes.rows, "airport_id")


def insert_new_flights(
    source: Source, warehouse: Warehouse, revisions: DataFrame
) -> int:
    """Insert the first valid revision of each flight not yet stored, along with any missing dates and routes."""
    run_concurrently(
        warehouse.spark,
        lambda: loading.load_date_dimension(
            warehouse, Days.spanning(revisions, "departure", "arrival")
        ),
        lambda: loading.load_routes(revisions, warehouse),
    )
    candidates = loading.build_new_flight_facts(
        revisions, source, warehouse, "revision_id"
    )
    return loading.store_flights(
        warehouse, first_per_key(candidates, FACT_FLIGHT.key, ["revision_id"])
    )


def merge_booking_corrections(
    table: Table, bookings: DataFrame, corrections: DataFrame
) -> int:
    """Apply the corrections to the stored booking table, initializing it from ``bookings`` if it does not exist.

    Each booking's latest correction, including deletes, is kept in a separate state table. This prevents an older
    correction in a later batch from overwriting a newer one or restoring a deleted booking.
    """
    state_table = Table(table.spark, table.folder, LATEST_CORRECTION)
    state_table.replace(
        latest_booking_corrections(state_table.read().unionByName(corrections))
    )
    return table.replace(
        corrected_bookings(
            table.read() if table.exists() else bookings, state_table.read()
        )
    )


def recompute_booking_measures(warehouse: Warehouse, bookings: DataFrame) -> DataFrame:
    """Recompute the booking facts from ``bookings`` and return the stored measures with their ``outcome``.

    A flight with no remaining bookings keeps its row and is reported as ``stale``.
    """
    measures = materialize(facts.booking_measures(bookings))
    changes = loading.store_booking_measures(warehouse, measures).rows.select(
        "flight_id", "outcome"
    )
    stored_measures = warehouse.booking_measures()
    stale = anti_join(stored_measures, measures, ["flight_id"]).select(
        "flight_id", lit("stale").alias("outcome")
    )
    return _with_outcome(stored_measures, changes.unionByName(stale), "flight_id")


def _with_outcome(df: DataFrame, outcomes: DataFrame, key: str) -> DataFrame:
    return df.join(outcomes.select(key, "outcome"), key, "left").fillna(
        {"outcome": "unchanged"}
    )
