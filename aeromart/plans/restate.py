"""Apply flight revisions consistently across the flight, booking and traffic fact tables."""

from datetime import date

from pyspark.sql.functions import collect_set

from aeromart.days import Days
from aeromart.functions.dates import to_date
from aeromart.operators.joins import prefilter_by_keys
from aeromart.operators.merge import anti_join
from aeromart.plans.control import RowCounts, Run, read_control
from aeromart.plans.refresh import run_with_logging
from aeromart.reports.views import republish
from aeromart.sources.changes import latest_flight_revisions
from aeromart.sources.readers import Source
from aeromart.sources.tables import AIRPLANE, FLIGHT, FLIGHT_REVISION
from aeromart.star import facts, loading
from aeromart.star.tables import APPLIED_FLIGHT_REVISION, FACT_FLIGHT
from aeromart.star.warehouse import Warehouse
from aeromart.storage.scratch import materialize, materialize_with_metrics


def restate_flights(source: Source, warehouse: Warehouse) -> Run | None:
    """Apply each flight's latest revision in one logged run. Return None if nothing changes.

    A flight is deleted from the facts if its revision is invalid or departs after the watermark. Only the old and
    new date partitions of changed flights are rewritten, and the watermark does not advance. Revisions are
    persisted, so later loads apply them too. The affected days are checkpointed before any fact is rewritten,
    so that a restart completes an interrupted run.
    """
    watermark = read_control(warehouse).last_loaded_date
    source.verify()
    revisions_table = warehouse.table(APPLIED_FLIGHT_REVISION)
    revisions_table.replace(
        latest_flight_revisions(
            revisions_table.read().unionByName(source.read(FLIGHT_REVISION))
        )
    )
    revisions, source = revisions_table.read(), warehouse.amend(source)
    eligible_flights = revisions.filter(to_date("departure") <= watermark).select(
        *FLIGHT.columns
    )
    loading.load_dimensions(source.replacing({FLIGHT: eligible_flights}), warehouse)

    valid_facts = facts.build_flight_facts(
        eligible_flights,
        warehouse.airlines(),
        source.read(AIRPLANE),
        warehouse.airports(),
    )
    revised_facts = materialize(
        FACT_FLIGHT.conform(loading.with_dimension_keys(warehouse, valid_facts))
    )
    existing_facts = prefilter_by_keys(
        warehouse.read(FACT_FLIGHT), revisions, "flight_id"
    ).join(revisions, "flight_id", "left_semi")
    changed_rows = (
        existing_facts.unionByName(revised_facts)
        .groupBy(*FACT_FLIGHT.columns)
        .count()
        .filter("count = 1")
    )
    changed_rows, changed_dates = materialize_with_metrics(
        changed_rows,
        departures=collect_set(to_date("departure_datetime").cast("string")),
        arrivals=collect_set(to_date("arrival_datetime").cast("string")),
    )
    checkpointed_dates = warehouse.notes.read().get("restating", {})
    pending_dates = {
        event_type: sorted({*dates, *checkpointed_dates.get(event_type, ())})
        for event_type, dates in changed_dates.items()
    }
    days = Days.of(map(date.fromisoformat, pending_dates["departures"]))
    if not days:
        return None
    warehouse.notes.update(restating=pending_dates)

    def rewrite_partitions() -> RowCounts:
        affected_days = days.including(
            map(date.fromisoformat, pending_dates["arrivals"])
        )
        loading.load_date_dimension(
            warehouse, affected_days.including([watermark]).span
        )
        unrevised_facts = anti_join(
            warehouse.read(FACT_FLIGHT, days), revisions, FACT_FLIGHT.key
        )
        flights = unrevised_facts.unionByName(
            revised_facts.filter(days.covers_key(FACT_FLIGHT.day_column))
        )
        return RowCounts(
            warehouse.table(FACT_FLIGHT).replace(flights, days),
            loading.load_bookings(source, warehouse, days),
            loading.load_traffic(warehouse, affected_days),
        )

    run = run_with_logging(warehouse, days, days, rewrite_partitions)
    warehouse.notes.update(restating={})
    republish(warehouse)
    return run
