"""Warehouse loads: initial load, incremental refresh by closed business day, and backfill.

The watermark in the control row advances only after all facts of a batch are written, and every load step is
idempotent. Retrying an interrupted run therefore produces the same warehouse as an uninterrupted run.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import datetime
from textwrap import shorten

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from aeromart.days import (
    EMPTY_DATE_RANGE,
    ONE_DAY,
    SAFETY_DELAY_HOURS,
    Days,
    closing_time,
)
from aeromart.functions.dates import to_date
from aeromart.plans.backlog import Backlog
from aeromart.plans.business_days import (
    get_pending_days,
    source_volumes,
    store_day_status,
)
from aeromart.plans.control import (
    ControlState,
    RowCounts,
    Run,
    RunStatus,
    create_run,
    read_control,
    record_run,
    write_control,
)
from aeromart.reports.views import republish
from aeromart.session import run_concurrently, default_settings
from aeromart.sources.readers import Source
from aeromart.sources.tables import FLIGHT
from aeromart.star import loading
from aeromart.star.tables import FACT_FLIGHT, FACT_TRAFFIC, RUN_LOG
from aeromart.star.warehouse import Warehouse
from aeromart.storage.scratch import materialize_with_metrics
from aeromart.storage.table import DAY_PARTITION_SETTINGS

INITIAL_MONTHS = 3

# Dashboards display these two control row messages verbatim.
NO_PENDING_DAYS_MESSAGE = "No newly closed business days available"
LOADED_THROUGH_MESSAGE = "Loaded through {day}"


@dataclass(frozen=True)
class SourceTotals:
    """Daily source row counts, their date range and an optional backlog, reusable across consecutive loads.

    This is a snapshot of the source as first read, so recompute it whenever rows may have been added.
    """

    volumes: DataFrame
    days: Days
    backlog: Backlog | None = None


def compute_source_totals(source: Source) -> SourceTotals:
    """Validate the source and return its daily row counts and date range."""

    def materialize_volumes() -> tuple[DataFrame, dict]:
        return materialize_with_metrics(
            source_volumes(source),
            first=F.min("business_date"),
            last=F.max("business_date"),
        )

    _, (volumes, date_bounds) = run_concurrently(
        source.spark, source.verify, materialize_volumes
    )
    if date_bounds["first"] is None:
        raise ValueError("the source has no flights")
    return SourceTotals(volumes, Days(**date_bounds))


def initial_load(
    source: Source,
    warehouse: Warehouse,
    months: int = INITIAL_MONTHS,
    batch_days: int = 1,
    delay_hours: int = SAFETY_DELAY_HOURS,
    totals: SourceTotals | None = None,
) -> Run:
    """Reset the warehouse and load ``months`` months (at least one), starting from the first departure.

    ``batch_days`` and ``delay_hours`` are stored for subsequent refreshes.
    """
    months = max(months, 1)
    totals = totals or compute_source_totals(source)
    window = Days.months_from(totals.days.first, months)
    return _reset_and_load(
        source,
        warehouse,
        totals.volumes,
        window,
        months,
        batch_days,
        delay_hours,
        totals.backlog,
    )


def full_rebuild(
    source: Source,
    warehouse: Warehouse,
    batch_days: int = 1,
    delay_hours: int = SAFETY_DELAY_HOURS,
    window: Days | None = None,
) -> Run:
    """Reset the warehouse and load every source day, or only ``window`` if given, in one run."""
    if window is None:
        totals = compute_source_totals(source)
        volumes, window = totals.volumes, totals.days
    else:
        source.verify()
        volumes = source_volumes(source)
    months = len({(day.year, day.month) for day in window})
    return _reset_and_load(
        source, warehouse, volumes, window, months, batch_days, delay_hours
    )


def refresh(
    source: Source,
    warehouse: Warehouse,
    as_of: datetime,
    totals: SourceTotals | None = None,
) -> Run:
    """Load the next batch of days that are closed at ``as_of``, or log a skipped run if none are pending."""
    return next(iter_refreshes(source, warehouse, as_of, totals))


def iter_refreshes(
    source: Source,
    warehouse: Warehouse,
    as_of: datetime,
    totals: SourceTotals | None = None,
) -> Iterator[Run]:
    """Run and yield one refresh per iteration, indefinitely.

    Only the first refresh does the batch-independent work: counting daily source rows, upserting the day
    status and updating the master data. The row count is skipped if ``totals`` is provided.
    """
    control = read_control(warehouse)
    totals = totals or compute_source_totals(source)
    volumes = totals.volumes
    while True:
        pending_days = get_pending_days(
            totals.days, control.last_loaded_date, as_of, control.safety_delay_hours
        )
        control = replace(control, as_of=as_of, closed_until_date=pending_days.last)
        batch = pending_days.head(control.batch_days) if pending_days else None
        yield _run_batch(
            source, warehouse, control, volumes, pending_days, batch, totals.backlog
        )
        control, volumes = read_control(warehouse), None


def catch_up(
    source: Source,
    warehouse: Warehouse,
    as_of: datetime,
    after_run: Callable[[Run], None] | None = None,
    totals: SourceTotals | None = None,
) -> list[Run]:
    """Refresh in batches until a run finds no pending closed days.

    If ``totals`` is provided, source rows are not recounted and the batches share its backlog, if any.
    """
    runs: list[Run] = []
    for run in iter_refreshes(source, warehouse, as_of, totals):
        runs.append(run)
        if after_run:
            after_run(run)
        if run.status == RunStatus.SKIPPED:
            break
    return runs


def backfill(source: Source, warehouse: Warehouse, days: Days) -> Run:
    """Load or reprocess ``days`` in one logged run without advancing the watermark."""
    if not days:
        raise ValueError("there are no days to backfill")
    source.verify()
    run = run_with_logging(
        warehouse, days, days, lambda: load_days(source, warehouse, days)
    )
    republish(warehouse)
    return run


def load_days(
    source: Source,
    warehouse: Warehouse,
    days: Days,
    master_data: bool = True,
    backlog: Backlog | None = None,
) -> RowCounts:
    """Load the five dimensions (only date and route if ``master_data`` is False), then the four fact tables."""
    if not days:
        return RowCounts()
    spark, source, measures = warehouse.spark, warehouse.amend(source), None
    if backlog and backlog.serves(days):
        source, measures = source.replacing(backlog.tables(days)), backlog.measures
    # Materialize the flights so that downstream steps share one scan and a consistent snapshot.
    flights, metrics = materialize_with_metrics(
        source.read(FLIGHT, days), arrivals=collect_set(to_date("arrival"))
    )
    source = source.replacing({FLIGHT: flights})

    def load_date_dimension() -> Days:
        days_with_arrivals = days.including(
            [*metrics["arrivals"], *_stored_arrival_days(warehouse, days)]
        )
        loading.load_date_dimension(warehouse, days_with_arrivals.span)
        return days_with_arrivals

    def load_other_dimensions() -> None:
        if master_data:
            loading.load_dimensions(source, warehouse, days)
        else:
            loading.load_routes(flights, warehouse, days)

    affected_days, _ = run_concurrently(
        spark, load_date_dimension, load_other_dimensions
    )

    def load_flight_facts() -> tuple[int, int, int]:
        flight_row_count = loading.load_flights(source, warehouse, days)
        booking_row_count = loading.load_bookings(source, warehouse, days, measures)
        traffic_row_count = loading.load_traffic(warehouse, affected_days)
        if affected_days.first < days.first:
            # An arrival dated before its departure updates an earlier day; exclude it from this run's row count.
            traffic_row_count = warehouse.read(
                FACT_TRAFFIC, {day for day in affected_days if day >= days.first}
            ).count()
        return flight_row_count, booking_row_count, traffic_row_count

    with default_settings(spark, DAY_PARTITION_SETTINGS):
        counts, weather_row_count = run_concurrently(
            spark,
            load_flight_facts,
            lambda: loading.load_weather(source, warehouse, days),
        )
    return RowCounts(*counts, weather_row_count)


def run_with_logging(
    warehouse: Warehouse,
    requested_days: Days,
    days: Days | None,
    load_fn: Callable[[], RowCounts],
) -> Run:
    """Call ``load_fn`` and log the run, as SKIPPED if ``days`` is None. Errors are logged and re-raised."""
    if days is None:
        run = create_run(
            warehouse, requested_days, EMPTY_DATE_RANGE, NO_PENDING_DAYS_MESSAGE
        )
        outcome = (RunStatus.SKIPPED, NO_PENDING_DAYS_MESSAGE)
    else:
        run = record_run(
            warehouse,
            create_run(
                warehouse, requested_days, days, f"Loading {len(days)} business day(s)"
            ),
        )
        outcome = RunStatus.SUCCESS, LOADED_THROUGH_MESSAGE.format(day=days.last)
    try:
        counts = load_fn()
    except Exception as error:
        record_run(warehouse, run.ended(RunStatus.FAILED, _summarize_error(error)))
        raise
    return record_run(warehouse, replace(run, counts=counts).ended(*outcome))


def _stored_arrival_days(warehouse: Warehouse, days: Days) -> Days:
    """Return the arrival dates of flights stored for ``days``, which the source may have since rescheduled or deleted."""
    if not warehouse.table(FACT_FLIGHT).folders(days):
        return EMPTY_DATE_RANGE
    return Days.occurring(warehouse.flights(days), "arrival_datetime")


def _reset_and_load(
    source: Source,
    warehouse: Warehouse,
    volumes: DataFrame,
    window: Days,
    months: int,
    batch_days: int,
    delay_hours: int,
    backlog: Backlog | None = None,
) -> Run:
    control = ControlState(
        as_of=closing_time(window.last, delay_hours),
        closed_until_date=window.last,
        last_loaded_date=window.first - ONE_DAY,
        initial_load_months=months,
        batch_days=batch_days,
        safety_delay_hours=delay_hours,
    )
    warehouse.reset()
    write_control(warehouse, control)
    return _run_batch(source, warehouse, control, volumes, window, window, backlog)


def _run_batch(
    source: Source,
    warehouse: Warehouse,
    control: ControlState,
    volumes: DataFrame | None,
    requested_days: Days,
    batch: Days | None,
    backlog: Backlog | None,
) -> Run:
    """Load ``batch``, if any, and record the outcome in both the run log and the control row.

    ``volumes`` is None if an earlier run in the same call already updated the day status and master data.
    """

    def update_day_status() -> None:
        if volumes is not None:
            store_day_status(
                volumes, warehouse, control.as_of, control.safety_delay_hours
            )

    def load_batch() -> RowCounts:
        return load_days(
            source,
            warehouse,
            batch or EMPTY_DATE_RANGE,
            master_data=volumes is not None,
            backlog=backlog,
        )

    run = None
    try:
        run = run_with_logging(
            warehouse,
            requested_days,
            batch,
            lambda: run_concurrently(source.spark, load_batch, update_day_status)[0],
        )
        updated_control = replace(
            control, last_status=run.status, last_message=run.message
        )
        write_control(
            warehouse,
            (
                updated_control
                if batch is None
                else replace(updated_control, last_loaded_date=batch.last)
            ),
        )
    except Exception as error:
        if run:
            record_run(warehouse, run.ended(RunStatus.FAILED, _summarize_error(error)))
        write_control(
            warehouse,
            replace(
                control,
                last_status=RunStatus.FAILED,
                last_message=_summarize_error(error),
            ),
        )
        raise
    republish(warehouse)
    return run


def _summarize_error(error: Exception) -> str:
    return shorten(
        f"{type(error).__name__}: {error}", RUN_LOG.field("message").max_length
    )
