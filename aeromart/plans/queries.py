"""Load plans as self-contained queries: each runs against a scratch warehouse and returns the result."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from aeromart.days import ONE_DAY, SAFETY_DELAY_HOURS, Days, closing_time
from aeromart.operators.merge import union_all
from aeromart.plans import business_days, refresh, repair, restate
from aeromart.plans.backlog import Backlog
from aeromart.plans.control import Run, read_control
from aeromart.quality.validation import booking_totals, daily_volumes
from aeromart.sources.changes import (
    with_airport_revisions,
    with_booking_corrections,
    with_flight_revisions,
    without_late_rows,
)
from aeromart.sources.readers import FileSource
from aeromart.sources.tables import (
    AIRPORT_REVISION,
    BOOKING,
    BOOKING_CORRECTION,
    FLIGHT,
    FLIGHT_REVISION,
)
from aeromart.star import loading, revisions
from aeromart.star.model import DerivedStar
from aeromart.star.queries import build_flight_warehouse
from aeromart.star.tables import (
    DAY_STATUS,
    DIM_AIRLINE,
    DIM_AIRPLANE,
    DIM_AIRPORT,
    DIM_ROUTE,
    FACT_BOOKING,
    ROUTE_KEY_COLUMNS,
    RUN_LOG,
)
from aeromart.star.warehouse import Warehouse
from aeromart.storage.scratch import create_scratch_folder
from aeromart.storage.table import Table


def initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the first three months into a new warehouse and return each table's row count."""
    warehouse = Warehouse.in_scratch(spark)
    refresh.initial_load(FileSource(spark, source_dir), warehouse)
    return warehouse.row_counts()


def refresh_closed_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run an initial load, refresh at the close of each of the next four days, and return the run log."""
    source = FileSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    totals = refresh.compute_source_totals(source)
    window = Days.months_from(totals.days.first, refresh.INITIAL_MONTHS)
    next_days = Days(window.last + ONE_DAY, window.last + 4 * ONE_DAY)
    backlog = Backlog(
        source,
        warehouse,
        window.including(next_days),
        source_days=totals.days,
        single_days=next_days,
    )
    totals = replace(totals, backlog=backlog)
    refresh.initial_load(source, warehouse, totals=totals)
    for day in next_days:
        refresh.refresh(
            source, warehouse, closing_time(day, SAFETY_DELAY_HOURS), totals
        )
    return (
        warehouse.read(RUN_LOG)
        .drop("load_name", "started_at", "finished_at", "message")
        .orderBy("run_id")
    )


def backfill_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all but the first month, backfill that month twice, and return the traffic fact."""
    source = FileSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    days = source.departure_days()
    first_month = Days.months_from(days.first, 1)
    for window in filter(
        None, (Days(first_month.last + ONE_DAY, days.last), first_month, first_month)
    ):
        refresh.backfill(source, warehouse, window)
    return warehouse.traffic()


def full_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload every source day in one run and return the volumes of the four fact tables per calendar day."""
    warehouse = Warehouse.in_scratch(spark)
    refresh.full_rebuild(FileSource(spark, source_dir), warehouse)
    return daily_volumes(warehouse).drop("business_date")


def catch_up_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load one month, catch up in 30-day batches, and return the warehouse state after each run."""
    source = FileSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    states = []

    def capture_state(run: Run) -> None:
        control = read_control(warehouse)
        state = booking_totals(warehouse).select(
            lit(run.run_id).alias("run_id"),
            lit((control.closed_until_date - control.last_loaded_date).days).alias(
                "closed_days_waiting"
            ),
            col("dw_total_bookings").alias("stored_bookings"),
            col("dw_total_revenue").alias("stored_revenue"),
        )
        states.append(state.fillna(0))

    totals = refresh.compute_source_totals(source)
    totals = replace(
        totals, backlog=Backlog(source, warehouse, totals.days, source_days=totals.days)
    )
    capture_state(
        refresh.initial_load(source, warehouse, months=1, batch_days=30, totals=totals)
    )
    as_of = closing_time(source.departure_days().last, SAFETY_DELAY_HOURS)
    refresh.catch_up(source, warehouse, as_of, capture_state, totals)
    return (
        warehouse.read(RUN_LOG)
        .join(union_all(states), "run_id")
        .select(
            "run_id",
            "status",
            "loaded_from_date",
            "loaded_to_date",
            "closed_days_waiting",
            "rows_fact_flight",
            "stored_bookings",
            "stored_revenue",
        )
    )


def refresh_reference_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the dimensions before and after the airport revisions, and return each dimension row's label."""
    source = FileSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    loading.load_dimensions(source, warehouse)
    loading.load_dimensions(with_airport_revisions(source), warehouse)
    label_cols = {
        DIM_AIRPORT: "airport_label",
        DIM_AIRLINE: "base_airport_label",
        DIM_AIRPLANE: "airline_name",
        DIM_ROUTE: "route_label",
    }
    return union_all(
        warehouse.read(dimension).select(
            lit(dimension.name.removeprefix("dim_")).alias("dimension"),
            concat_ws(">", *dimension.key).alias("natural_key"),
            col(label_col).alias("label"),
        )
        for dimension, label_col in label_cols.items()
    )


def catch_up_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all but the last day, refresh with revised airports, and return each route with the run that added it."""
    source = FileSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    days = source.departure_days()
    refresh.full_rebuild(
        source, warehouse, window=Days(days.first, days.last - ONE_DAY)
    )
    initial_keys = warehouse.read(DIM_ROUTE).select(
        *ROUTE_KEY_COLUMNS, col("route_key").alias("key_after_first")
    )
    refresh.refresh(
        with_airport_revisions(source),
        warehouse,
        closing_time(days.last, SAFETY_DELAY_HOURS),
    )
    return (
        warehouse.read(DIM_ROUTE)
        .join(initial_keys, ROUTE_KEY_COLUMNS, "left")
        .join(warehouse.flights().groupBy("route_key").count(), "route_key", "left")
        .select(
            *ROUTE_KEY_COLUMNS,
            (1 + col("key_after_first").isNull().cast("long")).alias("added_by_run"),
            "route_label",
            coalesce("count", lit(0)).alias("stored_flights"),
            "key_after_first",
            "route_key",
        )
    )


def business_day_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each business day's source row counts and its OPEN or CLOSED status as of the latest departure."""
    source = FileSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    if as_of := source.latest_departure():
        business_days.store_day_status(
            business_days.source_volumes(source), warehouse, as_of
        )
    return warehouse.read(DAY_STATUS).drop("updated_at")


def arrival_horizon(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest flight arrival date for each business day."""
    source = FileSource(spark, source_dir)
    return business_days.arrival_horizon(source, source.departure_days())


def next_closed_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return an empty warehouse's pending weekly batches as of the latest departure, with source row counts."""
    source = FileSource(spark, source_dir)
    days = source.departure_days()
    as_of = source.latest_departure()
    pending_days = (
        business_days.get_pending_days(days, days.first - ONE_DAY, as_of)
        if as_of
        else days
    )
    return business_days.plan_batches(source, pending_days, batch_days=7)


def repair_late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the on-time rows, backfill the late-arriving ones, and return the deltas for each affected day."""
    source = FileSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    measure_cols = ("flights", "bookings", "revenue", "weather_rows")
    refresh.full_rebuild(
        without_late_rows(source), warehouse, window=source.departure_days()
    )
    before = daily_volumes(warehouse).select(
        "business_date", struct(*measure_cols).alias("before")
    )
    repair.repair_late_rows(source, warehouse)
    after = daily_volumes(warehouse)
    deltas = [
        (col(name) - col("before")[name])
        .cast(after.schema[name].dataType)
        .alias(f"added_{name}")
        for name in measure_cols
    ]
    return (
        after.join(before, "business_date")
        .select("business_date", *deltas, col("flights").alias("flights_after"))
        .filter((col("added_flights") > 0) | (col("added_weather_rows") > 0))
    )


def replay_corrected_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all days, reprocess those affected by booking corrections, and return the traffic fact."""
    source = FileSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    refresh.full_rebuild(source, warehouse)
    repair.replay_corrected_days(source, warehouse)
    return warehouse.traffic()


def restate_revised_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all days, apply the flight revisions to the facts, and return each stored flight with its outcome."""
    source = FileSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    column_renames = {"departure_datetime": "departure", "arrival_datetime": "arrival"}
    compare_cols = [
        "flightno",
        *ROUTE_KEY_COLUMNS,
        *column_renames.values(),
        "airline_id",
        "airplane_id",
    ]
    refresh.full_rebuild(source, warehouse)
    before = (
        warehouse.flights()
        .withColumnsRenamed(column_renames)
        .select("flight_id", struct(*compare_cols).alias("before"))
    )
    restate.restate_flights(source, warehouse)
    outcome = when(col("before") == struct(*compare_cols), "unchanged").when(
        col("before").isNull(), "inserted"
    )
    sales = warehouse.read(FACT_BOOKING).selectExpr(
        "flight_id",
        "booking_count AS bookings",
        "total_revenue AS revenue",
        "departure_date_key AS booking_date_key",
    )
    return (
        warehouse.flights()
        .withColumnsRenamed(column_renames)
        .join(before, "flight_id", "left")
        .select(
            "flight_id",
            *compare_cols,
            outcome.otherwise("updated").alias("outcome"),
            "capacity",
        )
        .join(sales, "flight_id", "left")
        .fillna(0, ["bookings", "revenue"])
    )


def upsert_dim_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the airport dimension, upsert the revisions, and return each airport with its merge outcome."""
    source = FileSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    loading.load_airports(source, warehouse)
    return revisions.merge_airport_revisions(
        warehouse, source.read(AIRPORT_REVISION)
    ).drop("airport_key")


def insert_unseen_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the flight fact, insert only new flights from the revisions, and return each flight with its source table."""
    source = FileSource(spark, source_dir)
    warehouse = build_flight_warehouse(source)
    initial_flights = warehouse.flights().select(
        "flight_id", lit(FLIGHT.name).alias("taken_from")
    )
    revisions.insert_new_flights(source, warehouse, source.read(FLIGHT_REVISION))
    flights = warehouse.flights().join(initial_flights, "flight_id", "left")
    return flights.fillna({"taken_from": FLIGHT_REVISION.name}).selectExpr(
        "flight_id",
        "flightno",
        "departure_date_key",
        "departure_datetime AS departure",
        "arrival_datetime AS arrival",
        "airline_id",
        "airplane_id",
        "taken_from",
    )


def merge_booking_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the booking table after applying late-arriving inserts, updates and deletes."""
    source = FileSource(spark, source_dir)
    table = Table(spark, create_scratch_folder(spark), revisions.CORRECTED_BOOKING)
    revisions.merge_booking_corrections(
        table, source.read(BOOKING), source.read(BOOKING_CORRECTION)
    )
    return table.read()


def upsert_booking_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the booking fact, recompute it with the corrections, and return each flight with its merge outcome."""
    source = FileSource(spark, source_dir)
    warehouse = build_flight_warehouse(source)
    loading.load_bookings(source, warehouse)
    return revisions.recompute_booking_measures(
        warehouse, with_booking_corrections(source).read(BOOKING)
    )


def replace_traffic_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the traffic fact, then overwrite the last 30 departure days onward using the revised flights."""
    source = FileSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    last_arrival = Days.spanning(source.read(FLIGHT), "arrival").last
    recent_days = Days(source.departure_days().last - timedelta(days=29), last_arrival)
    loading.store_traffic(warehouse, DerivedStar(source).flight_sales())
    loading.store_traffic(
        warehouse,
        DerivedStar(with_flight_revisions(source)).flight_sales(),
        recent_days,
    )
    return warehouse.traffic()
