"""The load plans on the five-flight network, against results worked out by hand."""

import shutil
from dataclasses import astuple
from datetime import date, datetime
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, java_method, lit, raise_error, when

from aeromart.days import Days
from aeromart.plans import refresh, repair
from aeromart.plans.business_days import compute_day_status, source_volumes
from aeromart.plans.control import NotInitialized, create_run, read_control, record_run
from aeromart.quality import rules, validation
from aeromart.reports import dashboard, health
from aeromart.reports.export import export_flight_performance
from aeromart.reports.views import (
    VIEWS,
    publish_tables,
    publish_views,
    disable_auto_publish,
)
from aeromart.sources.readers import FileSource
from aeromart.sources.tables import (
    BOOKING,
    BOOKING_CORRECTION,
    FLIGHT,
    FLIGHT_REVISION,
    WEATHER,
)
from aeromart.star import loading, revisions, tables
from aeromart.star.warehouse import Warehouse
from aeromart.storage.table import Table
from tests.datasets import make_five_flight_dataset, make_flight, make_reading
from tests.support import collect_sorted_rows, collect_row_strings, write_tables


def july(day, hour=None):
    return (
        Days(date(2015, 7, day), date(2015, 7, day))
        if hour is None
        else datetime(2015, 7, day, hour)
    )


def snapshot_warehouse(warehouse):
    """Every dimension and fact, without the generated route keys."""
    return {
        table.name: collect_sorted_rows(warehouse.read(table).drop("route_key"))
        for table in tables.STAR_TABLES
    }


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return FileSource(
        spark,
        write_tables(tmp_path_factory.mktemp("source"), make_five_flight_dataset()),
    )


@pytest.fixture(scope="module")
def history(spark, source, tmp_path_factory):
    """Copies of the warehouse after a one-month initial load, and after three more daily refreshes."""
    folder = tmp_path_factory.mktemp("history")
    warehouse = Warehouse(spark, folder / "loaded")
    refresh.initial_load(source, warehouse, months=0)
    shutil.copytree(folder / "loaded", folder / "initialized")
    for day in (3, 4, 5):
        refresh.refresh(source, warehouse, july(day, 3))
    return folder


@pytest.fixture
def initialized(spark, history, tmp_path):
    return Warehouse(
        spark, shutil.copytree(history / "initialized", tmp_path / "initialized")
    )


@pytest.fixture
def loaded(spark, history, tmp_path):
    return Warehouse(spark, shutil.copytree(history / "loaded", tmp_path / "loaded"))


def test_each_run_is_logged_with_its_range_and_row_counts(loaded):
    assert collect_row_strings(health.run_audit(loaded)) == [
        "1 SUCCESS 2015-06-02 2015-07-01 2 2 4 2",
        "2 SUCCESS 2015-07-02 2015-07-02 1 0 2 1",
        "3 SUCCESS 2015-07-03 2015-07-03 1 1 2 0",
        "4 SKIPPED None None 0 0 0 0",
    ]
    runs = health.etl_run_history(loaded).collect()
    times = [instant for run in runs for instant in (run.started_at, run.finished_at)]
    assert times == sorted(times)
    assert all(
        run.duration_seconds == (run.finished_at - run.started_at).seconds
        for run in runs
    )


def test_the_control_row_follows_the_runs(loaded):
    status = health.etl_current_status(loaded)
    assert collect_row_strings(status.drop("updated_at")) == [
        "closed_day_refresh 2015-07-05 03:00:00 2015-07-03 2015-07-03 0 1 1 3 SKIPPED "
        + refresh.NO_PENDING_DAYS_MESSAGE
    ]
    assert abs(status.first().updated_at - datetime.now()).total_seconds() < 1800


def test_day_status_lists_later_days_but_no_weather_only_day(initialized, loaded):
    assert collect_row_strings(
        initialized.read(tables.DAY_STATUS).drop("updated_at")
    ) == [
        "2015-06-02 CLOSED 2015-06-03 03:00:00 1 1",
        "2015-07-01 CLOSED 2015-07-02 03:00:00 1 0",
        "2015-07-02 OPEN None 1 1",
        "2015-07-03 OPEN None 2 0",
    ]
    before, after = (
        collect_sorted_rows(warehouse.read(tables.DAY_STATUS))
        for warehouse in (initialized, loaded)
    )
    assert after[:2] == before[:2] and [row[1] for row in after] == ["CLOSED"] * 4


def test_day_status_uses_the_given_delay(source):
    status = compute_day_status(source_volumes(source), july(2, 1), delay_hours=1)
    assert "2015-07-01 CLOSED" in collect_row_strings(status, "business_date", "status")


def test_traffic_keeps_overnight_arrivals_of_an_earlier_batch(loaded):
    assert collect_row_strings(loaded.traffic()) == [
        "20150602 1 1 0 2 0 49.99 0.00",
        "20150602 2 0 1 0 2 0.00 49.99",
        "20150701 2 1 0 1 0 24.99 0.00",
        "20150702 1 0 1 0 0 0.00 0.00",
        "20150702 3 1 1 0 1 0.00 24.99",
        "20150703 1 1 0 1 0 100.00 0.00",
        "20150703 2 0 1 0 1 0.00 100.00",
    ]


def test_dashboard_reports_over_the_stored_warehouse(loaded):
    alpha = (
        "AAA - Alpha Alpha Avon Freedonia AAA 10.50000000 20.25000000 2 1 3 3 149.99"
    )
    bravo = (
        "KBBB - Bravo Bravo Brill Freedonia None -5.00000000 30.00000000 1 2 3 4 174.98"
    )
    assert collect_row_strings(dashboard.top_airport_map_traffic(loaded)) == [
        f"1 {alpha}",
        f"2 {bravo}",
    ]
    assert collect_row_strings(dashboard.top_revenue_airports_map(loaded)) == [
        f"1 {bravo}",
        f"2 {alpha}",
    ]
    assert collect_row_strings(dashboard.top_countries_by_revenue(loaded)) == [
        "1 Freedonia 3.0 3.0 6.0 7.0 324.97"
    ]
    assert collect_row_strings(dashboard.top_airlines_by_revenue(loaded)) == [
        "1 North N1 2 3.0 149.99 50.0 75.0 0.94",
        "2 South S2 1 1.0 24.99 24.99 120.0 None",
    ]
    assert collect_row_strings(dashboard.top_airline_revenue_share(loaded)) == [
        "1 North N1 149.99 85.72",
        "2 South S2 24.99 14.28",
    ]
    assert collect_row_strings(dashboard.monthly_revenue_trend(loaded)) == [
        "2015 6 June 2015-06-02 1 2.0 49.99 25.0 90.0",
        "2015 7 July 2015-07-01 2 2.0 124.99 62.5 90.0",
    ]
    assert collect_row_strings(dashboard.price_range_distribution(loaded)) == [
        "0 24 0-24 1 1.0 24.99",
        "25 49 25-49 1 2.0 49.99",
        "100 124 100-124 1 1.0 100.0",
    ]


def test_validation_finds_the_dropped_flight(source, loaded):
    assert collect_row_strings(validation.validate_load(source, loaded)) == [
        "2015-07-03 4 2015-06-02 08:00:00 2015-07-03 06:00:00 5 1 3 4 174.98 False"
    ]
    assert collect_row_strings(validation.missing_flights_by_date(source, loaded)) == [
        "2015-07-03 1"
    ]


def test_validation_ignores_days_after_the_mark(source, initialized):
    assert validation.validate_load(source, initialized).first().passed


def test_daily_refreshes_equal_one_load_and_nothing_survives_a_rebuild(
    source, source_of, loaded
):
    expected = snapshot_warehouse(loaded)
    stray = source_of(
        {
            **make_five_flight_dataset(),
            "flight": [make_flight(9, 2, 2, "2015-07-20", "2015-07-20")],
        }
    )
    refresh.backfill(stray, loaded, july(20))
    assert snapshot_warehouse(loaded) != expected
    assert refresh.full_rebuild(source, loaded).run_id == 1
    assert (
        snapshot_warehouse(loaded) == expected
        and loaded.read(tables.RUN_LOG).count() == 1
    )


def test_a_backlog_is_loaded_one_batch_at_a_time(source, initialized):
    run = refresh.refresh(source, initialized, july(10, 3))
    assert (run.loaded, run.requested.last) == (july(2), date(2015, 7, 3))
    assert health.etl_current_status(initialized).first().closed_days_waiting == 1


def test_a_replay_changes_nothing_and_leaves_the_mark(source, loaded):
    before = snapshot_warehouse(loaded), read_control(loaded)
    assert astuple(refresh.backfill(source, loaded, july(1)).counts) == (0, 0, 3, 0)
    assert (snapshot_warehouse(loaded), read_control(loaded)) == before


def test_days_without_flights_still_get_calendar_and_weather(source, warehouse):
    refresh.backfill(source, warehouse, Days(date(2015, 6, 2), date(2015, 6, 20)))
    assert (warehouse.read(tables.DIM_DATE).count(), warehouse.weather().count()) == (
        19,
        2,
    )


def test_a_replay_takes_new_fares_but_keeps_a_flight_that_lost_its_bookings(
    source_of, loaded
):
    changed = source_of(
        {**make_five_flight_dataset(), "booking": [(4, 103, "1A", None, "80.00")]}
    )
    run = refresh.backfill(changed, loaded, Days(date(2015, 7, 1), date(2015, 7, 3)))
    assert run.counts.rows_fact_booking_by_flight == 1
    assert collect_row_strings(
        loaded.booking_measures(), "flight_id", "total_revenue"
    ) == ["100 49.99", "101 24.99", "103 80.00"]
    assert collect_row_strings(loaded.traffic())[-2:] == [
        "20150703 1 1 0 1 0 80.00 0.00",
        "20150703 2 0 1 0 1 0.00 80.00",
    ]


def test_changed_airports_reach_airports_and_airlines_but_not_stored_routes(
    source_of, loaded
):
    routes = collect_sorted_rows(loaded.read(tables.DIM_ROUTE))
    changed = source_of(
        {
            **make_five_flight_dataset(),
            "airport": [(1, "AAA", "KAAA", "Omega")],
            "airport_geo": [],
        }
    )
    refresh.backfill(changed, loaded, july(3))
    airports = collect_row_strings(loaded.airports(), "airport_label", "city")
    assert airports == ["AAA - Omega None", "CCC - Charlie None", "KBBB - Bravo Brill"]
    assert collect_row_strings(loaded.airlines(), "base_airport_label") == [
        "None",
        "AAA - Omega",
    ]
    assert collect_sorted_rows(loaded.read(tables.DIM_ROUTE)) == routes


def test_changed_airplanes_are_overwritten_and_retired_ones_stay(
    source, source_of, loaded
):
    assert loading.load_airplanes(source, loaded) == 0
    changes = {
        "airplane": [(10, 160, 1, 1), (30, 9, 1, 5)],
        "airplane_type": [(1, "Jet", None)],
    }
    assert (
        loading.load_airplanes(
            source_of({**make_five_flight_dataset(), **changes}), loaded
        )
        == 2
    )
    assert collect_row_strings(loaded.airplanes()) == [
        "10 10 160 1 Jet None 1 North",
        "20 20 0 9 None None 2 South",
        "30 30 9 1 Jet None 5 None",
    ]


def test_a_rescheduled_flight_is_not_loaded_twice(source_of, loaded):
    before = snapshot_warehouse(loaded)
    moved = source_of(
        {
            **make_five_flight_dataset(),
            "flight": [make_flight(100, 1, 2, "2015-07-03 08:00", "2015-07-03 09:30")],
        }
    )
    refresh.backfill(moved, loaded, july(3))
    assert snapshot_warehouse(loaded) == before


def test_repair_replays_exactly_the_days_with_late_rows(source_of, loaded):
    rows = make_five_flight_dataset()
    rows["flight"].append(
        make_flight(105, 2, 1, "2015-07-02 23:30", "2015-07-03 00:30")
    )
    rows["weatherdata"] += [
        make_reading("2015-06-10"),
        make_reading("2015-06-15", temperature="-5.0"),
    ]
    late, mark = source_of(rows), read_control(loaded)
    run = repair.repair_late_rows(late, loaded)
    assert list(run.loaded) == [date(2015, 6, 10), date(2015, 7, 2)]
    assert (run.counts.rows_fact_flight, run.counts.rows_fact_weather) == (1, 1)
    assert "20150703 1 1 1 1 0 100.00 0.00" in collect_row_strings(loaded.traffic())
    assert (
        repair.repair_late_rows(late, loaded) is None and read_control(loaded) == mark
    )


def test_corrections_replay_every_day_that_their_booking_was_ever_on(source_of, loaded):
    moves = [
        (1, 4, "UPDATE", 102, None, None, "90.00", "2015-07-06"),
        (2, 4, "UPDATE", 101, None, None, "5.00", "2015-07-07"),
    ]
    repair.replay_corrected_days(
        source_of({**make_five_flight_dataset(), "booking_correction": moves[:1]}),
        loaded,
    )
    assert "20150702 3 1 1 1 1 90.00 24.99" in collect_row_strings(loaded.traffic())
    both = source_of({**make_five_flight_dataset(), "booking_correction": moves})
    assert [
        day.day for day in repair.find_corrected_days(both, loaded, since=july(7, 0))
    ] == [1, 2, 3]
    assert repair.replay_corrected_days(both, loaded, since=july(7, 1)) is None


def revenue_by_flight(warehouse):
    departures = warehouse.traffic().agg(F.sum("departure_revenue")).first()[0]
    assert departures == validation.booking_totals(warehouse).first().dw_total_revenue
    return collect_row_strings(
        warehouse.booking_measures(), "flight_id", "total_revenue"
    )


def test_corrections_empty_flights_and_outlast_later_loads(source, source_of, loaded):
    changes = [
        (1, 4, "UPDATE", 102, None, None, "100.00", "2015-07-06"),
        (2, 3, "DELETE", 101, None, None, "24.99", "2015-07-06"),
    ]
    repair.replay_corrected_days(
        source_of({**make_five_flight_dataset(), "booking_correction": changes}), loaded
    )
    assert revenue_by_flight(loaded) == ["100 49.99", "102 100.00"]
    late = make_five_flight_dataset()
    reopened = Warehouse(loaded.spark, loaded.folder)
    late["weatherdata"].append(make_reading("2015-07-03"))
    assert list(repair.repair_late_rows(source_of(late), reopened).loaded) == [
        date(2015, 7, 3)
    ]
    refresh.backfill(source, reopened, july(1))
    assert revenue_by_flight(loaded) == ["100 49.99", "102 100.00"]


def test_an_older_correction_in_a_later_batch_neither_wins_nor_revives(
    spark, source_of, tmp_path
):
    table = Table(spark, str(tmp_path), revisions.CORRECTED_BOOKING)
    changes = [
        (1, 1, "UPDATE", 100, None, None, "2.00", "2015-07-07"),
        (2, 2, "DELETE", 100, None, None, "25.00", "2015-07-07"),
        (3, 1, "UPDATE", 100, None, None, "1.00", "2015-07-06"),
        (4, 2, "UPDATE", 100, None, None, "9.00", "2015-07-06"),
    ]
    for batch in (changes[:2], changes[2:]):
        source = source_of({**make_five_flight_dataset(), "booking_correction": batch})
        revisions.merge_booking_corrections(
            table, source.read(BOOKING), source.read(BOOKING_CORRECTION)
        )
        assert collect_row_strings(
            table.read().filter("flight_id = 100"), "booking_id", "price"
        ) == ["1 2.00"]


REVISED_FLIGHTS = [
    make_flight(101, 2, 1, "2015-06-20 23:00", "2015-06-21 01:00"),
    make_flight(102, 3, 1, "2015-07-09 10:00", "2015-07-09 11:00"),
    make_flight(103, 1, 2, "2015-07-03 06:00", "2015-07-03 07:00", airplane=99),
    make_flight(104, 1, 3, "2015-07-03 09:00", "2015-07-03 10:00"),
]


def test_a_late_airport_gets_its_older_routes_from_the_next_refresh(
    source, source_of, warehouse
):
    without_bravo = {
        **make_five_flight_dataset(),
        "airport": make_five_flight_dataset()["airport"][::2],
    }
    refresh.full_rebuild(
        source_of(without_bravo),
        warehouse,
        window=Days(date(2015, 6, 2), date(2015, 7, 2)),
    )
    [stored] = collect_sorted_rows(warehouse.read(tables.DIM_ROUTE))
    refresh.refresh(
        source_of(
            {
                **make_five_flight_dataset(),
                "flight": make_five_flight_dataset()["flight"][4:],
            }
        ),
        warehouse,
        july(4, 3),
    )
    assert collect_sorted_rows(
        warehouse.read(tables.DIM_ROUTE), *tables.ROUTE_KEY_COLUMNS
    ) == [(1, 2), (1, 3), (2, 3), (3, 1)]
    assert stored in collect_sorted_rows(
        warehouse.read(tables.DIM_ROUTE)
    ) and collect_sorted_rows(warehouse.flights(), "flight_id") == [(102,)]
    assert warehouse.read(tables.PENDING_ROUTE).isEmpty()


def test_a_catch_up_opens_no_unrelated_day_and_does_shared_work_once(
    source, initialized, monkeypatch
):
    opened, calls, read = set(), [], Table.read

    def noting_folders(table, days=None):
        if table.schema == tables.FACT_FLIGHT:
            opened.update(map(table.partition_of, table.folders(days)))
        return read(table, days)

    monkeypatch.setattr(Table, "read", noting_folders)
    for module, name in ((refresh, "source_volumes"), (loading, "load_airplanes")):
        step = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda *given, step=step: calls.append(step.__name__) or step(*given),
        )
    assert len(refresh.catch_up(source, initialized, july(4, 3))) == 3
    assert opened == set(Days(date(2015, 7, 1), date(2015, 7, 3))) and calls == [
        "source_volumes",
        "load_airplanes",
    ]


@pytest.mark.parametrize(
    "step",
    [
        "load_routes",
        "load_bookings",
        "load_traffic",
        "load_weather",
        "store_day_status",
    ],
)
def test_a_failed_run_leaves_the_mark_and_its_retry_converges(
    source, initialized, loaded, monkeypatch, step
):
    def fail(*_):
        raise OSError("disk full " * 100)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(loading if hasattr(loading, step) else refresh, step, fail)
        refresh.refresh(source, initialized, july(3, 3))
    control = read_control(initialized)
    assert (control.last_loaded_date, control.last_status) == (
        date(2015, 7, 1),
        "FAILED",
    )
    assert len(control.last_message) <= 255
    refresh.catch_up(source, initialized, july(4, 3))
    statuses = collect_row_strings(initialized.read(tables.RUN_LOG), "run_id", "status")
    assert statuses == ["1 SUCCESS", "2 FAILED", "3 SUCCESS", "4 SUCCESS", "5 SKIPPED"]
    assert snapshot_warehouse(initialized) == snapshot_warehouse(loaded)


def test_retried_tasks_neither_double_rows_nor_their_counts(source, loaded, warehouse):
    def failing_once(rows, column, value):
        # The property outlives the task, so only the first attempt to pass this row finds it unset.
        earlier = java_method(
            *map(lit, ("java.lang.System", "setProperty", uuid4().hex, "seen"))
        )
        return rows.filter(
            when(
                (col(column) == value) & (earlier != "seen"), raise_error("lost")
            ).isNull()
        )

    flaky = source.adjusting(
        {
            FLIGHT: lambda rows: failing_once(rows, "flight_id", 103),
            BOOKING: lambda rows: failing_once(rows, "booking_id", 4),
            WEATHER: lambda rows: failing_once(rows, "log_date", date(2015, 7, 2)),
        }
    )
    assert astuple(refresh.full_rebuild(flaky, warehouse).counts) == (4, 3, 7, 3)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(loaded)


def test_a_killed_run_is_marked_failed_by_the_next_one(source, loaded):
    record_run(loaded, create_run(loaded, july(4), july(4), "never finishes"))
    assert (
        collect_row_strings(
            health.etl_run_history(loaded), "run_id", "status", "duration_seconds"
        )[-1]
        == "5 RUNNING None"
    )
    refresh.refresh(source, loaded, july(6, 3))
    assert collect_row_strings(loaded.read(tables.RUN_LOG), "run_id", "status")[
        -2:
    ] == ["5 FAILED", "6 SKIPPED"]


def test_bad_requests_are_refused_before_anything_is_emptied(
    source, source_of, loaded, warehouse
):
    with pytest.raises(ValueError, match="batch_days"):
        refresh.initial_load(source, loaded, batch_days=0)
    with pytest.raises(ValueError, match="negative"):
        refresh.initial_load(source, loaded, delay_hours=-1)
    with pytest.raises(ValueError, match="no flights"):
        refresh.initial_load(source_of({}), loaded)
    assert loaded.flights().count() == 4
    with pytest.raises(NotInitialized):
        refresh.refresh(source, warehouse, july(3, 3))


def test_later_loads_keep_the_keys_of_stored_routes(initialized, loaded):
    early, late = (
        set(collect_sorted_rows(warehouse.read(tables.DIM_ROUTE)))
        for warehouse in (initialized, loaded)
    )
    assert early < late and len({row[0] for row in late}) == 4


@pytest.mark.parametrize("database", [None, "dashboards"])
def test_published_views_follow_later_refreshes(spark, source, initialized, database):
    prefix = f"{database}." if database else ""
    publish_views(initialized, database)
    publish_views(initialized, database)
    assert [spark.table(prefix + name).count() for name in VIEWS] == [
        2,
        2,
        1,
        2,
        2,
        2,
        1,
        1,
    ]
    refresh.backfill(source, Warehouse(spark, initialized.folder), july(3))
    trend = spark.sql(f"SELECT month, revenue FROM {prefix}vw_monthly_revenue_trend")
    assert collect_row_strings(trend) == ["6 49.99", "7 124.99"]


def test_published_tables_serve_other_sessions_and_never_show_replaced_rows(
    spark, source, initialized
):
    publish_tables(initialized, "tables")
    publish_tables(initialized, "tables")
    client = spark.newSession()
    assert client.table("tables.fact_daily_airport_traffic").count() == 4
    refresh.catch_up(source, Warehouse(spark, initialized.folder), july(4, 3))
    for schema in tables.WAREHOUSE_TABLES:
        named = client.table(f"tables.{schema.name}")
        stored = initialized.read(schema)
        assert named.dtypes == stored.dtypes and collect_sorted_rows(
            named
        ) == collect_sorted_rows(stored)
    assert client.table("tables.fact_daily_airport_traffic").count() == 7
    disable_auto_publish(initialized, "tables")
    assert (
        refresh.refresh(source, initialized, july(4, 3)).run_id
        > client.table("tables.etl_run_log").count()
    )


def test_the_exports_name_shows_only_the_latest_export(
    spark, initialized, loaded, tmp_path
):
    for star, flights in ((initialized, [100, 101]), (loaded, [100, 101, 102, 103])):
        export_flight_performance(star, f"{tmp_path}/export", "exports")
        assert collect_sorted_rows(
            spark.table("exports.flight_performance"), "flight_id"
        ) == [(flight,) for flight in flights]


def test_audits_pass_a_right_load_and_find_planted_faults(loaded):
    assert rules.audit_warehouse(loaded).filter("violations > 0").isEmpty()
    faulty = loaded.read(tables.FACT_FLIGHT).filter("flight_id = 100")
    faults = {
        "flightno": lit(None),
        "capacity": lit(-1),
        "route_key": lit(-1),
        "airline_key": lit(-1),
    }
    loaded.table(tables.FACT_FLIGHT).append(faulty.withColumns(faults))
    loaded.table(tables.DAY_STATUS).replace(
        loaded.read(tables.DAY_STATUS).replace("CLOSED", "SHUT")
    )
    audit = rules.audit_warehouse(loaded)
    assert collect_row_strings(audit.filter("violations > 0")) == [
        "domain source_business_day_status.status 4 4",
        "parent fact_flight.airline_key 5 1",
        "parent fact_flight.route_key 5 1",
        "required fact_flight.flightno 5 1",
        "unique fact_flight 5 1",
        "unsigned fact_flight.capacity 5 1",
    ]
    assert audit.filter("kind = 'parent'").count() == 12
    summary = collect_row_strings(rules.constraint_summary(loaded))
    assert (
        "fact_flight 5 1 1 1 1 0" in summary
        and "fact_booking_by_flight 3 0 0 0 0 0" in summary
    )
