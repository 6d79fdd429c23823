"""Test that streaming jobs match single-pass results across micro-batches, restarts and failures."""

import random
from datetime import date, datetime

import pytest

from aeromart.days import Days
from aeromart.plain_sql import statement
from aeromart.plans import refresh
from aeromart.plans.control import read_control
from aeromart.quality.validation import daily_volumes
from aeromart.sources.readers import FileSource
from aeromart.sources.tables import BOOKING, BOOKING_CORRECTION, FLIGHT, WEATHER
from aeromart.star.model import DerivedStar
from aeromart.storage.table import Table
from aeromart.streaming.bookings import (
    CORRECTED_BOOKING_STATE,
    CORRECTED_FLIGHT_TOTALS,
    apply_booking_corrections,
    update_booking_rollup,
)
from aeromart.streaming.flights import (
    count_closed_days,
    route_late_flights,
    update_hourly_traffic,
)
from aeromart.streaming.warehouse import load_streamed_weather, refresh_from_stream
from tests import datasets
from tests.datasets import make_flight
from tests.support import (
    add_file,
    assert_matches_sql,
    collect_sorted_rows,
    collect_row_strings,
    write_tables,
)


class SimulatedFailure(Exception):
    pass


def split_into_six_batches(rows, order):
    """Split rows randomly or, given the sort key ``order``, into ordered batches that keep equal keys together."""
    if order is None:
        return [
            random.Random(0).sample(rows, len(rows))[batch_index::6]
            for batch_index in range(6)
        ]
    sort_keys = sorted({order(row) for row in rows})
    return [
        [
            row
            for row in rows
            if 6 * sort_keys.index(order(row)) // len(sort_keys) == batch_index
        ]
        for batch_index in range(6)
    ]


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a function that writes one table of the edge-case dataset in increments and runs a job after each.

    The first run has no input and the last has no new input. If ``stop_at`` is set, the run that processes
    the second increment fails just before writing that table.
    """

    def run_incrementally(table, job, order=None, stop_at=None):
        dataset = datasets.make_edge_case_dataset()
        batches = split_into_six_batches(dataset.pop(table.name), order)
        source = FileSource(spark, write_tables(tmp_path / "source", dataset))
        original_replace = Table.replace

        def replace_or_fail(target, *args, **kwargs):
            if target.schema.name == stop_at:
                raise SimulatedFailure
            return original_replace(target, *args, **kwargs)

        def run_job(*new_batches):
            for batch in new_batches:
                add_file(source.folder, table, batch)
            return job(
                source.stream(table, files_per_batch=1), source, f"{tmp_path}/job"
            )

        run_job()
        run_job(*batches[:2])
        if stop_at:
            with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
                patch.setattr(Table, "replace", replace_or_fail)
                run_job(*batches[2:4])
        else:
            run_job(*batches[2:4])
        run_job(*batches[4:])
        return run_job(), source

    return run_incrementally


def test_closed_days_are_counted_once(feed):
    def job(flights_df, _, folder):
        return count_closed_days(flights_df, folder)

    counts_df, source = feed(FLIGHT, job, order=lambda row: str(row[4]))
    assert_matches_sql(
        counts_df, source.folder, statement("streaming", "stream_closed_day_counts")
    )


def test_day_closes_exactly_at_cutoff(source_of, tmp_path):
    source = source_of(
        {"flight": [make_flight(1, 1, 2, "1969-07-01 10:00", "1969-07-01 11:00")]}
    )
    for flight_id, departure, expected in (
        (2, "02:59:59.999999", []),
        (3, "03:00", ["1969-07-01 1969-07-02 03:00:00 1"]),
    ):
        add_file(
            source.folder,
            FLIGHT,
            [
                make_flight(
                    flight_id, 1, 2, f"1969-07-02 {departure}", "1969-07-02 05:00"
                )
            ],
        )
        assert (
            collect_row_strings(count_closed_days(source.stream(FLIGHT), str(tmp_path)))
            == expected
        )


def test_every_flight_is_routed_exactly_once(feed):
    (on_time_df, queued_df), source = feed(
        FLIGHT, lambda flights_df, _, folder: route_late_flights(flights_df, folder)
    )
    late_df = queued_df.select(
        "flight_id", "business_date", "closed_at", "received_at", "minutes_late"
    )
    assert_matches_sql(
        late_df, source.folder, statement("streaming", "stream_late_flights")
    )
    assert sorted(
        collect_sorted_rows(on_time_df, *FLIGHT.columns)
        + collect_sorted_rows(queued_df, *FLIGHT.columns)
    ) == collect_sorted_rows(source.read(FLIGHT))


def test_hourly_traffic_counts_each_flight_once(feed):
    traffic_df, source = feed(
        FLIGHT, update_hourly_traffic, stop_at="hourly_airport_traffic"
    )
    assert_matches_sql(
        traffic_df.drop("date_key"),
        source.folder,
        statement("streaming", "stream_airport_traffic"),
    )


def test_rollup_counts_each_booking_once(feed):
    def job(bookings_df, source, folder):
        return update_booking_rollup(bookings_df, DerivedStar(source), folder).drop(
            "departure_date_key"
        )

    rollup_df, source = feed(BOOKING, job, stop_at="booking_rollup")
    assert_matches_sql(
        rollup_df, source.folder, statement("streaming", "stream_booking_rollup")
    )


@pytest.mark.parametrize(
    "stop_at", ["corrected_booking_state", "corrected_flight_totals"]
)
def test_latest_correction_is_applied_regardless_of_arrival_order(feed, stop_at):
    def job(corrections_df, source, folder):
        return apply_booking_corrections(corrections_df, source.read(BOOKING), folder)

    totals_df, source = feed(BOOKING_CORRECTION, job, stop_at=stop_at)
    assert_matches_sql(
        totals_df, source.folder, statement("streaming", "stream_booking_corrections")
    )


def test_early_arriving_booking_is_counted_after_flight_is_loaded(
    source_of, warehouse, tmp_path
):
    source = source_of(datasets.make_five_flight_dataset())
    for day, expected in (
        (date(2015, 6, 2), ["100 2 49.99"]),
        (date(2015, 7, 3), ["100 2 49.99", "103 1 100.00"]),
    ):
        refresh.backfill(source, warehouse, Days(day, day))
        rollup_df = update_booking_rollup(
            source.stream(BOOKING), warehouse, f"{tmp_path}/job"
        )
        assert (
            collect_row_strings(
                rollup_df, "flight_id", "booking_count", "total_revenue"
            )
            == expected
        )


def test_corrections_rewrite_only_affected_buckets(spark, source_of, tmp_path):
    large_id = 1_000_000
    source = source_of(
        {
            "booking": [
                (1, 1, None, None, "10.00"),
                (large_id, large_id, None, None, "20.00"),
            ]
        }
    )
    state_tables = [
        Table(spark, str(tmp_path), schema)
        for schema in (CORRECTED_BOOKING_STATE, CORRECTED_FLIGHT_TOTALS)
    ]

    def apply_updates(*updates):
        rows = [
            (
                correction_id,
                booking_id,
                "UPDATE",
                flight_id,
                None,
                None,
                "5.00",
                "2015-07-06",
            )
            for correction_id, booking_id, flight_id in updates
        ]
        add_file(source.folder, BOOKING_CORRECTION, rows)
        corrections_df = source.stream(BOOKING_CORRECTION)
        return collect_row_strings(
            apply_booking_corrections(
                corrections_df, source.read(BOOKING), str(tmp_path)
            )
        )

    assert apply_updates((1, 1, 2), (2, large_id, large_id)) == [
        "1 0 0.00 -1 -10.00",
        "2 1 5.00 1 5.00",
        f"{large_id} 1 5.00 0 -15.00",
    ]
    folders_before = [set(table.folders()) for table in state_tables]
    assert apply_updates((3, 1, 3)) == [
        "1 0 0.00 -1 -10.00",
        "3 1 5.00 1 5.00",
        f"{large_id} 1 5.00 0 -15.00",
    ]
    assert [
        len(folders & set(table.folders()))
        for folders, table in zip(folders_before, state_tables)
    ] == [1, 1]


def test_restart_does_not_read_fully_loaded_deliveries(source_of, warehouse, tmp_path):
    source = source_of({**datasets.make_five_flight_dataset(), "flight": []})
    for day in (1, 2, 3):
        if day == 3:
            # Deliberately corrupt the first delivery so that any attempt to read it fails.
            [first_file] = tmp_path.glob("job/rows/delivery=1/*.parquet")
            first_file.write_bytes(bytes(first_file.stat().st_size))
        add_file(
            source.folder,
            FLIGHT,
            [make_flight(day, 1, 2, f"2015-07-0{day} 12:00", f"2015-07-0{day} 13:00")],
        )
        refresh_from_stream(source.stream(FLIGHT), source, warehouse, f"{tmp_path}/job")
    assert collect_sorted_rows(warehouse.flights(), "flight_id") == [(1,), (2,)]


def test_weather_deduplication_keeps_first_received_reading(feed, warehouse):
    def job(readings_df, _, folder):
        return load_streamed_weather(readings_df, warehouse, folder)

    inserted_count, source = feed(
        WEATHER, job, order=lambda row: row[-1], stop_at="fact_weather"
    )
    assert inserted_count == 0
    assert_matches_sql(
        warehouse.weather(),
        source.folder,
        statement("streaming", "stream_weather_load"),
    )


def test_restart_without_checkpoint_still_inserts_new_readings(
    source_of, warehouse, tmp_path
):
    for day, folder in (("2015-06-01", "lost"), ("2015-06-02", "new")):
        readings_df = source_of({"weatherdata": [datasets.make_reading(day)]}).stream(
            WEATHER
        )
        assert (
            load_streamed_weather(readings_df, warehouse, f"{tmp_path}/{folder}") == 1
        )


def test_streaming_refresh_loads_closed_days_regardless_of_arrival_order(
    feed, warehouse
):
    def job(flights_df, source, folder):
        return refresh_from_stream(flights_df, source, warehouse, folder)

    runs, source = feed(FLIGHT, job, stop_at="fact_booking_by_flight")
    assert [run.status for run in runs] == ["SKIPPED"]
    volumes_df = (
        daily_volumes(warehouse)
        .filter("flights > 0")
        .drop("date_key", "arrival_flights", "active_airports")
    )
    assert_matches_sql(
        volumes_df, source.folder, statement("streaming", "stream_refresh")
    )
    traffic_totals_df = warehouse.traffic().selectExpr(
        "sum(departure_flights)", "sum(arrival_flights)"
    )
    assert collect_sorted_rows(traffic_totals_df) == [
        (warehouse.flights().count(),) * 2
    ]


def test_streaming_refresh_defers_open_days_and_backfills_earlier_days(
    source_of, warehouse, tmp_path
):
    source = source_of({**datasets.make_five_flight_dataset(), "flight": []})

    def ingest_and_get_loaded_ids(flight_id, departure):
        add_file(
            source.folder, FLIGHT, [make_flight(flight_id, 1, 2, departure, departure)]
        )
        refresh_from_stream(source.stream(FLIGHT), source, warehouse, f"{tmp_path}/job")
        return [
            loaded_id
            for (loaded_id,) in collect_sorted_rows(warehouse.flights(), "flight_id")
        ]

    assert ingest_and_get_loaded_ids(1, "2015-07-02 01:00") == []
    assert ingest_and_get_loaded_ids(2, "2015-07-01 12:00") == []
    assert ingest_and_get_loaded_ids(3, "2015-07-02 03:00") == [2]
    assert ingest_and_get_loaded_ids(4, "2015-06-10 12:00") == [2, 4]
    assert collect_sorted_rows(warehouse.weather(), "date_key") == [(20150615,)]
    assert read_control(warehouse).as_of == datetime(2015, 7, 2, 3)
