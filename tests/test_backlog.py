"""Consecutive loads share source scans and write the same data as separate loads would."""

import pytest
from pyspark.sql import DataFrameWriter

from aeromart.plans import queries
from tests.datasets import make_five_flight_dataset, make_flight, make_reading
from tests.support import collect_row_strings, write_tables


@pytest.fixture
def scanned_files(monkeypatch):
    """Record the input files of every Parquet write during a test, once per write."""
    files = []
    original_parquet = DataFrameWriter.parquet

    def record_inputs_and_write(writer, path, **options):
        files.extend(writer._df.inputFiles())
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_inputs_and_write)
    return files


@pytest.fixture
def odd_tables():
    """Return the five-flight dataset with synthetic null keys, orphan records and duplicates."""
    tables = make_five_flight_dataset()
    tables["flight"].append(make_flight(105, 1, 2, None, None))
    tables["booking"] += [
        tables["booking"][3],
        (6, None, "1A", 1, "5"),
        (7, 999, "1A", 1, "5"),
        (8, 105, "1A", 1, "5"),
    ]
    tables["weatherdata"] += [
        make_reading("2015-07-02"),
        make_reading("2015-07-03", station=None),
        make_reading(None, received_at="2015-07-03 23:00"),
    ]
    return tables


def test_catch_up_scans_bookings_once(spark, odd_tables, tmp_path, scanned_files):
    assert collect_row_strings(
        queries.catch_up_backlog(spark, write_tables(tmp_path, odd_tables))
    ) == [
        "1 SUCCESS 2015-06-02 2015-07-01 0 2 3 74.98",
        "2 SUCCESS 2015-07-02 2015-07-03 0 2 5 274.98",
        "3 SKIPPED None None 0 0 5 274.98",
    ]
    assert sum("/booking.parquet/" in path for path in scanned_files) == 1


def test_daily_refreshes_share_one_weather_scan(
    spark, odd_tables, tmp_path, scanned_files
):
    odd_tables["flight"].append(
        make_flight(99, 1, 2, "2015-04-01 08:00", "2015-04-01 09:00")
    )
    runs_df = queries.refresh_closed_days(spark, write_tables(tmp_path, odd_tables))
    assert collect_row_strings(
        runs_df.drop("requested_from_date", "requested_to_date")
    ) == [
        "1 SUCCESS 2015-04-01 2015-06-30 2 1 4 2",
        "2 SUCCESS 2015-07-01 2015-07-01 1 1 2 0",
        "3 SUCCESS 2015-07-02 2015-07-02 1 0 2 1",
        "4 SUCCESS 2015-07-03 2015-07-03 1 1 2 1",
        "5 SKIPPED None None 0 0 0 0",
    ]
    # One scan for the day status, one for the initial load and one shared by all refreshes.
    assert sum("/weatherdata.parquet/" in path for path in scanned_files) == 3
