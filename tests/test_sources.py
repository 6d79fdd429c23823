from datetime import date

import pytest

from aeromart.days import Days
from aeromart.plain_sql import statement
from aeromart.plans.business_days import source_volumes
from aeromart.plans.refresh import backfill, initial_load, refresh
from aeromart.sources.dump import DumpImport
from aeromart.sources.readers import CatalogSource, FileSource
from aeromart.sources.tables import (
    BOOKING,
    DUMP_LINE,
    FLIGHT,
    OPERATIONAL_TABLES,
    WEATHER,
)
from aeromart.star.tables import DAY_STATUS
from tests.datasets import make_five_flight_dataset, make_flight
from tests.support import collect_sorted_rows, collect_row_strings

JULY_THIRD = Days(date(2015, 7, 3), date(2015, 7, 3))


@pytest.fixture
def source(source_of):
    return source_of(make_five_flight_dataset())


@pytest.mark.parametrize("file_format", ["orc", "csv", "json"])
def test_file_formats_round_trip_values_and_types(spark, source, tmp_path, file_format):
    converted_source = FileSource(spark, tmp_path, file_format, {"header": "true"})
    for table in (FLIGHT, WEATHER):
        source.read(table).write.save(
            f"{tmp_path}/{table.name}.{file_format}", file_format, header=True
        )
        assert collect_sorted_rows(converted_source.read(table)) == collect_sorted_rows(
            source.read(table)
        )
    converted_source.verify([FLIGHT, WEATHER])


def test_catalog_source_filters_by_business_day(spark, source):
    spark.sql("CREATE DATABASE operations")
    source.read(FLIGHT).write.saveAsTable("operations.flight")
    assert collect_sorted_rows(
        CatalogSource(spark, "operations").read(FLIGHT, JULY_THIRD), "flight_id"
    ) == [(103,), (104,)]


def test_dump_import_is_idempotent_and_quarantines_malformed_lines(
    spark, source_of, tmp_path
):
    # Synthetic dump lines; the last three are intentionally malformed.
    lines = [
        (1, "booking", '7\t8\t "1A\t\\N\t-12.5'),
        (2, "booking", "7\t8\t1A\t\\N\t12,5"),
        (3, "booking", None),
        (4, "bookings", "x"),
    ]
    importer = DumpImport(spark, str(tmp_path))
    for _ in range(2):
        importer.run(source_of({"dump_line": lines}).read(DUMP_LINE))
    assert collect_row_strings(importer.tables[BOOKING].read()) == [
        '7 8  "1A None -12.50 1'
    ]
    assert collect_sorted_rows(importer.quarantine.read()) == [
        (*lines[1], "bad_value", "price"),
        (*lines[2], "field_count", None),
        (*lines[3], "unknown_table", None),
    ]
