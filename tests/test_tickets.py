"""Test that sketches and samples stay within their stated error bounds compared with exact results."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from aeromart.days import Days
from aeromart.reports import queries, tickets
from aeromart.reports.export import export_flight_performance
from aeromart.sources.tables import BOOKING
from aeromart.star.model import DerivedStar
from aeromart.storage.table import Table
from tests.datasets import make_five_flight_dataset
from tests.support import collect_sorted_rows, sql_rows


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_fare_percentiles_are_observed_prices_within_rank_tolerance(spark, source_dir):
    prices_sql = "SELECT airline_id, date_trunc('month', departure)::DATE, list(price) FROM ticket GROUP BY ALL"
    prices_by_group = {
        (airline, month): prices
        for airline, month, prices in sql_rows(source_dir, prices_sql)
    }
    result = collect_sorted_rows(queries.approx_fare_percentiles(spark, source_dir))
    assert [row[:2] for row in result] == sorted(prices_by_group)
    for airline, month, booking_count, *estimates in result:
        prices = prices_by_group[airline, month]
        assert booking_count == len(prices) and estimates == sorted(estimates)
        for quantile, estimate in zip(tickets.FARE_QUANTILES.values(), estimates):
            assert estimate in prices
            assert (
                sum(price < estimate for price in prices) / booking_count
                <= quantile + 0.005
            )
            assert (
                sum(price <= estimate for price in prices) / booking_count
                >= quantile - 0.005
            )


def test_approx_distinct_passengers_are_within_tolerance(spark, source_dir):
    exact_rows = sql_rows(
        source_dir,
        """SELECT airline_id, period, count(*), count(DISTINCT passenger_id)
           FROM (SELECT *, unnest([strftime(departure, '%Y-%m'), 'all']) AS period FROM ticket)
           WHERE passenger_id IS NOT NULL GROUP BY ALL""",
    )
    result = collect_sorted_rows(queries.approx_distinct_passengers(spark, source_dir))
    assert [row[:3] for row in result] == [row[:3] for row in sorted(exact_rows)]
    assert all(
        abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])
        for actual, expected in zip(result, sorted(exact_rows))
    )


def test_passenger_sketch_updates_are_incremental_and_idempotent(
    spark, source_of, tmp_path
):
    dataset = make_five_flight_dataset()
    dataset["booking"].append((6, 103, None, 1, "5.00"))
    star = DerivedStar(source_of(dataset))
    table = Table(spark, str(tmp_path), tickets.PASSENGER_SKETCH)
    for month in (6, 7, 7):
        days = Days.months_from(date(2015, month, 1), 1)
        tickets.store_passenger_sketches(star, star.source.read(BOOKING), table, days)
    estimates_df = tickets.estimate_distinct_passengers(table.read()).filter(
        "airline_id = 1"
    )
    assert collect_sorted_rows(estimates_df) == [
        (1, "2015-06", 2, 2),
        (1, "2015-07", 1, 1),
        (1, "all", 3, 2),
    ]


def ks_statistic(sample, population):
    """Return the Kolmogorov-Smirnov statistic: the maximum distance between the two empirical CDFs."""
    cdfs = (
        np.searchsorted(sorted(values), population, side="right") / len(values)
        for values in (sample, population)
    )
    return np.abs(np.subtract(*cdfs)).max()


def test_stratified_sample_is_representative_of_each_airline(spark, source_dir):
    populations = defaultdict(set)
    samples = defaultdict(list)
    for booking in sql_rows(
        source_dir, "SELECT booking_id, airline_id, flight_id, price FROM ticket"
    ):
        populations[booking[1]].add(booking)
    for row in collect_sorted_rows(
        queries.sample_bookings_by_airline(spark, source_dir)
    ):
        samples[row[1]].append(row)
    assert samples.keys() == populations.keys()
    for airline, population in populations.items():
        sample = {row[:4] for row in samples[airline]}
        assert sample <= population and len(sample) == len(samples[airline]) == min(
            200, len(population)
        )
        assert {row[4:] for row in samples[airline]} == {
            (len(population), len(population) / len(sample))
        }
        for column in (0, 3):
            assert (
                ks_statistic(
                    [row[column] for row in sample], [row[column] for row in population]
                )
                <= 0.2
            )


def test_export_replaces_previous_export_with_single_parquet_folder(
    spark, source_of, tmp_path
):
    dataset = make_five_flight_dataset()
    export_flight_performance(DerivedStar(source_of(dataset)), str(tmp_path))
    table = export_flight_performance(
        DerivedStar(source_of({**dataset, "flight": dataset["flight"][:1]})),
        str(tmp_path),
    )
    [folder] = table.folders()
    assert collect_sorted_rows(
        spark.read.parquet(folder), "flight_id", "route_label"
    ) == [(100, "AAA - Alpha -> KBBB - Bravo")]
