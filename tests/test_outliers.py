"""Test that overbooking counts are exact and partition sizes stay bounded as booking volume grows."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from aeromart.quality.outliers import overbooked_flights
from aeromart.star.model import DerivedStar
from tests.datasets import make_five_flight_dataset, make_flight
from tests.support import get_executed_plan, collect_sorted_rows, settings

TWO_PARTITIONS = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def star(spark, source_of):
    """Yield a star schema with flights 0 to 9,999, each with a capacity of 160."""
    flights = [
        make_flight(flight_id, 1, 2, "2015-06-02 08:00", "2015-06-02 09:30")
        for flight_id in range(10_000)
    ]
    with settings(spark, TWO_PARTITIONS):
        yield DerivedStar(source_of(make_five_flight_dataset() | {"flight": flights}))


@pytest.mark.parametrize("size", [1_000_000, 2_000_000])
def test_partition_sizes_stay_bounded_as_bookings_grow(spark, star, size):
    bookings = spark.range(size).selectExpr(
        "id div 200 AS flight_id", "string(id % 200) AS seat"
    )
    bookings_per_partition = (
        overbooked_flights(star, bookings).groupBy(spark_partition_id()).sum("bookings")
    )
    partition_sizes = [count for _, count in bookings_per_partition.collect()]
    assert sum(partition_sizes) == size and max(partition_sizes) < 600_000


def test_hot_flight_key_is_counted_exactly_across_partitions(spark, star):
    skewed_bookings = spark.range(400_000).selectExpr(
        "if(id < 200000, 7L, NULL) AS flight_id",
        "array('1A', ' 1a ', '2B', ' ', NULL)[id % 5] AS seat",
    )
    rows = [
        (7, "3C"),
        (8, "1A"),
        (8, "1a "),
        (8, ""),
        (9, "1A"),
        (9, None),
        (9, None),
        (-1, "1A"),
        (-1, "1A"),
    ]
    result = overbooked_flights(
        star,
        skewed_bookings.union(
            spark.createDataFrame(rows, "flight_id long, seat string")
        ),
    )
    assert collect_sorted_rows(result) == [
        (7, 160, 200_001, 199_841, 80_000, 2),
        (8, 160, 3, 0, 1, 1),
    ]
    assert re.search(
        r"hashpartitioning\(flight_id#\w+, \w+#", get_executed_plan(result)
    )
