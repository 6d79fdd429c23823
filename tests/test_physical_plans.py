"""Test that physical plans scale, with broadcast joins disabled to simulate large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, make_date, spark_partition_id

from aeromart.days import Days
from aeromart.network.journeys import onward_connections
from aeromart.reports import dashboard, fleet, revenue, tickets, traffic
from aeromart.sources.readers import FileSource
from aeromart.sources.tables import AIRPLANE, BOOKING, FLIGHT, WEATHER
from aeromart.star import loading
from aeromart.star.facts import build_flight_facts
from aeromart.star.model import DerivedStar
from aeromart.storage.table import Table
from tests.datasets import make_five_flight_dataset
from tests.support import get_executed_plan, settings

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}

# Lower the AQE partition size thresholds so that test-sized data triggers skew handling.
SMALL_PARTITIONS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
}


@pytest.fixture
def star(spark, sample_dir):
    with settings(spark, NO_BROADCAST):
        yield DerivedStar.of_files(spark, sample_dir)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every intermediate result written to Parquet during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_executed_plan(writer._df))
        or original_parquet(writer, path),
    )
    return plans


@pytest.fixture
def one_busy_airplane(spark, source_of):
    """Yield a skewed star schema in which all flights share one airplane, airline and airport pair."""
    flights = spark.range(0, 40_000, numPartitions=16).selectExpr(
        "id AS flight_id",
        "'F1' AS flightno",
        "1 + id % 2 AS from_airport",
        "2 - id % 2 AS to_airport",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 3 MINUTE AS departure",
        "departure + INTERVAL 1 HOUR AS arrival",
        "1L AS airline_id",
        "10 + id div 40000 AS airplane_id",
        "departure AS received_at",
    )
    with settings(spark, NO_BROADCAST | SMALL_PARTITIONS):
        yield DerivedStar(
            source_of(make_five_flight_dataset()).replacing({FLIGHT: flights})
        )


@pytest.mark.parametrize(
    "report",
    [
        dashboard.top_airlines_by_revenue,
        dashboard.top_airport_map_traffic,
        revenue.headline_figures,
        revenue.airline_month_cube,
        fleet.fleet_type_utilization,
    ],
)
def test_bookings_are_scanned_once_with_column_pruning_and_partial_aggregation(
    star, report
):
    plan = get_executed_plan(report(star))
    [scan] = [line for line in plan.splitlines() if "booking.parquet" in line]
    assert scan.endswith("ReadSchema: struct<flight_id:bigint,price:decimal(10,2)>")
    assert "partial_sum" in plan[: plan.index(scan)].rpartition("Exchange")[2]
    assert not re.search("Broadcast|Cartesian|NestedLoop|Python", plan)


def test_connections_and_medians_avoid_broadcast_cross_join_and_single_partition(star):
    for result in (
        onward_connections(star),
        revenue.route_summary(star, star.source.read(BOOKING)),
    ):
        assert not re.search(
            "Broadcast|Cartesian|NestedLoop|SinglePartition", get_executed_plan(result)
        )


def test_route_summary_scans_bookings_and_flights_once(star, written_plans):
    final_plan = get_executed_plan(
        revenue.route_summary(star, star.source.read(BOOKING))
    )
    plans = "".join([*written_plans, final_plan])
    assert plans.count("/booking.parquet") == plans.count("/flight.parquet") == 1


def test_sample_bookings_prefilters_before_join_despite_small_airline(
    star, written_plans
):
    sample = tickets.sample_bookings(star, star.source.read(BOOKING), per_airline=20)
    assert sample.agg(F.min("airline_bookings")).first()[0] < 80
    scans = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if "/booking.parquet" in line
    ]
    [threshold] = [
        match[1]
        for line in scans
        if (match := re.search(r"0\.5\) <= ([\d.]+)", line)) and ">=" not in line
    ]
    assert float(threshold) < 0.5


def test_date_range_filter_is_pushed_down_to_scan(star):
    plan = get_executed_plan(
        star.source.read(WEATHER, Days(date(2024, 1, 1), date(2024, 1, 2)))
    )
    assert (
        "GreaterThanOrEqual(log_date,2024-01-01), LessThanOrEqual(log_date,2024-01-02)"
        in plan
    )


def test_source_read_prunes_business_date_partitions(spark, source_of, tmp_path):
    bookings = source_of(make_five_flight_dataset()).read(BOOKING)
    dated_bookings = bookings.withColumn(
        "business_date", make_date(lit(2015), lit(7), "booking_id")
    )
    dated_bookings.write.parquet(
        f"{tmp_path}/booking.parquet", partitionBy="business_date"
    )
    single_day_df = FileSource(spark, tmp_path).read(
        BOOKING, Days(date(2015, 7, 2), date(2015, 7, 2))
    )
    assert (
        single_day_df.count() == 1
        and "PartitionFilters: [isnotnull(business_date"
        in get_executed_plan(single_day_df)
    )


def test_airplane_change_detection_does_not_shuffle_type_descriptions(
    star, warehouse, monkeypatch
):
    plans, original_put = [], Table.put
    monkeypatch.setattr(
        Table,
        "put",
        lambda table, df: plans.append(get_executed_plan(df))
        or original_put(table, df),
    )
    loading.load_airplanes(
        star.source.adjusting({AIRPLANE: lambda df: df.offset(100)}), warehouse
    )
    with settings(star.spark, {"spark.sql.autoBroadcastJoinThreshold": "40k"}):
        assert loading.load_airplanes(star.source, warehouse) == 100
    outermost_join = re.search(r"\w+Join \[\w+", plans[0]).group()
    assert outermost_join == "BroadcastHashJoin [type_id"


def test_flight_facts_distribute_hot_airplane_key_without_aqe(spark):
    flights = spark.range(450_000).selectExpr(
        "id AS flight_id",
        "'F1' AS flightno",
        *(f"0L AS {name}" for name in ("from_airport", "to_airport", "airline_id")),
        *(f"TIMESTAMP_NTZ '2024-01-01' AS {name}" for name in ("departure", "arrival")),
        "if(id % 3 = 0, 7, id) AS airplane_id",
    )
    airplanes = spark.range(450_000).selectExpr("id AS airplane_id", "50 AS capacity")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "1k",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        facts = build_flight_facts(
            flights,
            spark.range(1).toDF("airline_id"),
            airplanes,
            spark.range(1).toDF("airport_id"),
        )
        partition_sizes = [
            size for _, size in facts.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 450_000 and max(partition_sizes) < 100_000


@pytest.mark.parametrize(
    "departure",
    ["departure", "TIMESTAMP_NTZ '2024-01-01'"],
    ids=["in turn", "all at once"],
)
def test_turnarounds_distribute_hot_airplane_key_across_partitions(
    one_busy_airplane, departure
):
    source = one_busy_airplane.source.adjusting(
        {FLIGHT: lambda df: df.withColumn("departure", expr(departure))}
    )
    turnarounds = fleet.airplane_turnarounds(DerivedStar(source))
    partition_sizes = [
        size for _, size in turnarounds.groupBy(spark_partition_id()).count().collect()
    ]
    # Each block holds 1/32 of the rows, and a few blocks may hash to the same partition.
    assert sum(partition_sizes) == 39_999 and max(partition_sizes) < 5 * 40_000 / 32
    plan = get_executed_plan(turnarounds)
    assert "skew=true" in plan and re.search(
        r"hashpartitioning\(airplane_id#\w+, block#", plan
    )


@pytest.mark.parametrize("report", [onward_connections, traffic.airport_peak_hour])
def test_hub_airport_window_input_is_partitioned_by_block(one_busy_airplane, report):
    plan = get_executed_plan(report(one_busy_airplane))
    window_input_exchange = re.search(
        r"Exchange .*", plan.rpartition("Window [")[2]
    ).group()
    assert "block#" in window_input_exchange
