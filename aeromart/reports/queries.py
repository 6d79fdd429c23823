"""Self-contained report entry points that run over all source dates.

Business reports derive the star schema on the fly. ETL reports run against a temporary warehouse.
"""

from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from aeromart.days import ONE_DAY, SAFETY_DELAY_HOURS, closing_time
from aeromart.functions.money import MONEY_TYPE, money_sum
from aeromart.operators.merge import union_all
from aeromart.plans.refresh import backfill, full_rebuild, initial_load, refresh
from aeromart.reports import (
    dashboard,
    export,
    fleet,
    health,
    revenue,
    tickets,
    traffic,
    views,
    weather,
)
from aeromart.sources.readers import FileSource
from aeromart.sources.tables import AIRPORT_GEO, BOOKING
from aeromart.star.model import DerivedStar
from aeromart.star.tables import FACT_BOOKING, FACT_TRAFFIC, WAREHOUSE_TABLES
from aeromart.star.warehouse import Warehouse
from aeromart.storage.scratch import create_scratch_folder
from aeromart.storage.table import Table


def top_airport_map_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 20 mappable airports with the most flight activity."""
    return dashboard.top_airport_map_traffic(DerivedStar.of_files(spark, source_dir))


def top_revenue_airports_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20 mappable airports by revenue."""
    return dashboard.top_revenue_airports_map(DerivedStar.of_files(spark, source_dir))


def top_countries_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten countries by airport revenue."""
    return dashboard.top_countries_by_revenue(DerivedStar.of_files(spark, source_dir))


def top_airlines_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten airlines by revenue, with fares, durations and estimated load factor."""
    return dashboard.top_airlines_by_revenue(DerivedStar.of_files(spark, source_dir))


def top_airline_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the revenue share of each of the top ten airlines."""
    return dashboard.top_airline_revenue_share(DerivedStar.of_files(spark, source_dir))


def monthly_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return booked flights, bookings and revenue by departure month."""
    return dashboard.monthly_revenue_trend(DerivedStar.of_files(spark, source_dir))


def price_range_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return flights, bookings and revenue by each flight's mean fare, in buckets of width 25."""
    return dashboard.price_range_distribution(DerivedStar.of_files(spark, source_dir))


def etl_current_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ETL control row after an initial load and a single refresh nine days later."""
    source = FileSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    loaded_days = initial_load(source, warehouse).loaded
    refresh(
        source,
        warehouse,
        closing_time(loaded_days.last + 9 * ONE_DAY, SAFETY_DELAY_HOURS),
    )
    return health.etl_current_status(warehouse)


def etl_run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the run history of a one-month load and refreshes 30 minutes before and at the next day's cutoff."""
    source = FileSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    loaded_days = initial_load(source, warehouse, months=1).loaded
    next_cutoff = closing_time(loaded_days.last + ONE_DAY, SAFETY_DELAY_HOURS)
    refresh(source, warehouse, next_cutoff - timedelta(minutes=30))
    refresh(source, warehouse, next_cutoff)
    return health.etl_run_history(warehouse)


def run_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row counts logged by a full load and a backfill of the same days, which must add no rows."""
    source = FileSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    backfill(source, warehouse, full_rebuild(source, warehouse).loaded)
    return health.run_audit(warehouse)


def publish_dashboard_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all days, publish the eight views, and query each by name for its row count and revenue."""
    warehouse = Warehouse.in_scratch(spark)
    full_rebuild(FileSource(spark, source_dir), warehouse)
    views.publish_views(warehouse)
    return union_all(_view_totals(name, spark.table(name)) for name in views.VIEWS)


def _view_totals(name: str, view: DataFrame) -> DataFrame:
    amount = next(
        (
            col(column)
            for column in ("total_revenue", "revenue")
            if column in view.columns
        ),
        lit(None),
    )
    return view.agg(
        lit(name).alias("view_name"),
        count("*").alias("row_count"),
        F.sum(amount.cast(MONEY_TYPE)).cast("double").alias("revenue"),
    )


def publish_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load one month, publish the twelve tables and refresh; return the published tables' totals after each run."""
    source = FileSource(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark)
    database = f"warehouse_{uuid4().hex}"
    initial_run = initial_load(source, warehouse, months=1)
    views.publish_tables(warehouse, database)
    initial_totals = _published_totals(spark, database, initial_run.run_id)
    next_cutoff = closing_time(initial_run.loaded.last + ONE_DAY, SAFETY_DELAY_HOURS)
    refresh_run = refresh(source, Warehouse(spark, warehouse.folder), next_cutoff)
    return initial_totals.unionByName(
        _published_totals(spark, database, refresh_run.run_id)
    )


def _published_totals(spark: SparkSession, database: str, run_id: int) -> DataFrame:
    revenue_columns = {FACT_BOOKING: "total_revenue", FACT_TRAFFIC: "departure_revenue"}
    revenue_exprs = {
        schema: coalesce(money_sum(column), lit(0))
        for schema, column in revenue_columns.items()
    }
    return union_all(
        spark.table(f"{database}.{schema.name}").agg(
            lit(run_id).cast("long").alias("run_id"),
            lit(schema.name).alias("table_name"),
            count("*").alias("row_count"),
            revenue_exprs.get(schema, lit(None)).cast(MONEY_TYPE).alias("revenue"),
        )
        for schema in WAREHOUSE_TABLES
    )


def dashboard_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the dashboard KPIs: flights, bookings, revenue, network size and load factor."""
    return revenue.headline_figures(DerivedStar.of_files(spark, source_dir))


def daily_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily sales with rolling seven-day revenue, month-to-date revenue and week-over-week change."""
    return revenue.daily_revenue_trend(DerivedStar.of_files(spark, source_dir))


def route_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each route's traffic, revenue, load factor, median fare and top airline."""
    star = DerivedStar.of_files(spark, source_dir)
    return revenue.route_summary(star, star.source.read(BOOKING))


def airline_month_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return drill-down totals for every combination of airline, month and weekend flag."""
    return revenue.airline_month_cube(DerivedStar.of_files(spark, source_dir))


def ticket_price_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a histogram of individual booking prices, in buckets of width 25."""
    star = DerivedStar.of_files(spark, source_dir)
    return revenue.ticket_price_distribution(star, star.source.read(BOOKING))


def country_pair_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return traffic and revenue per country pair, counting each flight once."""
    star = DerivedStar.of_files(spark, source_dir)
    return traffic.country_pair_traffic(star, star.source.read(AIRPORT_GEO))


def top_airports_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each country's three busiest airports by departures and by arrivals."""
    star = DerivedStar.of_files(spark, source_dir)
    return traffic.top_airports_per_country(star, star.source.read(AIRPORT_GEO))


def airport_peak_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each airport's busiest 60-minute window."""
    return traffic.airport_peak_hour(DerivedStar.of_files(spark, source_dir))


def flight_duration_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a histogram of flight durations, in 30-minute buckets."""
    return fleet.flight_duration_distribution(DerivedStar.of_files(spark, source_dir))


def fleet_type_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return utilization, revenue and idle airplane count per airplane type."""
    return fleet.fleet_type_utilization(DerivedStar.of_files(spark, source_dir))


def airplane_turnarounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ground time, overlaps and airport mismatches between each airplane's consecutive flights."""
    return fleet.airplane_turnarounds(DerivedStar.of_files(spark, source_dir))


def daily_weather_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize weather readings per station and day."""
    return weather.daily_weather_summary(DerivedStar.of_files(spark, source_dir))


def daily_traffic_and_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily flights and revenue joined with daily weather."""
    return weather.daily_traffic_and_weather(DerivedStar.of_files(spark, source_dir))


def flight_performance_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export one denormalized row per flight and read the export back."""
    return export.export_flight_performance(
        DerivedStar.of_files(spark, source_dir), create_scratch_folder(spark)
    ).read()


def approx_fare_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile ticket price per airline and month."""
    star = DerivedStar.of_files(spark, source_dir)
    return tickets.fare_percentiles(star, star.source.read(BOOKING))


def approx_distinct_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store daily passenger sketches and estimate each airline's distinct passengers by month and overall."""
    star = DerivedStar.of_files(spark, source_dir)
    sketch_table = Table(spark, create_scratch_folder(spark), tickets.PASSENGER_SKETCH)
    tickets.store_passenger_sketches(star, star.source.read(BOOKING), sketch_table)
    return tickets.estimate_distinct_passengers(sketch_table.read())


def approx_busiest_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the routes that account for a large share of all bookings."""
    return tickets.busiest_routes(DerivedStar.of_files(spark, source_dir))


def sample_bookings_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a stratified sample of up to 200 bookings per airline, with sampling weights."""
    star = DerivedStar.of_files(spark, source_dir)
    return tickets.sample_bookings(star, star.source.read(BOOKING))
