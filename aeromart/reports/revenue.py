"""Sales reports by day, route, airline and ticket price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    min_by,
    posexplode_outer,
    struct,
    when,
)

from aeromart.functions.dates import to_date, is_weekend, month_start
from aeromart.functions.money import (
    MONEY_TYPE,
    money_sum,
    price_bucket,
    price_cents,
    price_sum,
    ratio,
)
from aeromart.operators.ordered import exact_median
from aeromart.reports.dashboard import PRICE_BAND_WIDTH
from aeromart.star.facts import with_sales
from aeromart.star.model import StarSchema, sales_totals
from aeromart.star.tables import ROUTE_KEY_COLUMNS
from aeromart.storage.scratch import materialize


def headline_figures(star: StarSchema) -> DataFrame:
    """Return a single row of KPIs: flights, sales, network size and load factor."""
    # Aggregate three grouping sets in one pass; each output row is one airline, airplane or route.
    grouped = (
        star.flight_sales()
        .groupingSets(
            [["airline_id"], ["airplane_id"], ROUTE_KEY_COLUMNS],
            "airline_id",
            "airplane_id",
            *ROUTE_KEY_COLUMNS,
        )
        .agg(
            *sales_totals(),
            count_if(col("bookings") > 0).alias("booked_flights"),
            _total_seat_capacity(),
        )
    )
    route_endpoints = when(
        col("from_airport_id").isNotNull(), array(*ROUTE_KEY_COLUMNS)
    )

    def once_per_route(measure: str) -> Column:
        return when(col("end") == 0, col(measure))

    return (
        grouped.select(
            "*", posexplode_outer(route_endpoints).alias("end", "airport_id")
        )
        .agg(
            *(
                F.sum(once_per_route(name)).alias(name)
                for name in ("seats", "flights", "booked_flights", "bookings")
            ),
            money_sum(once_per_route("revenue")).alias("revenue"),
            count("airline_id").alias("airlines"),
            count("airplane_id").alias("airplanes"),
            count(once_per_route("airport_id")).alias("routes"),
            count_distinct("airport_id").alias("airports"),
        )
        .fillna(0)
        .withColumn("revenue_per_booking", ratio(col("revenue"), col("bookings")))
        .withColumn("load_factor_pct", _load_factor_pct())
        .drop("seats")
    )


def daily_revenue_trend(star: StarSchema) -> DataFrame:
    """Return daily sales with rolling seven-day revenue, month-to-date revenue and week-over-week change."""
    sales = (
        star.flight_sales()
        .groupBy(to_date("departure_datetime").alias("departure_date"))
        .agg(*sales_totals())
    )
    date_spine = star.departure_days().to_frame(star.spark, "departure_date")
    daily_sales = date_spine.join(sales, "departure_date", "left").fillna(0)
    # The input to these windows is small: one row per calendar day.
    date_window = Window.orderBy("departure_date")
    month_window = Window.partitionBy(month_start("departure_date")).orderBy(
        "departure_date"
    )
    return daily_sales.select(
        "*",
        F.sum("revenue")
        .over(date_window.rowsBetween(-6, 0))
        .cast(MONEY_TYPE)
        .alias("revenue_7d"),
        F.sum("revenue")
        .over(month_window)
        .cast(MONEY_TYPE)
        .alias("revenue_month_to_date"),
        (col("revenue") - lag("revenue", 7).over(date_window))
        .cast(MONEY_TYPE)
        .alias("change_vs_week_before"),
    )


def route_summary(star: StarSchema, bookings: DataFrame) -> DataFrame:
    """Return each route's traffic, sales, load factor, exact median fare and top airline by revenue.

    Bookings are scanned once and pre-aggregated by flight and price, which also reduces skew from hot flights.
    """
    flights = materialize(
        star.flights().select("flight_id", *ROUTE_KEY_COLUMNS, "airline_id", "capacity")
    )
    fare_counts = materialize(bookings.groupBy("flight_id", "price").count())
    measures = fare_counts.groupBy("flight_id").agg(
        F.sum("count").alias("booking_count"),
        money_sum((col("price") * col("count")).cast(MONEY_TYPE)).alias(
            "total_revenue"
        ),
    )
    per_airline = (
        with_sales(flights, measures)
        .groupBy(*ROUTE_KEY_COLUMNS, "airline_id")
        .agg(*sales_totals(), _total_seat_capacity())
    )
    per_route = per_airline.groupBy(*ROUTE_KEY_COLUMNS).agg(
        *sales_totals(),
        count("*").alias("airlines"),
        F.sum("seats").alias("seats"),
        min_by("airline_id", struct(-col("revenue"), "airline_id")).alias(
            "top_airline_id"
        ),
    )
    route_fares = fare_counts.withColumn("cents", price_cents("price")).join(
        flights, "flight_id"
    )
    medians = exact_median(
        route_fares, ROUTE_KEY_COLUMNS, "cents", block_width=500, weight=col("count")
    )
    return per_route.join(medians, ROUTE_KEY_COLUMNS, "left").select(
        *ROUTE_KEY_COLUMNS,
        "flights",
        "airlines",
        "bookings",
        "revenue",
        _load_factor_pct().alias("load_factor_pct"),
        (col("median") / 100).alias("median_price"),
        "top_airline_id",
    )


def airline_month_cube(star: StarSchema) -> DataFrame:
    """Return totals for every combination of airline, month and weekend flag; null marks a rolled-up dimension."""
    dimensions = {
        "airline_id": col("airline_id"),
        "month_start": month_start("departure_datetime"),
        "is_weekend": is_weekend("departure_datetime"),
    }
    # Pre-aggregate flights by route, because the cube expands each input row eight times.
    per_route = (
        star.flight_sales()
        .withColumns(dimensions)
        .groupBy(*dimensions, *ROUTE_KEY_COLUMNS)
        .agg(*sales_totals())
    )
    cube = per_route.cube(*dimensions).agg(
        *sales_totals(), count_distinct(*ROUTE_KEY_COLUMNS).alias("routes")
    )
    return cube.select(*dimensions, "flights", "routes", "bookings", "revenue")


def ticket_price_distribution(
    star: StarSchema, bookings: DataFrame, bucket_width: int = PRICE_BAND_WIDTH
) -> DataFrame:
    """Return a histogram of individual booking prices, with the cumulative percentage of bookings per bucket."""
    per_flight = bookings.groupBy(
        "flight_id", price_bucket("price", bucket_width).alias("price_range_start")
    ).agg(count("*").alias("bookings"), price_sum("price").alias("revenue"))
    per_bucket = (
        per_flight.join(
            star.flights().selectExpr("flight_id", "flight_count AS flights"),
            "flight_id",
        )
        .groupBy("price_range_start")
        .agg(*sales_totals())
    )
    # The input to these unpartitioned windows is small: one row per bucket.
    running_total = F.sum("bookings").over(Window.orderBy("price_range_start"))
    cumulative_pct = ratio(
        running_total * 100, F.sum("bookings").over(Window.partitionBy())
    )
    return per_bucket.select(
        "price_range_start",
        "bookings",
        "flights",
        "revenue",
        cumulative_pct.alias("cumulative_bookings_pct"),
    )


def _total_seat_capacity() -> Column:
    """Sum the seat capacity of booked flights, the denominator of every load factor."""
    return F.sum(when(col("bookings") > 0, col("capacity"))).alias("seats")


def _load_factor_pct() -> Column:
    return ratio(col("bookings") * 100, col("seats"))
