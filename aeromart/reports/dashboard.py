"""Business reports for the dashboard.

Facts are aggregated by ID before joining dimensions. Only that small result is then regrouped by its
descriptive attributes, ignoring case and accents. Chart measures are cast to double as the last step.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, date_format, floor, month, year

from aeromart.functions.dates import date_from_key
from aeromart.functions.money import money_sum, price_bucket, rounded_ratio
from aeromart.operators.ranking import group_by_collated, top_n
from aeromart.star.model import StarSchema

PRICE_BAND_WIDTH = 25

_MAP_POINT_COLUMNS = (
    "airport_label",
    "airport_name",
    "city",
    "country",
    "iata",
    "latitude",
    "longitude",
)
_TRAFFIC_COUNT_COLUMNS = (
    "departure_flights",
    "arrival_flights",
    "total_flights",
    "total_bookings",
)
_AIRLINE_COLUMNS = ("airline_name", "airline_iata")


def top_airport_map_traffic(star: StarSchema, limit: int = 20) -> DataFrame:
    """Return the top airports by total departures and arrivals, among those with coordinates."""
    return top_n(_build_map_points(star), limit, "total_flights", _MAP_POINT_COLUMNS)


def top_revenue_airports_map(star: StarSchema, limit: int = 20) -> DataFrame:
    """Return the top airports by revenue, among those with coordinates and positive revenue."""
    return top_n(
        _build_map_points(star).filter(col("total_revenue") > 0),
        limit,
        "total_revenue",
        _MAP_POINT_COLUMNS,
    )


def top_countries_by_revenue(star: StarSchema, limit: int = 10) -> DataFrame:
    """Return the top countries by airport revenue. Domestic flights count at both origin and destination."""
    airports = star.airports().filter(col("country").isNotNull())
    top_countries = top_n(
        _aggregate_traffic_by(star, airports, ["country"]),
        limit,
        "total_revenue",
        ["country"],
    )
    return top_countries.withColumns(
        {
            name: col(name).cast("double")
            for name in (*_TRAFFIC_COUNT_COLUMNS, "total_revenue")
        }
    )


def top_airlines_by_revenue(star: StarSchema, limit: int = 10) -> DataFrame:
    """Return the top airlines by revenue. Unbooked flights are excluded from all measures, including capacity."""
    load_factor = rounded_ratio(col("booking_count") * 100, col("capacity"))
    return _top_airlines(star, limit).select(
        "rank_no",
        *_AIRLINE_COLUMNS,
        *_sales_columns(),
        load_factor.cast("double").alias("estimated_load_factor_pct"),
    )


def top_airline_revenue_share(star: StarSchema, limit: int = 10) -> DataFrame:
    """Return each top airline's share of the top airlines' combined revenue, not of overall revenue."""
    revenue = col("total_revenue")
    share = rounded_ratio(revenue * 100, F.sum(revenue).over(Window.partitionBy()))
    return _top_airlines(star, limit).select(
        "rank_no",
        *_AIRLINE_COLUMNS,
        revenue.cast("double").alias("revenue"),
        share.cast("double").alias("revenue_share_pct"),
    )


def monthly_revenue_trend(star: StarSchema) -> DataFrame:
    """Aggregate booked flights and sales by departure month. Each month starts at its first booked flight's date."""
    month_start_date = col("month_start_date")
    return (
        star.booked_flights()
        .groupBy(floor(col("departure_date_key") / 100))
        .agg(
            date_from_key(F.min("departure_date_key")).alias("month_start_date"),
            *_sales_aggregates(),
        )
        .select(
            year(month_start_date).alias("year"),
            month(month_start_date).alias("month"),
            date_format(month_start_date, "MMMM").alias("month_name"),
            month_start_date,
            *_sales_columns(),
        )
        .orderBy("year", "month")
    )


def price_range_distribution(
    star: StarSchema, width: int = PRICE_BAND_WIDTH
) -> DataFrame:
    """Return a histogram of booked flights by average fare."""
    range_start = col("price_range_start")
    range_end = range_start + (width - 1)
    return (
        star.flight_fares()
        .withColumn("price_range_start", price_bucket("average_price", width))
        .groupBy(range_start)
        .agg(
            range_end.alias("price_range_end"),
            concat_ws("-", range_start, range_end).alias("price_range_label"),
            count("*").alias("flights"),
            F.sum("booking_count").cast("double").alias("bookings"),
            money_sum("total_revenue").cast("double").alias("revenue"),
        )
    )


def _aggregate_traffic_by(
    star: StarSchema, airports: DataFrame, group_cols: list[str]
) -> DataFrame:
    agg_exprs = [
        *(F.sum(name).alias(name) for name in _TRAFFIC_COUNT_COLUMNS),
        money_sum("total_revenue").alias("total_revenue"),
    ]
    total_columns = {
        f"total_{measure}": col(f"departure_{measure}") + col(f"arrival_{measure}")
        for measure in ("flights", "bookings", "revenue")
    }
    airport_totals = (
        star.traffic().withColumns(total_columns).groupBy("airport_id").agg(*agg_exprs)
    )
    return group_by_collated(
        airport_totals.join(airports, "airport_id"), group_cols, *agg_exprs
    )


def _build_map_points(star: StarSchema) -> DataFrame:
    return _aggregate_traffic_by(
        star,
        star.airports().dropna(subset=["latitude", "longitude"]),
        list(_MAP_POINT_COLUMNS),
    )


def _top_airlines(star: StarSchema, limit: int) -> DataFrame:
    airline_totals = (
        star.booked_flights().groupBy("airline_id").agg(*_sales_aggregates())
    )
    enriched = airline_totals.join(
        star.airlines().withColumnRenamed("iata", "airline_iata"), "airline_id"
    )
    return top_n(
        group_by_collated(enriched, _AIRLINE_COLUMNS, *_sales_aggregates()),
        limit,
        "total_revenue",
        _AIRLINE_COLUMNS,
    )


def _sales_aggregates() -> list[Column]:
    """Return sum expressions for booked flights, preserving column names so that they can be re-aggregated."""
    measures = ("flight_count", "booking_count", "duration_minutes", "capacity")
    return [
        *(F.sum(name).alias(name) for name in measures),
        money_sum("total_revenue").alias("total_revenue"),
    ]


def _sales_columns() -> list[Column]:
    flights = col("flight_count")
    bookings = col("booking_count")
    revenue = col("total_revenue")
    return [
        flights.alias("flights"),
        bookings.cast("double").alias("bookings"),
        revenue.cast("double").alias("revenue"),
        rounded_ratio(revenue, bookings).cast("double").alias("revenue_per_booking"),
        rounded_ratio(col("duration_minutes"), flights)
        .cast("double")
        .alias("avg_duration_minutes"),
    ]
