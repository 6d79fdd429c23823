"""Build the five dimensions from source rows. Text is copied unchanged, and optional lookups use left joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    dayofweek,
    month,
    quarter,
    year,
)

from aeromart.days import Days
from aeromart.functions.dates import date_key, is_weekend
from aeromart.functions.geo import great_circle_km
from aeromart.functions.text import airport_label, route_label
from aeromart.operators.keys import with_surrogate_key
from aeromart.star.tables import (
    DIM_AIRLINE,
    DIM_AIRPLANE,
    DIM_AIRPORT,
    DIM_ROUTE,
    ROUTE_KEY_COLUMNS,
)


def build_date_dimension(spark: SparkSession, days: Days) -> DataFrame:
    """Build one row per date, with English month and day names and Sunday as weekday 1."""
    date_col = col("full_date")
    return days.to_frame(spark, "full_date").select(
        date_key(date_col).alias("date_key"),
        date_col,
        year(date_col).alias("year"),
        quarter(date_col).alias("quarter"),
        month(date_col).alias("month"),
        date_format(date_col, "MMMM").alias("month_name"),
        dayofmonth(date_col).alias("day_of_month"),
        dayofweek(date_col).alias("day_of_week"),
        date_format(date_col, "EEEE").alias("day_name"),
        is_weekend(date_col).alias("is_weekend"),
    )


def build_airport_dimension(airports: DataFrame, geography: DataFrame) -> DataFrame:
    """Build one row per airport with its label and, where available, its geography."""
    return build_airport_dimension_rows(airports.join(geography, "airport_id", "left"))


def build_airport_dimension_rows(airports: DataFrame) -> DataFrame:
    """Build dimension rows from airport records that already include geography columns, such as revisions."""
    labelled = airports.withColumns(
        {"airport_key": col("airport_id"), "airport_label": airport_label()}
    )
    return labelled.selectExpr(*DIM_AIRPORT.columns)


def build_airline_dimension(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Build one row per airline with the label of its base airport."""
    base_airports = airports.select("airport_id", airport_label()).toDF(
        "base_airport_id", "base_airport_label"
    )
    return (
        airlines.withColumnsRenamed(
            {"airlinename": "airline_name", "base_airport": "base_airport_id"}
        )
        .withColumn("airline_key", col("airline_id"))
        .join(base_airports, "base_airport_id", "left")
        .selectExpr(*DIM_AIRLINE.columns)
    )


def build_airplane_dimension(
    airplanes: DataFrame, airplane_types: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Build one row per airplane with its type attributes and airline name."""
    # Join the types last to avoid shuffling a long type description with every airplane row.
    return (
        airplanes.withColumn("airplane_key", col("airplane_id"))
        .join(
            airlines.selectExpr("airline_id", "airlinename AS airline_name"),
            "airline_id",
            "left",
        )
        .join(airplane_types, "type_id", "left")
        .selectExpr(*DIM_AIRPLANE.columns)
    )


def distinct_airport_pairs(flights: DataFrame) -> DataFrame:
    """Return the distinct origin-destination pairs of the source flights."""
    return (
        flights.select("from_airport", "to_airport").toDF(*ROUTE_KEY_COLUMNS).distinct()
    )


def build_route_dimension(
    airport_pairs: DataFrame, dim_airport: DataFrame, max_key: int = 0
) -> DataFrame:
    """Build routes for pairs of known airports, with airport attributes and surrogate keys above ``max_key``."""
    routes = with_surrogate_key(
        airport_pairs, ROUTE_KEY_COLUMNS, "route_key", above=max_key
    )
    return (
        with_airport_details(routes, dim_airport, "airport_label", "city", "country")
        .withColumn(
            "route_label", route_label("from_airport_label", "to_airport_label")
        )
        .selectExpr(*DIM_ROUTE.columns)
    )


def with_airport_details(
    df: DataFrame, airports: DataFrame, *columns: str
) -> DataFrame:
    """Add ``from_<column>`` and ``to_<column>``, dropping rows whose origin or destination is not in ``airports``."""
    for prefix in ("from", "to"):
        lookup = airports.select(
            *(col(name).alias(f"{prefix}_{name}") for name in ("airport_id", *columns))
        )
        df = df.join(lookup, f"{prefix}_airport_id")
    return df


def with_distance(df: DataFrame, dim_airport: DataFrame, *columns: str) -> DataFrame:
    """Apply :func:`with_airport_details` and add ``distance_km``, which is null if a coordinate is missing."""
    with_coordinates = with_airport_details(
        df, dim_airport, "latitude", "longitude", *columns
    )
    return with_coordinates.withColumn(
        "distance_km",
        great_circle_km(
            "from_latitude", "from_longitude", "to_latitude", "to_longitude"
        ),
    )
