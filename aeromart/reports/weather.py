"""Daily weather reports. Stations are not linked to airports: the fact tables share only the date dimension."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from aeromart.functions.dates import date_from_key
from aeromart.functions.money import mean, ratio
from aeromart.functions.text import normalize_text
from aeromart.operators.merge import align_by_key
from aeromart.star.model import StarSchema, sales_totals

FAILED_SENSOR_TEMPERATURE = Decimal("-99.9")
STATION_DAY_KEY = ("station", "date_key")


def measured_temperature() -> Column:
    """Return the temperature, replacing the failed-sensor sentinel value with null."""
    return nullif(col("temperature"), lit(FAILED_SENSOR_TEMPERATURE))


def daily_weather_summary(star: StarSchema) -> DataFrame:
    """Summarize temperature, humidity, wind and the most frequent weather condition per station and day."""
    temperature = measured_temperature()
    per_condition = (
        star.weather(grouped_by=STATION_DAY_KEY)
        .groupBy(*STATION_DAY_KEY, normalize_text("weather").alias("condition"))
        .agg(
            count("*").alias("readings"),
            count(temperature).alias("temperatures"),
            F.min(temperature).alias("min_temp_c"),
            F.max(temperature).alias("max_temp_c"),
            F.sum(temperature).alias("temperature_sum"),
            F.sum("humidity").alias("humidity_sum"),
            F.max("wind").alias("max_wind"),
        )
    )
    condition_sort_key = when(
        col("condition").isNotNull(), struct(-col("readings"), "condition")
    )
    per_day = per_condition.groupBy(*STATION_DAY_KEY).agg(
        date_from_key("date_key").alias("log_date"),
        F.sum("readings").alias("readings"),
        F.min("min_temp_c").alias("min_temp_c"),
        F.max("max_temp_c").alias("max_temp_c"),
        ratio(F.sum("temperature_sum"), F.sum("temperatures")).alias("mean_temp_c"),
        ratio(F.sum("humidity_sum"), F.sum("readings")).alias("mean_humidity"),
        F.max("max_wind").alias("max_wind"),
        min_by("condition", condition_sort_key).alias("main_weather"),
    )
    return per_day.drop("date_key")


def daily_traffic_and_weather(star: StarSchema) -> DataFrame:
    """Combine daily sales with daily weather, keeping dates present in only one of the two."""
    sales = (
        star.flight_sales()
        .groupBy(col("departure_date_key").alias("date_key"))
        .agg(*sales_totals())
    )
    weather = (
        star.weather()
        .groupBy("date_key")
        .agg(
            count_distinct("station").alias("stations"),
            count("*").alias("readings"),
            count("weather").alias("readings_with_weather"),
            mean(col("wind")).alias("mean_wind"),
        )
    )
    zero_fill_columns = [
        "flights",
        "bookings",
        "revenue",
        "stations",
        "readings",
        "readings_with_weather",
    ]
    per_day = align_by_key([sales, weather], ["date_key"]).fillna(0, zero_fill_columns)
    return per_day.select(
        date_from_key("date_key").alias("business_date"),
        *zero_fill_columns,
        "mean_wind"
    )
