"""Airport departure forecasting and segmentation."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    dayofweek,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from aeromart.days import Days
from aeromart.functions.money import ratio
from aeromart.reports.traffic import daily_departures
from aeromart.session import run_concurrently
from aeromart.star.model import StarSchema, sales_totals
from aeromart.storage.scratch import materialize_with_metrics

# Prior strength: weeks of history at which an airport's own weekday mean and the network prior have equal weight.
PATTERN_WEEKS = 20


def forecast_departures(star: StarSchema, held_out: Days) -> DataFrame:
    """Forecast each airport's daily departures for ``held_out``, which may be in the future, from earlier dates.

    The prior is the airport's mean daily departures times the network-wide weekday seasonality. The forecast
    shifts from the prior toward the airport's own weekday mean as more weeks are observed.
    """
    flights = col("departure_flights")
    train_flights = when(col("business_date") < held_out.first, flights)
    date_range = Days(star.departure_days().first, held_out.last)
    daily_df = daily_departures(
        star.flights(), date_range, departure_flights=count("*")
    )
    daily_df = daily_df.withColumn("weekday", dayofweek("business_date"))
    daily_df, metrics = materialize_with_metrics(daily_df, level=avg(train_flights))
    seasonality_df = daily_df.groupBy("weekday").agg(
        ratio(avg(train_flights), lit(metrics["level"])).alias("pattern")
    )
    levels_df = (
        daily_df.groupBy("airport_id")
        .agg(avg(train_flights).alias("level"))
        .filter(col("level") > 0)
    )
    weekday_stats_df = daily_df.groupBy("airport_id", "weekday").agg(
        F.sum(train_flights).alias("seen"), count(train_flights).alias("weeks")
    )
    prior = col("level") * coalesce("pattern", lit(1.0))
    forecast = (coalesce("seen", lit(0)) + PATTERN_WEEKS * prior) / (
        col("weeks") + PATTERN_WEEKS
    )
    return (
        daily_df.filter(held_out.covers("business_date"))
        .join(weekday_stats_df, ["airport_id", "weekday"])
        .join(levels_df, "airport_id")
        .join(seasonality_df, "weekday")
        .select(
            "airport_id", "business_date", flights, forecast.alias("forecast_flights")
        )
    )


def segment_airports(star: StarSchema, segments: int = 5) -> DataFrame:
    """Cluster airports that have departures by flights, destinations, bookings per flight and revenue per booking.

    Runs k-means on the four features, log-transformed and standardized so that no feature dominates.
    """
    features_df = _build_airport_features(star)
    feature_cols = features_df.columns[1:]
    features_df, metrics = materialize_with_metrics(
        features_df,
        means=array(*(avg(log1p(name)) for name in feature_cols)),
        spreads=array(*(stddev_pop(log1p(name)) for name in feature_cols)),
    )
    # Spark's k-means fails if k exceeds the number of distinct points.
    segments = features_df.select(*feature_cols).distinct().limit(segments).count()
    if segments < 2:
        return features_df.withColumn("segment", lit(0))
    z_scores = {
        f"{name}_score": (log1p(name) - mean) / (stddev or 1.0)
        for name, mean, stddev in zip(
            feature_cols, metrics["means"], metrics["spreads"]
        )
    }
    assembler = VectorAssembler(inputCols=list(z_scores), outputCol="features")
    assembled_df = assembler.transform(features_df.withColumns(z_scores))
    # K-means is sensitive to initialization, so try several seeds and keep the lowest-cost model.
    estimators = [
        KMeans(k=segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment")
        for seed in range(3)
    ]
    models = run_concurrently(
        star.spark, *(partial(estimator.fit, assembled_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembled_df).select(*features_df.columns, "segment")


def _build_airport_features(star: StarSchema) -> DataFrame:
    sales_by_origin = star.flight_sales().groupBy(
        col("from_airport_id").alias("airport_id")
    )
    return sales_by_origin.agg(
        *sales_totals(), count_distinct("to_airport_id").alias("destinations")
    ).select(
        "airport_id",
        "flights",
        "destinations",
        ratio(col("bookings"), col("flights")).alias("bookings_per_flight"),
        greatest(ratio(col("revenue"), col("bookings")), lit(0.0)).alias(
            "revenue_per_booking"
        ),
    )
