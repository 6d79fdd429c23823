"""Test that models beat simple baselines on the holdout period, avoid data leakage and handle edge cases."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, expr, lit, when

from aeromart.days import Days
from aeromart.learning import airports, conditions, flights, queries
from aeromart.learning.effects import EffectsModel
from aeromart.sources.readers import FileSource
from aeromart.sources.tables import BOOKING, FLIGHT, WEATHER
from aeromart.star.model import DerivedStar
from tests.datasets import make_five_flight_dataset, make_reading
from tests.support import collect_sorted_rows, sql_rows

HOLDOUT_FILTER = "departure_date > (SELECT last_day - 14 FROM source_span)"

# Model name -> (SQL relation of eligible flights, output columns, baseline scale factor).
FLIGHT_MODELS = {
    "predict_flight_duration": (
        """loaded_flight WHERE duration_minutes BETWEEN 1 AND 1440
           AND from_airport IN (SELECT airport_id FROM airport_geo WHERE latitude + longitude IS NOT NULL)
           AND to_airport IN (SELECT airport_id FROM airport_geo WHERE latitude + longitude IS NOT NULL)""",
        "flight_id, duration_minutes",
        "1",
    ),
    "predict_mean_fare": (
        "loaded_flight JOIN fare USING (flight_id) WHERE true",
        "flight_id, average_price",
        "1",
    ),
    "predict_flight_bookings": (
        "flight_sales WHERE capacity > 0",
        "flight_id, capacity, bookings",
        "capacity",
    ),
}


def get_validated_predictions(spark, source_dir, name):
    relation, columns, _ = FLIGHT_MODELS[name]
    result = collect_sorted_rows(getattr(queries, name)(spark, source_dir))
    holdout_rows = sql_rows(
        source_dir, f"SELECT {columns} FROM {relation} AND {HOLDOUT_FILTER}"
    )
    assert [row[:-1] for row in result] == sorted(holdout_rows)
    actual, predicted = np.array([row[-2:] for row in result], float).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    return actual, predicted


@pytest.mark.parametrize(
    ("name", "allowed"),
    [
        ("predict_flight_duration", 0.4),
        ("predict_mean_fare", 0.7),
        ("predict_flight_bookings", 0.9),
    ],
)
def test_flight_models_beat_training_median_baseline(spark, sample_dir, name, allowed):
    relation, columns, scale = FLIGHT_MODELS[name]
    actual, predicted = get_validated_predictions(spark, sample_dir, name)
    median_sql = f"SELECT median({columns.split()[-1]} / {scale}) FROM {relation} AND NOT {HOLDOUT_FILTER}"
    baseline = sql_rows(
        sample_dir,
        f"SELECT flight_id, {scale} * ({median_sql}) FROM {relation} AND {HOLDOUT_FILTER}",
    )
    assert (
        np.abs(actual - predicted).mean()
        <= allowed * np.abs(actual - np.array(sorted(baseline))[:, 1]).mean()
    )


@pytest.mark.parametrize("name", FLIGHT_MODELS)
def test_flight_models_handle_edge_cases_and_empty_training_data(
    spark, awkward_dir, source_of, name
):
    get_validated_predictions(spark, awkward_dir, name)
    dataset = make_five_flight_dataset()
    get_validated_predictions(spark, source_of(dataset).folder, name)
    get_validated_predictions(
        spark, source_of({**dataset, "flight": dataset["flight"][1:]}).folder, name
    )


def test_effects_model_recovers_multiplicative_effects_despite_outliers(spark):
    df = spark.range(3000).selectExpr(
        "id", "id % 3 AS kind", "ln(10 + id % 97) AS size"
    )
    df = df.withColumn("truth", exp("size") * (col("kind") + 1) - 1)
    noisy_df = df.withColumn(
        "seen", when(col("id") % 50 == 0, 1e6).otherwise(col("truth"))
    )
    model = EffectsModel.fit(noisy_df, "seen", ["size"], ["kind"], default=0.0)
    assert (
        model.predict(df, "guess").selectExpr("max(abs(guess / truth - 1))").first()[0]
        < 0.02
    )


def test_holdout_values_do_not_leak_into_predictions(spark, sample_dir):
    source = FileSource(spark, sample_dir)
    holdout = Days(date(2024, 2, 18), date(2024, 3, 2))
    is_holdout = col("departure") >= lit(holdout.first).cast("timestamp_ntz")
    all_flights = source.read(FLIGHT)
    bookings = source.read(BOOKING)
    holdout_bookings = bookings.join(
        all_flights.filter(is_holdout), "flight_id", "left_semi"
    )
    extra_bookings = holdout_bookings.withColumn(
        "price", lit(999).cast("decimal(10,2)")
    )
    perturbed_arrival = when(
        is_holdout, col("departure") + expr("INTERVAL 1 MINUTE")
    ).otherwise(col("arrival"))
    perturbed_weather = when(col("log_date") >= holdout.first, "hail").otherwise(
        col("weather")
    )
    perturbed_tables = {
        FLIGHT: all_flights.withColumn("arrival", perturbed_arrival),
        BOOKING: bookings.unionByName(extra_bookings),
        WEATHER: source.read(WEATHER).withColumn("weather", perturbed_weather),
    }
    cases = [
        (flights.predict_duration, {FLIGHT: perturbed_tables[FLIGHT]}, 1),
        (flights.predict_mean_fare, {BOOKING: perturbed_tables[BOOKING]}, 1),
        (flights.predict_bookings, {BOOKING: perturbed_tables[BOOKING]}, 1),
        (conditions.classify_conditions, {WEATHER: perturbed_tables[WEATHER]}, 3),
        (airports.forecast_departures, {FLIGHT: all_flights.filter(~is_holdout)}, 2),
    ]
    for model, overrides, key_length in cases:
        original, perturbed = (
            {
                row[:key_length]: row[-1]
                for row in collect_sorted_rows(model(DerivedStar(variant), holdout))
            }
            for variant in (source, source.replacing(overrides))
        )
        assert original and original == pytest.approx(
            {key: perturbed[key] for key in original}
        )


def test_forecast_beats_weekly_seasonal_naive_baseline(spark, sample_dir):
    expected = sql_rows(
        sample_dir,
        f"""WITH held_out AS (
                SELECT from_airport AS airport_id, unnest(range(14))::INT AS step,
                       (SELECT last_day - 13 FROM source_span) AS first_day
                FROM (SELECT DISTINCT from_airport FROM loaded_flight WHERE NOT {HOLDOUT_FILTER})
            )
            SELECT airport_id, first_day + step, count(*) FILTER (departure_date = first_day + step),
                   count(*) FILTER (departure_date = first_day - 7 + step % 7)
            FROM held_out JOIN loaded_flight ON from_airport = airport_id GROUP BY airport_id, first_day, step""",
    )
    result = collect_sorted_rows(queries.forecast_airport_departures(spark, sample_dir))
    assert [row[:3] for row in result] == [row[:3] for row in sorted(expected)]
    assert min(row[3] for row in result) >= 0
    rmse, baseline_rmse = (
        np.sqrt(np.mean([(row[2] - row[3]) ** 2 for row in rows]))
        for rows in (result, expected)
    )
    assert rmse <= 0.95 * baseline_rmse


def get_validated_conditions(spark, source_dir):
    readings = sql_rows(
        source_dir,
        """SELECT log_date, log_time, station,
                  coalesce(nullif(lower(trim(split_part(weather, ',', 1), ' ')), ''), 'clear'),
                  log_date > max(log_date) OVER () - 14 FROM reading""",
    )
    result = collect_sorted_rows(queries.classify_weather_condition(spark, source_dir))
    assert [row[:4] for row in result] == sorted(row[:4] for row in readings if row[4])
    assert {row[4] for row in result} <= {row[3] for row in readings if not row[4]}
    return result


def test_weather_classifier_beats_always_clear_baseline(spark, sample_dir, awkward_dir):
    get_validated_conditions(spark, awkward_dir)
    result = get_validated_conditions(spark, sample_dir)
    assert sum(row[3] != row[4] for row in result) <= 0.6 * sum(
        row[3] != "clear" for row in result
    )


@pytest.mark.parametrize("labels", [2, 100])
def test_weather_classifier_learns_any_number_of_separable_classes(
    spark, source_of, labels
):
    readings = [
        make_reading(
            day,
            station=station,
            temperature=station % labels - 50,
            weather=f"kind {station % labels}",
        )
        for day, station_count in (("2015-06-01", 3200), ("2015-07-01", 200))
        for station in range(station_count)
    ]
    result = queries.classify_weather_condition(
        spark, source_of({"weatherdata": readings}).folder
    )
    assert result.filter("observed = predicted").count() == 200


def test_forecast_does_not_require_booking_table(spark, sample_dir, tmp_path):
    for name in ("flight", "airline", "airplane", "airport"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample_dir}/{name}.parquet")
    assert not queries.forecast_airport_departures(spark, str(tmp_path)).isEmpty()


def test_airport_clusters_are_compact_and_non_empty(spark, sample_dir):
    result = np.array(collect_sorted_rows(queries.cluster_airports(spark, sample_dir)))
    profiles = sql_rows(
        sample_dir,
        """SELECT from_airport, count(*), count(DISTINCT to_airport), avg(bookings),
                  greatest(sum(revenue) / nullif(sum(bookings), 0), 0) FROM flight_sales GROUP BY ALL""",
    )
    np.testing.assert_allclose(result[:, :5], sorted(profiles))
    log_features = np.log1p(result[:, 1:5])
    segments = result[:, 5].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize("flight_count", [0, 1, 5])
def test_clustering_handles_fewer_airports_than_clusters(
    spark, source_of, flight_count
):
    dataset = make_five_flight_dataset()
    result = queries.cluster_airports(
        spark, source_of({**dataset, "flight": dataset["flight"][:flight_count]}).folder
    )
    assert len(set(collect_sorted_rows(result, "segment"))) == min(flight_count, 3)
