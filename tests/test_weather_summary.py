"""Test that the daily weather summary uses one shuffle, unless a station-day is too large for a single task."""

from aeromart.reports.weather import daily_weather_summary
from aeromart.sources.tables import WEATHER
from aeromart.star.model import DerivedStar
from tests.datasets import make_reading
from tests.support import get_executed_plan, collect_row_strings


def test_summary_handles_dirty_readings_with_single_shuffle(source_of):
    # Synthetic readings covering a duplicate, a key conflict, a sensor failure, blank text and null keys.
    readings = [
        make_reading("2015-06-02", weather=" Rain"),
        make_reading("2015-06-02", weather=" Rain"),
        make_reading("2015-06-02", temperature="30.0", weather="clear"),
        make_reading("2015-06-02", "03:00:00", temperature="-99.9", weather="FOG"),
        make_reading("2015-06-02", None, station=None, weather=" "),
        make_reading(None, temperature=None, received_at="2015-06-02 23:00"),
    ]
    summary_df = daily_weather_summary(
        DerivedStar(source_of({"weatherdata": readings}))
    )
    assert collect_row_strings(summary_df) == [
        "None 2015-06-02 1 20.5 20.5 20.5 55.0 4.50 None",
        "1 None 1 None None None 55.0 4.50 None",
        "1 2015-06-02 2 20.5 20.5 20.5 55.0 4.50 fog",
    ]
    assert get_executed_plan(summary_df).count("Exchange") == 1


def test_skewed_duplicates_are_partially_aggregated_before_shuffle(spark, source_of):
    source = source_of({"weatherdata": [make_reading("2015-06-02")]})
    duplicates_df = source.read(WEATHER).selectExpr("*", "explode(sequence(1, 200000))")
    summary_df = daily_weather_summary(
        DerivedStar(source.replacing({WEATHER: duplicates_df}))
    )
    assert collect_row_strings(summary_df) == [
        "1 2015-06-02 1 20.5 20.5 20.5 55.0 4.50 None"
    ]
    assert "partial_min" in get_executed_plan(summary_df).rpartition("Exchange")[2]


def test_empty_input_returns_empty_summary(source_of):
    assert daily_weather_summary(DerivedStar(source_of({}))).isEmpty()
