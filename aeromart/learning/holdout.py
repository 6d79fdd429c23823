"""Holdout and forecast date ranges. Models train only on dates before the range they predict."""

from datetime import timedelta

from aeromart.days import ONE_DAY, Days

HORIZON = timedelta(weeks=2)


def get_holdout_range(date_range: Days) -> Days:
    """Return the trailing ``HORIZON`` window of ``date_range``, where actuals are available for evaluation."""
    return Days(date_range.last - HORIZON + ONE_DAY, date_range.last)


def get_forecast_range(date_range: Days) -> Days:
    return Days(date_range.last + ONE_DAY, date_range.last + HORIZON)
