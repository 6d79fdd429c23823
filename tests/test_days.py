from datetime import date, datetime

import pytest

from aeromart.days import EMPTY_DATE_RANGE, Days, closing_time, last_closed_day
from tests.support import collect_row_strings


@pytest.mark.parametrize(
    ("first", "months", "last"),
    [
        (date(2015, 6, 1), 1, date(2015, 6, 30)),
        (date(2023, 11, 30), 3, date(2024, 2, 28)),
        (date(2023, 1, 31), 1, date(2023, 2, 27)),
        (date(2023, 12, 1), 12, date(2024, 11, 30)),
    ],
)
def test_months_from_clamps_to_month_end(first, months, last):
    assert Days.months_from(first, months) == Days(first, last)


@pytest.mark.parametrize("delay", [0, 3, 30])
def test_day_closes_exactly_at_closing_time(delay):
    cutoff = closing_time(date(2015, 7, 1), delay)
    assert last_closed_day(cutoff, delay) == date(2015, 7, 1)
    assert last_closed_day(cutoff - datetime.resolution, delay) == date(2015, 6, 30)


def test_including_extends_contiguous_range_and_preserves_gaps_in_sparse_range():
    jan_1 = date(2024, 1, 1)
    jan_3 = date(2024, 1, 3)
    jan_9 = date(2024, 1, 9)
    assert Days(jan_3, jan_3).including([jan_9, jan_1]) == Days(jan_1, jan_9)
    assert list(Days.of([jan_3]).including([jan_9, jan_1])) == [jan_1, jan_3, jan_9]
    assert None not in Days(jan_1, jan_9) and jan_3 not in Days.of([jan_1, jan_9])


def test_batch_size_is_capped_at_pending_days():
    pending_days = Days(date(2024, 1, 1), date(2024, 1, 5))
    assert [len(pending_days.head(size)) for size in (1, 5, 9)] == [1, 5, 5]
    assert not Days(pending_days.last, pending_days.first).head(3)


def test_date_range_converts_to_dataframe_and_filter_predicate(spark):
    selected_days = Days.of([date(2024, 2, 28), date(2024, 3, 1)])
    assert collect_row_strings(selected_days.span.to_frame(spark, "day")) == [
        "2024-02-28",
        "2024-02-29",
        "2024-03-01",
    ]
    assert collect_row_strings(selected_days.to_frame(spark, "day")) == [
        "2024-02-28",
        "2024-03-01",
    ]
    assert collect_row_strings(
        spark.range(20240227, 20240303).filter(selected_days.covers_key("id"))
    ) == ["20240228", "20240301"]
    assert (
        Days(selected_days.last, selected_days.first).to_frame(spark, "day").isEmpty()
    )
    assert (
        Days.spanning(EMPTY_DATE_RANGE.to_frame(spark, "day"), "day")
        == EMPTY_DATE_RANGE
    )
