import math
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from aeromart.functions import dates
from aeromart.functions.geo import great_circle_km
from aeromart.functions.money import (
    mean_price,
    money_sum,
    price_bucket,
    price_cents,
    rounded_ratio,
)
from tests.support import collect_sorted_rows


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [
        (230000, 160),
        (20100, 200),
        (-20100, 200),
        (4999, -2),
        (10**17 + 1, 2 * 10**13),
    ]
    pairs += [
        (rng.randrange(-9999, 9999), rng.choice([-8, 2, 3, 7, 40])) for _ in range(500)
    ]
    df = spark.createDataFrame(
        [(Decimal(cents) / 100, count) for cents, count in pairs],
        "n decimal(18,2), d long",
    )
    for numerator, denominator, result in df.select(
        "*", rounded_ratio(df.n, df.d)
    ).collect():
        hundredths = Fraction(numerator) * 100 / denominator
        assert result * 100 == math.copysign(
            math.floor(abs(hundredths) + Fraction(1, 2)), hundredths
        )


def test_mean_price_matches_rounded_ratio(spark):
    totals = spark.range(-4000, 4000).selectExpr(
        "id div 8 * 0.01 AS total", "1 + pmod(id, 8) AS n"
    )
    assert totals.filter(
        mean_price("total", "n") != rounded_ratio(totals.total, totals.n)
    ).isEmpty()


def test_rounded_ratio_returns_null_for_zero_or_null_divisor(spark):
    ratios = [rounded_ratio(lit(1), lit(divisor)) for divisor in (0, None)]
    assert collect_sorted_rows(spark.range(1).select(*ratios)) == [(None, None)]


def test_money_sum_preserves_cent_precision(spark):
    amounts = ["9000000000000000.01", "0.01", "-0.03"]
    df = spark.createDataFrame(
        [(Decimal(amount),) for amount in amounts], "amount decimal(18,2)"
    )
    assert df.agg(money_sum("amount")).first()[0] == Decimal("8999999999999999.99")
    assert df.limit(0).agg(money_sum("amount")).first()[0] is None


def test_price_cents_is_exact_across_decimal_range(spark):
    max_cents = 10**10 - 1
    cents = spark.range(-max_cents, max_cents, 9973).union(
        spark.range(max_cents - 100_000, max_cents + 1)
    )
    prices = cents.selectExpr("id", "CAST(id * 0.01 AS decimal(10,2)) AS price")
    assert prices.filter(price_cents("price") != col("id")).isEmpty()


def test_price_bucket_floors_positive_and_negative_prices(spark):
    prices = ["-25.01", "-25.00", "-0.01", "0.00", "24.99", "25.00"]
    df = spark.createDataFrame(
        [(Decimal(price),) for price in prices], "price decimal(10,2)"
    )
    assert collect_sorted_rows(df.select(price_bucket("price", 25))) == [
        (-50,),
        (-25,),
        (-25,),
        (0,),
        (0,),
        (25,),
    ]


def test_time_arithmetic_ignores_session_time_zone_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 59, 999999)
    before_gap = dates.timestamp_ntz_lit(datetime(2024, 3, 10, 1, 30))
    in_gap = dates.timestamp_ntz_lit(dst_gap_time)
    results = spark.range(1).select(
        dates.elapsed_units(before_gap, in_gap, dates.MINUTE),
        dates.elapsed_units(in_gap, before_gap, dates.MINUTE),
        dates.hour_start(in_gap),
        dates.from_ticks(dates.to_ticks(in_gap, dates.MICROSECOND), dates.MICROSECOND),
        dates.closed_at(dates.date_from_key(lit(20240309)), 2),
    )
    assert collect_sorted_rows(results) == [
        (60, -60, datetime(2024, 3, 10, 2), dst_gap_time, datetime(2024, 3, 10, 2))
    ]


def test_great_circle_distances(spark):
    points = [
        (1, 12.5, 7.0, 12.5, 7.0),
        (2, 0.0, 179.5, 0.0, -179.5),
        (3, 30.0, 0.0, -30.0, 180.0),
        (4, None, 0.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame(points, "n int, a double, b double, c double, d double")
    distances = [
        km
        for _, km in collect_sorted_rows(
            df.select("n", great_circle_km("a", "b", "c", "d"))
        )
    ]
    assert distances == [
        0.0,
        pytest.approx(6371 * math.pi / 180),
        pytest.approx(6371 * math.pi),
        None,
    ]
