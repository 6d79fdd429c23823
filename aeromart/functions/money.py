"""Exact sums, ratios and buckets. Uses integer cents, which Spark sums much faster than high-precision decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    nullif,
    pmod,
    rint,
    try_divide,
    when,
)

PRICE_TYPE = "decimal(10,2)"
MONEY_TYPE = "decimal(18,2)"


def price_cents(price_col: str) -> Column:
    """Convert an individual price to integer cents.

    Casting to double avoids a decimal multiplication per booking. The result is exact because a price has ten
    digits of precision and a double has fifteen.
    """
    return rint(col(price_col).cast("double") * 100).cast("long")


def price_sum(price_col: str) -> Column:
    """Return the exact sum of individual prices, or null for empty input."""
    return _cents_to_money(F.sum(price_cents(price_col)))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of amounts of any size with two decimal places, or null for empty input."""
    amount = col(amount) if isinstance(amount, str) else amount
    return _cents_to_money(F.sum((amount * 100).cast("long")))


def mean_price(total_col: str, count_col: str) -> Column:
    """Divide a price total by its count, rounding half away from zero to the nearest cent.

    Equivalent to :func:`rounded_ratio`, but uses integer arithmetic because it runs once per flight.
    """
    total_cents = (col(total_col) * 100).cast("long")
    count = col(count_col)
    rounding_offset = when(total_cents < 0, -count).otherwise(count)
    return _cents_to_money(
        call_function("div", 2 * total_cents + rounding_offset, 2 * count)
    ).cast(PRICE_TYPE)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the exact ratio rounded half away from zero to two decimal places, or null if the denominator is 0.

    With doubles, 100 * 23 / 160 would incorrectly round to 14.37. Truncating the exact quotient to three
    decimal places keeps enough precision to round correctly.
    """
    decimal_type = "decimal(24,2)"
    divisor = nullif(denominator.cast(decimal_type), lit(0))
    thousandths = call_function("div", numerator.cast(decimal_type) * 1000, divisor)
    return F.round(thousandths * lit(Decimal("0.001")), 2)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(value: Column) -> Column:
    """Return the unrounded mean of a decimal column. Spark's ``avg`` would round to the input scale plus four."""
    return ratio(F.sum(value), F.count(value))


def bucket_start(value: Column, width: int) -> Column:
    """Floor an integer to a multiple of ``width``."""
    return value - pmod(value, lit(width))


def price_bucket(price_col: str, width: int) -> Column:
    """Floor a price to a multiple of ``width``."""
    return call_function(
        "div", bucket_start(price_cents(price_col), 100 * width), lit(100)
    )


def _cents_to_money(cents: Column) -> Column:
    return (cents * lit(Decimal("0.01"))).cast(MONEY_TYPE)
