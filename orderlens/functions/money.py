"""Exact money arithmetic.

Amounts stay exact from the order line to the output table, so totals, ties and thresholds do
not depend on how rows are partitioned. Spark reduces a decimal's scale when its precision would
exceed 38 digits; the casts below keep every intermediate result within that limit.
"""

from __future__ import annotations

import functools
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    rint,
    try_multiply,
    when,
)

PRICE_TYPE = "decimal(14,4)"
DISCOUNT_TYPE = "decimal(9,4)"
QUANTITY_DIGITS = 12
QUANTITY_TYPE = f"decimal({QUANTITY_DIGITS},0)"


def gross_amount() -> Column:
    """Return an order line's price times quantity, before discount."""
    return col("unit_price").cast(PRICE_TYPE) * col("quantity").cast(QUANTITY_TYPE)


def line_revenue() -> Column:
    """Return line revenue net of discount, or null if price, quantity or discount is null."""
    return gross_amount() * (1 - col("discount").cast(DISCOUNT_TYPE))


@functools.cache
def revenue_of_lines() -> Column:
    """Return an aggregate exactly equal to ``sum(line_revenue())``, at half the cost.

    Spark allocates a heap object per row when summing high-precision decimals, and this runs once
    per order line. To avoid that, revenue is scaled to integer units of 10^-8 dollars and split
    into digit groups, which sum as longs without overflow for up to nine trillion lines per key.
    """
    scaled_price = _to_ten_thousandths(col("unit_price").cast(PRICE_TYPE))
    net_rate_bps = 10_000 - _to_ten_thousandths(col("discount").cast(DISCOUNT_TYPE))
    units = try_multiply(try_multiply(scaled_price, "quantity"), net_rate_bps)
    # Fall back to decimal arithmetic only for lines that overflow a long.
    groups = map(
        coalesce,
        _split_digit_groups(units),
        _split_digit_groups(line_revenue() * 10**8),
    )
    high, middle, low = (F.sum(group) for group in groups)
    total = (
        high * Decimal(10_000) + middle * Decimal("0.01") + low * Decimal("0.00000001")
    )
    return total.cast("decimal(38,8)")


def multiply_amount(amount: Column, count: Column) -> Column:
    """Multiply an amount by an integer `count`, preserving all eight decimal places."""
    integer_product = (floor(amount) * count).cast("decimal(29,0)")
    return when(count == 1, amount).otherwise(
        integer_product + pmod(amount, lit(1)) * count
    )


def subtract_amount(amount: Column, other: Column) -> Column:
    """Subtract `other` from `amount`, preserving all eight decimal places."""
    return amount.cast("decimal(37,8)") - other.cast("decimal(37,8)")


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to cents, with ties rounded away from zero."""
    return F.round(amount, 2)


def _to_ten_thousandths(value: Column) -> Column:
    """Scale by 10,000 to a bigint. Using a double is lossless, as inputs have at most 14 digits."""
    return rint(value.cast("double") * 10_000).cast("bigint")


def _split_digit_groups(units: Column) -> list[Column]:
    """Split an integer into high, middle and low digit groups; the last two have six digits."""
    high = call_function("div", units, lit(10**12))
    middle = call_function("div", units % 10**12, lit(10**6))
    return [high, middle, (units % 10**6).cast("bigint")]
