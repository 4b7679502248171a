"""Shares, rates, means and the concentration index."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

# HHI thresholds above which concentration is classified as moderate or high.
MODERATE_HHI = 1500
HIGH_HHI = 2500

# Squared amounts exceed Spark's 38-digit precision, so they are computed in ten-digit groups.
_DIGIT_GROUP_BASE = 10**10


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if either is null or `total` is zero."""
    return try_divide(part.cast("double") * 100, total.cast("double"))


def meets_percent_threshold(part: Column, total: Column, threshold: float) -> Column:
    """Return whether `part` is at least `threshold` percent of `total`. Exact and never null."""
    scaled_part = part.cast("decimal(32,8)") * 100
    cutoff = total.cast("decimal(32,8)") * lit(Decimal(str(threshold)))
    is_met = when(total > 0, scaled_part >= cutoff).when(
        total < 0, scaled_part <= cutoff
    )
    return coalesce(is_met, lit(False))


def exact_mean(total: Column, count: Column) -> Column:
    """Return the mean of integers or cent amounts, with enough scale to round it exactly."""
    return try_divide(total.cast("decimal(24,2)"), count.cast("decimal(13,0)"))


def round_float_noise(ratio: Column) -> Column:
    """Round a computed ratio to remove floating-point error.

    This restores exact ties so that they round correctly when formatted.
    """
    return F.round(ratio, 9)


def hhi(amount: Column) -> Column:
    """Aggregate amounts into the Herfindahl-Hirschman index (sum of squared percentage shares).

    Needs only one pass, since the total factors out of the sum. Returns 0 for a null or zero total.
    """
    value = amount.cast("double")
    total = F.sum(amount).cast("double")
    return coalesce(try_divide(F.sum(value * value), total * total) * 10_000, lit(0.0))


def concentration_band(
    amount: Column,
    moderate_threshold: float = MODERATE_HHI,
    high_threshold: float = HIGH_HHI,
) -> Column:
    """Aggregate amounts into a band by exact `hhi`. Values on a threshold get the lower band."""
    total = F.sum(amount)
    groups = list(
        zip(map(F.sum, _square_as_digit_groups(amount)), _square_as_digit_groups(total))
    )

    def exceeds(threshold: float) -> Column:
        """Return whether ``10,000 * sum(amount^2) > threshold * sum(amount)^2``."""
        numerator, denominator = (Fraction(str(threshold)) / 10_000).as_integer_ratio()
        diffs = array(
            *(
                sum_sq * denominator - total_sq * numerator
                for sum_sq, total_sq in groups
            )
        )
        return (total != 0) & (
            aggregate(diffs, lit(0).cast("decimal(38,0)"), _append_digit_group) > 0
        )

    return (
        when(exceeds(high_threshold), "HIGH CONCENTRATION")
        .when(exceeds(moderate_threshold), "MODERATE CONCENTRATION")
        .otherwise("HEALTHY DIVERSIFICATION")
    )


def _square_as_digit_groups(amount: Column) -> list[Column]:
    """Square an amount in units of 10^-8 dollars; return base-10^10 coefficients, highest first."""
    high = call_function("div", amount.cast("decimal(38,8)"), lit(10**12))
    remainder = (amount.cast("decimal(38,8)") % 10**12).cast("decimal(20,8)")
    middle = call_function("div", remainder, lit(100))
    low = remainder % 100 * 10**8
    a, b, c = (group.cast("decimal(18,0)") for group in (high, middle, low))
    return [a * a, 2 * a * b, 2 * a * c + b * b, 2 * b * c, c * c]


def _append_digit_group(higher: Column, group: Column) -> Column:
    """Append a digit group, clamping `higher` to avoid overflow while keeping the result's sign."""
    bound = Decimal(10**26)
    clamped = greatest(least(higher, lit(bound)), lit(-bound)).cast("decimal(27,0)")
    return (clamped * _DIGIT_GROUP_BASE + group).cast("decimal(38,0)")
