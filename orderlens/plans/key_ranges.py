"""Compact range predicates over any number of keys, for Parquet data skipping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, shiftright

MAX_RANGES = 64

_BIT_SHIFTS = range(0, 64, 4)


def build_key_range_filter(
    keys_df: DataFrame, key: str, max_ranges: int = MAX_RANGES
) -> Column:
    """Build a predicate matching every integer `key` in `keys_df`, with few false positives.

    Keys are bucketed by the longest bit prefix that yields at most about `max_ranges` buckets. An
    outlier, such as one old key among new ones, gets its own range instead of widening another.
    """
    counts = keys_df.agg(
        *(approx_count_distinct(shiftright(key, n), 0.2) for n in _BIT_SHIFTS)
    )
    valid_shifts = [
        shift
        for shift, count in zip(_BIT_SHIFTS, counts.first())
        if count <= max_ranges
    ]
    buckets = keys_df.groupBy(
        shiftright(key, min(valid_shifts, default=_BIT_SHIFTS[-1]))
    )
    bounds = buckets.agg(F.min(key), F.max(key)).dropna().collect()
    predicates = [col(key).between(low, high) for _, low, high in bounds] or [
        lit(False)
    ]
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0]
