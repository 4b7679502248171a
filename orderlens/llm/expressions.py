"""Helpers for building native Spark SQL plans without Python UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, expr, get, lit, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once per row.

    A plain column is not enough: the optimizer may inline it into a lambda that runs per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal of 64-bit integers."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )


def range_index(value: Column, bounds: Column, num_bounds: int) -> Column:
    """Count the ascending `bounds` less than or equal to `value`, using binary search."""
    strides = long_array(
        1 << power for power in reversed(range(num_bounds.bit_length()))
    )

    def advance(index: Column, stride: Column) -> Column:
        next_index = (index + stride).cast("int")
        return when(get(bounds, next_index - 1) <= value, next_index).otherwise(index)

    return aggregate(strides, lit(0), advance)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with the columns of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
