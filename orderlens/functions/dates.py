"""Date expressions for order headers. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    datediff,
    last_day,
    lit,
    trunc,
)


def order_day() -> Column:
    """Return the date the order was placed."""
    return col("order_date").cast("date")


def ship_day() -> Column:
    """Return the date the order shipped."""
    return col("shipped_date").cast("date")


def due_day() -> Column:
    """Return the order's due date."""
    return col("required_date").cast("date")


def is_shipped() -> Column:
    """Return whether the order has shipped."""
    return col("shipped_date").isNotNull()


def is_late() -> Column:
    """Return whether the ship timestamp is strictly after the deadline; false if either is null."""
    return coalesce(col("shipped_date") > col("required_date"), lit(False))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of calendar days from `start` to `end`."""
    return datediff(end, start).cast("bigint")


def days_to_ship() -> Column:
    """Return calendar days from order to shipment; negative if shipment precedes the order."""
    return days_between(order_day(), ship_day())


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing `day`."""
    return trunc(day, "week")


def month_start(day: Column) -> Column:
    """Return the first day of the month containing `day`."""
    return trunc(day, "month")


def quarter_end(day: Column) -> Column:
    """Return the last day of the calendar quarter containing `day`."""
    return last_day(add_months(trunc(day, "quarter"), 2))


def latest_order_day(headers: DataFrame) -> Column:
    """Return the latest order date as a scalar subquery. All reports use it as their as-of date."""
    return headers.agg(F.max("order_date").cast("date")).scalar()


def with_order_month(headers: DataFrame) -> DataFrame:
    """Drop headers with a null order date and add ``month``, the first day of the order month."""
    dated_headers = headers.filter(col("order_date").isNotNull())
    return dated_headers.withColumn("month", month_start(order_day()))
