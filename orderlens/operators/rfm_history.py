"""Point-in-time RFM segment snapshots, all computed in one pass over the orders."""

from __future__ import annotations

import datetime
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    inline,
    lead,
    lit,
    struct,
    when,
)

from orderlens.functions.dates import latest_order_day, order_day, quarter_end
from orderlens.model import OrderBook
from orderlens.operators import rfm
from orderlens.operators.sales import (
    aggregate_account_sales,
    build_customer_order_sales,
    roll_up_sales,
)


def build_segment_snapshots(
    book: OrderBook, period: Column, snapshot_periods: Collection | None = None
) -> DataFrame:
    """Compute the segments at the end of each ``period`` from the orders up to and including it.

    `period` must be a low-cardinality expression over order headers that increases with time, such
    as a calendar unit; rows where it is null are excluded. If `snapshot_periods` is given, only
    those snapshots are built.
    """
    headers = book.order_headers.withColumn("period", period).filter(
        col("period").isNotNull()
    )
    reference_dates = headers.groupBy("period").agg(F.max(order_day()).alias("anchor"))
    if snapshot_periods is not None:
        reference_dates = reference_dates.filter(
            col("period").isin(list(snapshot_periods))
        )
    calendar = reference_dates.agg(collect_list(struct("period", "anchor"))).scalar()

    # Forward-fill an account's totals from each period with orders until the next such period.
    def is_in_validity_range(snapshot: Column) -> Column:
        is_expired = coalesce(snapshot.period >= col("until"), lit(False))
        return (snapshot.period >= col("since")) & ~is_expired

    running_totals = _compute_running_totals(
        book.replace(order_headers=headers)
    ).withColumn("calendar", calendar)
    snapshots = running_totals.select(
        "*", inline(F.filter("calendar", is_in_validity_range))
    )
    return rfm.segment(
        rfm.score(
            rfm.compute_rfm_metrics(snapshots, col("anchor"), ["period"]), ["period"]
        )
    )


def compute_quarterly_segments(
    book: OrderBook, quarter_ends: Collection[datetime.date] | None = None
) -> DataFrame:
    """Compute account scores and segments at every ``quarter_end``, or only at `quarter_ends`."""
    snapshots = build_segment_snapshots(book, quarter_end(order_day()), quarter_ends)
    return snapshots.withColumnRenamed("period", "quarter_end")


def compute_segment_migration(book: OrderBook, lookback_days: int = 90) -> DataFrame:
    """Return the account count and spend per segment transition over the last `lookback_days`."""
    is_baseline = order_day() <= date_sub(
        latest_order_day(book.order_headers), lookback_days
    )
    snapshots = build_segment_snapshots(book, when(is_baseline, 0).otherwise(1))

    def get_period_value(period: int, column: str) -> Column:
        return F.max(when(col("period") == period, col(column)))

    transitions = snapshots.groupBy("company_name").agg(
        coalesce(get_period_value(0, "segment"), lit("Absent")).alias("from_segment"),
        get_period_value(1, "segment").alias("to_segment"),
        get_period_value(1, "monetary").alias("monetary"),
    )
    return transitions.groupBy("from_segment", "to_segment").agg(
        count("*").alias("accounts"), F.sum("monetary").alias("current_spend")
    )


def _compute_running_totals(book: OrderBook) -> DataFrame:
    """Compute cumulative account totals, valid from ``since`` until ``until`` (exclusive)."""
    account_sales = aggregate_account_sales(
        build_customer_order_sales(book, "period"), book.customers, "period"
    )
    # An order with headers in multiple periods is counted only in the earliest one.
    first_period = F.min("period").over(
        Window.partitionBy("company_name", "split_order_id")
    )
    is_first_occurrence = col("split_order_id").isNotNull() & (
        col("period") == first_period
    )
    period_totals = (
        roll_up_sales(account_sales, "company_name", "period")
        .withColumn("orders", col("orders") + is_first_occurrence.cast("bigint"))
        .groupBy("company_name", "period")
        .agg(
            F.max("last_order_day").alias("last_order_day"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    account_window = Window.partitionBy("company_name").orderBy("period")
    return period_totals.select(
        "company_name",
        col("period").alias("since"),
        lead("period").over(account_window).alias("until"),
        F.max("last_order_day").over(account_window).alias("last_order_day"),
        F.sum("orders").over(account_window).alias("orders"),
        F.sum("revenue").over(account_window).alias("revenue"),
    )
