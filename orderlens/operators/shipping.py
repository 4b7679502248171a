"""Shipping delay and late delivery metrics.

Every analysis first aggregates orders by country and day, lag or carrier. Window functions then run
over those counts only, so they are unaffected by skew towards a single country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    inline,
    lag,
    lit,
    row_number,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from orderlens.functions.dates import (
    days_to_ship,
    due_day,
    is_late,
    is_shipped,
    order_day,
    ship_day,
    week_start,
)
from orderlens.functions.ratios import exact_mean, percent, meets_percent_threshold
from orderlens.plans.joins import union_all
from orderlens.plans.lineage import checkpoint
from orderlens.plans.ranking import top_k

# Minimum percentage of late shipments for a country to be flagged as a hotspot.
HOTSPOT_RATE_THRESHOLD = 15


def shipping_tallies(headers: DataFrame) -> DataFrame:
    """Aggregate the shipping reports' base metrics by country. All metrics are additive."""
    return (
        headers.filter(is_shipped())
        .groupBy("ship_country")
        .agg(
            count("*").alias("shipments"),
            count("order_id").alias("total_orders"),
            count(days_to_ship()).alias("timed_shipments"),
            zeroifnull(F.sum(days_to_ship())).alias("total_days"),
            count_if(is_late()).alias("late_shipments"),
        )
    )


def summarise_shipping_by_country(totals: DataFrame) -> DataFrame:
    """Return shipped orders, average days to ship and late shipments per country."""
    mean_days = F.round(exact_mean(col("total_days"), col("timed_shipments")), 2)
    return totals.select(
        "ship_country",
        "total_orders",
        mean_days.alias("avg_days_to_ship"),
        "late_shipments",
    )


def get_slowest_countries(totals: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` countries by average days to ship."""
    order_by = [desc_nulls_last("avg_days_to_ship"), asc_nulls_last("ship_country")]
    return top_k(summarise_shipping_by_country(totals), order_by, n)


def get_top_countries_by_late_count(totals: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` countries by late shipment count (not late rate)."""
    order_by = [desc("late_shipments"), asc_nulls_last("ship_country")]
    return top_k(summarise_shipping_by_country(totals), order_by, n)


def with_late_rate(
    counts: DataFrame,
    late_col: str = "late_shipments",
    total_col: str = "shipments",
    min_rate: float = HOTSPOT_RATE_THRESHOLD,
) -> DataFrame:
    """Add ``late_rate`` and an ``is_hotspot`` flag, computed from two count columns."""
    return counts.select(
        "*",
        percent(col(late_col), col(total_col)).alias("late_rate"),
        meets_percent_threshold(col(late_col), col(total_col), min_rate).alias(
            "is_hotspot"
        ),
    )


def compute_late_rates(
    totals: DataFrame, min_rate: float = HOTSPOT_RATE_THRESHOLD
) -> DataFrame:
    """Compute late orders as a percentage of shipped orders per country."""
    late_orders = col("late_shipments").alias("late_orders")
    counts = totals.select("ship_country", "total_orders", late_orders)
    return with_late_rate(counts, "late_orders", "total_orders", min_rate)


def find_late_hotspots(
    totals: DataFrame, min_rate: float = HOTSPOT_RATE_THRESHOLD
) -> DataFrame:
    """Rank countries with a late rate of at least `min_rate`, highest first, ignoring volume."""
    rank_window = Window.orderBy(desc("late_rate"), asc_nulls_last("ship_country"))
    hotspots = (
        compute_late_rates(totals, min_rate).filter("is_hotspot").drop("is_hotspot")
    )
    return hotspots.select(
        row_number().over(rank_window).cast("bigint").alias("position"), "*"
    )


def build_carrier_scorecard(headers: DataFrame, min_shipments: int = 30) -> DataFrame:
    """Compute shipping time, late rate and freight per country and carrier, with a benchmark.

    ``avoidable_late`` is the number of late shipments in excess of the country's best late rate.
    Only non-null carriers with at least `min_shipments` shipments qualify as the benchmark.
    """
    shipments = col("shipments")
    late_shipments = col("late_shipments")
    routes = (
        headers.filter(is_shipped())
        .groupBy("ship_country", "ship_via")
        .agg(
            count("*").alias("shipments"),
            avg(days_to_ship()).alias("avg_days_to_ship"),
            avg(col("freight").cast("double")).alias("avg_freight"),
            count_if(is_late()).alias("late_shipments"),
        )
        .withColumn("late_rate", percent(late_shipments, shipments))
    )
    is_eligible = col("ship_via").isNotNull() & (shipments >= min_shipments)
    best_rate = F.min(when(is_eligible, routes.late_rate)).over(
        Window.partitionBy("ship_country")
    )
    excess_rate = col("late_rate") - col("best_late_rate")
    avoidable = when(excess_rate < 0, 0.0).otherwise(excess_rate * shipments / 100)
    return routes.withColumn("best_late_rate", best_rate).withColumn(
        "avoidable_late", avoidable
    )


def count_weekly_shipments(headers: DataFrame) -> DataFrame:
    """Count ``shipments`` and ``late_shipments`` per country and week. Supports streaming input."""
    return _count_shipments_by_period(
        headers, week_start(ship_day()).alias("week_start")
    )


def compute_rolling_late_rates(
    headers: DataFrame, days: int = 28, min_rate: float = HOTSPOT_RATE_THRESHOLD
) -> DataFrame:
    """Compute each country's late rate over the trailing `days` and flag new hotspots."""
    country_window = Window.partitionBy("ship_country").orderBy(unix_date("ship_day"))
    rolling_window = country_window.rangeBetween(1 - days, 0)
    counts = _count_shipments_by_period(
        headers, ship_day().alias("ship_day")
    ).withColumns(
        {
            name: F.sum(name).over(rolling_window)
            for name in ("shipments", "late_shipments")
        }
    )
    was_hotspot = lag("is_hotspot", default=False).over(country_window)
    rates = with_late_rate(counts, min_rate=min_rate)
    return rates.withColumn("is_new_hotspot", col("is_hotspot") & ~was_hotspot)


def compute_lag_percentiles(
    headers: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of days to ship per country and carrier."""
    keys = ["ship_country", "ship_via"]
    histogram = (
        headers.filter(is_shipped() & col("order_date").isNotNull())
        .groupBy(*keys, days_to_ship().alias("days"))
        .count()
    )
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(window.orderBy("days")),
            "total": F.sum("count").over(window),
        }
    )

    def nearest_rank_percentile(p: int) -> Column:
        reaches_percentile = col("up_to") * 100 >= col("total") * p
        return F.min(when(reaches_percentile, col("days"))).alias(f"p{p}_days")

    return cumulative.groupBy(*keys).agg(
        F.sum("count").alias("shipments"),
        *map(nearest_rank_percentile, percentiles),
        F.max("days").alias("max_days"),
    )


def compute_open_order_backlog(headers: DataFrame) -> DataFrame:
    """Count open and overdue orders per country for every date on which any order was placed.

    Each order contributes +1 on the day it opens or becomes overdue and -1 on the day it ships.
    The backlog is the running sum of these deltas, regardless of how long orders stay open.
    """
    deltas = checkpoint(
        _compute_backlog_deltas(headers.filter(col("order_date").isNotNull()))
    )
    order_days = deltas.filter("is_order_day").agg(collect_set("backlog_day")).scalar()
    countries = deltas.select("ship_country").distinct().withColumn("days", order_days)
    date_spine = countries.select(
        "ship_country",
        explode("days").alias("backlog_day"),
        lit(True).alias("is_reported"),
    )
    running_window = Window.partitionBy("ship_country").orderBy("backlog_day")
    backlog = {
        name: F.sum(name).over(running_window)
        for name in ("open_orders", "overdue_orders")
    }
    return (
        union_all([deltas, date_spine])
        .withColumns(backlog)
        .filter("is_reported")
        .select("ship_country", "backlog_day", *backlog)
        .fillna(0)
    )


def _compute_backlog_deltas(dated_orders: DataFrame) -> DataFrame:
    """Compute the daily net change in open and overdue orders per country."""
    overdue_from = when(
        due_day().isNotNull(), greatest(date_add(due_day(), 1), order_day())
    )

    def is_open_on(day: Column) -> Column:
        return (day.isNotNull() & (~is_shipped() | (ship_day() > day))).cast("int")

    def build_delta(day: Column, opened: Column, overdue: Column) -> Column:
        return struct(
            day.alias("backlog_day"), opened.alias("opened"), overdue.alias("overdue")
        )

    open_delta = is_open_on(order_day())
    overdue_delta = is_open_on(overdue_from)
    order_deltas = array(
        build_delta(order_day(), open_delta, lit(0)),
        build_delta(overdue_from, lit(0), overdue_delta),
        build_delta(ship_day(), -open_delta, -overdue_delta),
    )
    return (
        dated_orders.select(
            "ship_country", order_day().alias("placed"), inline(order_deltas)
        )
        .dropna(subset="backlog_day")
        .groupBy("ship_country", "backlog_day")
        .agg(
            F.sum("opened").alias("open_orders"),
            F.sum("overdue").alias("overdue_orders"),
            bool_or(col("backlog_day") == col("placed")).alias("is_order_day"),
        )
    )


def _count_shipments_by_period(headers: DataFrame, period: Column) -> DataFrame:
    return (
        headers.filter(is_shipped())
        .groupBy("ship_country", period)
        .agg(count("*").alias("shipments"), count_if(is_late()).alias("late_shipments"))
    )
