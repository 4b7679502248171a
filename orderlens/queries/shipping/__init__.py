"""Shipping delay and late shipment queries, by destination country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs.report_run import export_shipping
from orderlens.operators import shipping
from orderlens.plans.lineage import checkpoint
from orderlens.queries.support import cast_decimals_to_double, resolve_export_folder
from orderlens.reports import charts
from orderlens.sources.tables import read_order_book


def shipping_delays_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return shipped orders, mean days to ship and late orders per country, and export as CSV."""
    country_summary = checkpoint(
        shipping.summarise_shipping_by_country(_tallies(spark, data_dir))
    )
    export_shipping(resolve_export_folder(spark, out_dir), country_summary)
    return cast_decimals_to_double(country_summary)


def slowest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the longest mean time to ship, as labelled bar chart data."""
    return cast_decimals_to_double(
        charts.build_delay_bar_data(_tallies(spark, data_dir))
    )


def most_late_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the most late shipments."""
    return cast_decimals_to_double(
        shipping.get_top_countries_by_late_count(_tallies(spark, data_dir))
    )


def country_late_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's late rate, with hotspots flagged."""
    return shipping.compute_late_rates(_tallies(spark, data_dir))


def late_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the hotspot countries, highest late rate first."""
    return shipping.find_late_hotspots(_tallies(spark, data_dir))


def rolling_late_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's rolling 28-day late rate, and when it became a hotspot."""
    return shipping.compute_rolling_late_rates(
        read_order_book(spark, data_dir).order_headers
    )


def shipping_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and tail percentiles of days to ship per country and carrier."""
    return shipping.compute_lag_percentiles(
        read_order_book(spark, data_dir).order_headers
    )


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carrier performance per country and the late shipments the best carrier would avoid."""
    return shipping.build_carrier_scorecard(
        read_order_book(spark, data_dir).order_headers
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's daily backlog of open and overdue orders."""
    return shipping.compute_open_order_backlog(
        read_order_book(spark, data_dir).order_headers
    )


def _tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipping.shipping_tallies(read_order_book(spark, data_dir).order_headers)
