"""Reporting job: write three CSV datasets, two Markdown reports and four chart datasets."""

from __future__ import annotations

import operator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first

from orderlens.functions.labels import format_exact_number
from orderlens.model import OrderBook
from orderlens.operators import rfm
from orderlens.operators.products import product_revenue
from orderlens.operators.shipping import summarise_shipping_by_country, shipping_tallies
from orderlens.plans.concurrency import map_concurrently
from orderlens.plans.lineage import checkpoint
from orderlens.plans.literals import create_literal_df
from orderlens.reports import charts
from orderlens.reports.risk_briefing import render_risk_briefing, build_risk_lines
from orderlens.reports.rosters import render_markdown_roster
from orderlens.sources.exports import ExportFolder

# These artifacts stay small regardless of input size, so each is written as a single file.
PRODUCTS_EXPORT = "top_products_revenue"
SHIPPING_EXPORT = "shipping_delays_by_country"
BRIEFING_FILE = "executive_risk_summary.md"

# CSV header overrides, keyed by column name.
SEGMENT_HEADERS = {"company_name": "companyName"}
PRODUCT_HEADERS = {"product_name": "Product Name", "total_revenue": "Total Revenue"}
SHIPPING_HEADERS = {
    "ship_country": "Ship Country",
    "total_orders": "Total Orders",
    "avg_days_to_ship": "Avg Days to Ship",
    "late_shipments": "Late Shipments",
}


class ReportRun(NamedTuple):
    """A run's output manifest (``artifact``, ``format``, ``row_count``) and its RFM segments."""

    artifacts: DataFrame
    segments: DataFrame


def export_segments(folder: ExportFolder, segments: DataFrame) -> int:
    """Write all scored accounts as CSV, least recently active first."""
    ordered = segments.orderBy(
        desc_nulls_first("recency"), asc_nulls_last("company_name")
    )
    return folder.write_csv("rfm_customer_segments", ordered, SEGMENT_HEADERS)


def export_top_products(folder: ExportFolder, bars: DataFrame) -> int:
    """Write the top products by revenue as CSV, in rank order."""
    revenue = format_exact_number(col("total_revenue")).alias("total_revenue")
    ordered = bars.orderBy("position").select("product_name", revenue)
    return folder.for_short_exports().write_csv(
        PRODUCTS_EXPORT, ordered, PRODUCT_HEADERS
    )


def export_product_chart(folder: ExportFolder, bars: DataFrame) -> int:
    """Write the bar chart data for the top products as Parquet."""
    return folder.write_parquet("top_products_chart", bars)


def export_shipping(folder: ExportFolder, countries: DataFrame) -> int:
    """Write per-country shipping metrics as CSV, slowest first."""
    sort_keys = [desc_nulls_first("avg_days_to_ship"), asc_nulls_last("ship_country")]
    ordered = countries.orderBy(sort_keys)
    return folder.for_short_exports().write_csv(
        SHIPPING_EXPORT, ordered, SHIPPING_HEADERS
    )


def export_roster(folder: ExportFolder, roster: DataFrame) -> int:
    """Write the Markdown customer roster."""
    return folder.write_document("customer_roster_report.md", roster)


def export_risk_briefing(folder: ExportFolder, lines: DataFrame) -> int:
    """Render the Markdown risk briefing from its data lines and write it."""
    return folder.for_short_exports().write_document(
        BRIEFING_FILE, render_risk_briefing(lines)
    )


def run_reports(book: OrderBook, folder: ExportFolder) -> ReportRun:
    """Write all nine artifacts, overwriting the previous run's output.

    The tables are validated and three shared aggregates are checkpointed before anything is
    overwritten, so invalid input leaves the existing reports intact. All failures propagate.
    """
    book.check()
    spark = book.order_headers.sparkSession
    segments, products, shipping = map_concurrently(
        spark,
        lambda analysis: checkpoint(analysis(book)),
        [
            rfm.rfm_segments,
            product_revenue,
            lambda book: shipping_tallies(book.order_headers),
        ],
    )
    top_products = charts.build_product_bar_data(products)

    def write_roster() -> int:
        return export_roster(folder, render_markdown_roster(segments))

    def write_briefing() -> int:
        return export_risk_briefing(
            folder, checkpoint(build_risk_lines(segments, products, shipping))
        )

    def build_chart_export(name: str, df: DataFrame) -> tuple:
        return name, "chart", partial(folder.write_parquet, name, df)

    shipping_by_country = summarise_shipping_by_country(shipping)
    names, formats, writers = zip(
        ("rfm_customer_segments", "csv", partial(export_segments, folder, segments)),
        (PRODUCTS_EXPORT, "csv", partial(export_top_products, folder, top_products)),
        (SHIPPING_EXPORT, "csv", partial(export_shipping, folder, shipping_by_country)),
        ("customer_roster_report", "markdown", write_roster),
        ("executive_risk_summary", "markdown", write_briefing),
        build_chart_export(
            "customer_segmentation_map", charts.build_rfm_scatter_data(segments)
        ),
        build_chart_export(
            "segment_behavior_profiles", charts.build_segment_heatmap_data(segments)
        ),
        (
            "top_products_chart",
            "chart",
            partial(export_product_chart, folder, top_products),
        ),
        build_chart_export(
            "shipping_latency_delays", charts.build_delay_bar_data(shipping)
        ),
    )
    row_counts = map_concurrently(spark, operator.call, writers)
    schema = "artifact string, format string, row_count bigint"
    return ReportRun(
        create_literal_df(spark, zip(names, formats, row_counts), schema), segments
    )
