"""Sales queries: product and account rankings, and revenue over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs.report_run import export_product_chart, export_top_products
from orderlens.jobs.sales_table import build_sales_table
from orderlens.operators import products, revenue
from orderlens.plans.lineage import checkpoint
from orderlens.queries.support import (
    cast_decimals_to_double,
    resolve_export_folder,
    resolve_output_dir,
)
from orderlens.reports import charts
from orderlens.sources.tables import read_order_book


def top_products_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the top ten products by revenue, and export them as CSV and bar chart data."""
    product_revenue = products.product_revenue(read_order_book(spark, data_dir))
    bar_data = checkpoint(charts.build_product_bar_data(product_revenue))
    folder = resolve_export_folder(spark, out_dir)
    export_top_products(folder, bar_data)
    export_product_chart(folder, bar_data)
    return cast_decimals_to_double(bar_data)


def product_revenue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products, each with its revenue gap to the next-ranked product."""
    product_revenue = products.product_revenue(read_order_book(spark, data_dir))
    return cast_decimals_to_double(products.compute_revenue_gaps(product_revenue))


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten products with their rank in the previous month."""
    return cast_decimals_to_double(
        products.get_monthly_top_products(read_order_book(spark, data_dir))
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders and revenue, before and after discount, by country, year and month."""
    book = read_order_book(spark, data_dir)
    return cast_decimals_to_double(
        revenue.compute_revenue_rollup(book.order_headers, book.order_details)
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down year-over-year revenue change by new, expanded, contracted and churned accounts."""
    return cast_decimals_to_double(
        revenue.compute_revenue_bridge(read_order_book(spark, data_dir))
    )


def sales_table_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return exactly one row per order line, joined to its order, account and product."""
    book = read_order_book(spark, data_dir)
    return cast_decimals_to_double(
        build_sales_table(book, resolve_output_dir(spark, out_dir))
    )
