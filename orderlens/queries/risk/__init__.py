"""Revenue concentration and loss exposure queries, and the related reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs.report_files import publish_report_files, read_published_records
from orderlens.jobs.report_run import export_risk_briefing, run_reports
from orderlens.model import OrderBook
from orderlens.operators import concentration, identity
from orderlens.operators.products import compute_stockout_exposure, product_revenue
from orderlens.operators.shipping import shipping_tallies
from orderlens.plans.lineage import checkpoint
from orderlens.queries.support import cast_decimals_to_double, resolve_export_folder
from orderlens.reports.risk_briefing import build_risk_lines
from orderlens.sources.tables import read_order_book


def full_report_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all datasets, reports and chart data, and return each artifact's row count."""
    return run_reports(
        read_order_book(spark, data_dir), resolve_export_folder(spark, out_dir)
    ).artifacts


def report_files_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the briefing, top products and country delays as files, and read them back."""
    folder = resolve_export_folder(spark, out_dir)
    publish_report_files(read_order_book(spark, data_dir), folder)
    return read_published_records(spark, folder)


def customer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's percentage of total customer spend."""
    spend = checkpoint(concentration.account_spend(read_order_book(spark, data_dir)))
    return cast_decimals_to_double(concentration.with_shares(spend, "monetary"))


def product_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold product's revenue and its percentage of total product revenue."""
    revenue = checkpoint(product_revenue(read_order_book(spark, data_dir)))
    return cast_decimals_to_double(concentration.with_shares(revenue, "total_revenue"))


def concentration_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Herfindahl-Hirschman index and its band for accounts and for products."""
    book = read_order_book(spark, data_dir)
    spend = concentration.account_spend(book)
    dimensions = concentration.revenue_dimensions(spend, product_revenue(book))
    return concentration.concentration_bands(dimensions)


def revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by spend, with their cumulative share for Pareto analysis."""
    spend = concentration.account_spend(read_order_book(spark, data_dir))
    return cast_decimals_to_double(concentration.revenue_pareto(spend))


def trailing_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer concentration over a trailing twelve-month window."""
    return cast_decimals_to_double(
        concentration.trailing_concentration(read_order_book(spark, data_dir))
    )


def country_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, customer concentration and late shipping metrics per destination country."""
    return cast_decimals_to_double(
        concentration.country_risk_scorecard(read_order_book(spark, data_dir))
    )


def product_buyer_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each product's dependency on its largest buyer."""
    return cast_decimals_to_double(
        concentration.product_buyer_dependency(read_order_book(spark, data_dir))
    )


def whale_loss_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue each product category would lose if a dominant account churned."""
    return cast_decimals_to_double(
        concentration.dominant_account_loss_impact(read_order_book(spark, data_dir))
    )


def product_outage_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each product, the total revenue of the orders that a stockout would delay."""
    return cast_decimals_to_double(
        compute_stockout_exposure(read_order_book(spark, data_dir).order_details)
    )


def account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link customer ids into corporate groups to show their combined revenue."""
    return cast_decimals_to_double(
        identity.summarise_account_groups(read_order_book(spark, data_dir))
    )
