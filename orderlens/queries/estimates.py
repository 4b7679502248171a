"""Approximate scores, counts and quantiles with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import estimates
from orderlens.operators.rfm import rfm_base
from orderlens.queries.support import cast_decimals_to_double, resolve_export_folder
from orderlens.sources.tables import read_order_book


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores and segments from approximate quintiles. Ties get the same score."""
    return cast_decimals_to_double(
        estimates.compute_approx_rfm_scores(rfm_base(read_order_book(spark, data_dir)))
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a customer sketch per country and month, then estimate every subtotal from them."""
    export_folder = resolve_export_folder(spark, out_dir)
    sketches = estimates.customer_sketches(
        read_order_book(spark, data_dir).order_headers
    )
    export_folder.write_parquet("customer_sketches", sketches)
    return estimates.active_customers(
        export_folder.read_parquet(spark, "customer_sketches")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and upper-tail order value quantiles per destination country."""
    book = read_order_book(spark, data_dir)
    return estimates.estimate_order_value_quantiles(
        book.order_headers, book.order_details
    )


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products in the order lines, using memory independent of cardinality."""
    return estimates.find_heavy_hitter_products(
        read_order_book(spark, data_dir).order_details
    )
