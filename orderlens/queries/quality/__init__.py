"""Data quality checks: key integrity, row validation and inconsistent company names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs.validate import validate_orders
from orderlens.operators import identity, quality, revenue
from orderlens.queries.support import cast_decimals_to_double, resolve_export_folder
from orderlens.sources.tables import read_order_book


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the three foreign key relationships for null, orphaned, duplicate and unused keys."""
    return quality.audit_key_integrity(read_order_book(spark, data_dir))


def order_row_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split orders and order lines into valid and quarantined rows, and count each outcome."""
    return validate_orders(
        read_order_book(spark, data_dir), resolve_export_folder(spark, out_dir)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile customer and product revenue by classifying order lines by join match status."""
    return cast_decimals_to_double(
        revenue.reconcile_revenue(read_order_book(spark, data_dir))
    )


def account_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company names that are shared by multiple ids or have multiple spellings."""
    return identity.find_name_variants(read_order_book(spark, data_dir).customers)
