"""Entry points that run the streaming jobs over all currently available data in a folder.

When rerun with the same ``out_dir``, each job reads only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.model import (
    ORDER_DETAILS_SCHEMA,
    ORDER_HEADERS_SCHEMA,
    ORDER_UPDATES_SCHEMA,
)
from orderlens.queries.support import cast_decimals_to_double, resolve_output_dir
from orderlens.sources.csv_lines import SOURCE_LINES_SCHEMA, extract_folder_headers
from orderlens.sources.tables import read_order_book, read_table, stream_table
from orderlens.streaming.account_metrics import AccountMetrics
from orderlens.streaming.file_ingest import FileIngest
from orderlens.streaming.monitors import ProductRevenue, WeeklyLateRates
from orderlens.streaming.order_feed import OrderUpserts, OverdueOrders


def stream_file_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest source lines incrementally; return each file's loaded, rejected and missing counts."""
    # Safe to collect: there is only one header per target table.
    headers = dict(
        extract_folder_headers(read_table(spark, data_dir, "source_lines")).collect()
    )
    job = FileIngest(spark, resolve_output_dir(spark, out_dir), headers)
    return job.catch_up(
        stream_table(spark, data_dir, "source_lines", SOURCE_LINES_SCHEMA)
    )


def stream_order_upserts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert orders from the change feed and return the latest state of each."""
    job = OrderUpserts(spark, resolve_output_dir(spark, out_dir))
    return job.catch_up(
        stream_table(spark, data_dir, "order_updates", ORDER_UPDATES_SCHEMA)
    )


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the orders in the change feed that passed their deadline without shipping."""
    job = OverdueOrders(spark, resolve_output_dir(spark, out_dir))
    return job.catch_up(
        stream_table(spark, data_dir, "order_updates", ORDER_UPDATES_SCHEMA)
    )


def stream_product_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return running revenue totals per product, with dominant products flagged."""
    job = ProductRevenue(
        spark,
        resolve_output_dir(spark, out_dir),
        read_order_book(spark, data_dir).products,
    )
    details = stream_table(spark, data_dir, "order_details", ORDER_DETAILS_SCHEMA)
    return cast_decimals_to_double(job.catch_up(details))


def stream_weekly_late_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return late shipments per country and week, with hotspot weeks flagged."""
    job = WeeklyLateRates(spark, resolve_output_dir(spark, out_dir))
    return job.catch_up(
        stream_table(spark, data_dir, "order_headers", ORDER_HEADERS_SCHEMA)
    )


def stream_account_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each account's recency, frequency and spend from the order header and line streams."""
    job = AccountMetrics(
        spark,
        resolve_output_dir(spark, out_dir),
        read_order_book(spark, data_dir).customers,
    )
    headers = stream_table(spark, data_dir, "order_headers", ORDER_HEADERS_SCHEMA)
    details = stream_table(spark, data_dir, "order_details", ORDER_DETAILS_SCHEMA)
    return cast_decimals_to_double(job.catch_up(headers, details))
