"""Export the three small reports as single files that open in an editor or spreadsheet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
)

from orderlens.jobs import report_run
from orderlens.model import OrderBook
from orderlens.operators.concentration import account_spend
from orderlens.operators.products import product_revenue
from orderlens.operators.shipping import summarise_shipping_by_country, shipping_tallies
from orderlens.plans.concurrency import map_concurrently
from orderlens.plans.joins import union_all
from orderlens.plans.lineage import checkpoint
from orderlens.reports.charts import build_product_bar_data
from orderlens.reports.risk_briefing import DATA_LINE_PATTERN, build_risk_lines
from orderlens.sources.exports import ExportFolder
from orderlens.sources.paths import child_path


def publish_report_files(book: OrderBook, folder: ExportFolder) -> None:
    """Write the top products, shipping delays and risk briefing, overwriting existing files."""
    book.check()
    analyses = [
        account_spend(book),
        product_revenue(book),
        shipping_tallies(book.order_headers),
    ]
    accounts, products, shipping = map_concurrently(
        book.products.sparkSession, checkpoint, analyses
    )
    report_run.export_top_products(folder, build_product_bar_data(products))
    report_run.export_shipping(folder, summarise_shipping_by_country(shipping))
    report_run.export_risk_briefing(
        folder, checkpoint(build_risk_lines(accounts, products, shipping))
    )


def read_published_records(spark: SparkSession, folder: ExportFolder) -> DataFrame:
    """Read the three reports' records as ``file_name``, ``position``, ``entry`` and ``value``."""

    def read_csv(
        name: str, headers: Mapping[str, str], entry_col: str, value_col: str
    ) -> DataFrame:
        schema = ", ".join(f"`{header}` string" for header in headers.values())
        # A multiline CSV file is read by a single task, so row order is preserved.
        return folder.read_csv(spark, name, schema).select(
            lit(f"{name}.csv").alias("file_name"),
            (monotonically_increasing_id() + 1).alias("position"),
            col(headers[entry_col]).alias("entry"),
            col(headers[value_col]).cast("double").alias("value"),
        )

    briefing = spark.read.text(
        child_path(folder.path, report_run.BRIEFING_FILE), wholetext=True
    )
    lines = briefing.select(
        posexplode(regexp_extract_all("value", lit(DATA_LINE_PATTERN)))
    )
    products_export = (report_run.PRODUCTS_EXPORT, report_run.PRODUCT_HEADERS)
    shipping_export = (report_run.SHIPPING_EXPORT, report_run.SHIPPING_HEADERS)
    return union_all(
        [
            read_csv(*products_export, "product_name", "total_revenue"),
            read_csv(*shipping_export, "ship_country", "avg_days_to_ship"),
            lines.select(
                lit(report_run.BRIEFING_FILE).alias("file_name"),
                (col("pos") + 1).cast("bigint").alias("position"),
                col("col").alias("entry"),
            ),
        ]
    )
