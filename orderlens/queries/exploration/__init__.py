"""Exploratory analysis of an order book: schemas, row counts, sample rows and key findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from orderlens.operators.findings import compute_key_findings
from orderlens.plans.joins import union_all
from orderlens.plans.lineage import checkpoint
from orderlens.plans.ranking import with_position
from orderlens.queries.support import resolve_export_folder
from orderlens.reports.exploration import exploration_report
from orderlens.sources.tables import read_order_book, run_sql

CATEGORY_REVENUE_SQL = """
WITH product_totals AS (
    SELECT product_id,
           count(*) AS line_count,
           sum(quantity) AS units,
           sum(unit_price * quantity * (1 - discount)) AS revenue
    FROM order_details
    GROUP BY product_id
)
SELECT category_id,
       sum(line_count) AS line_count,
       sum(units) AS units,
       CAST(sum(revenue) AS DOUBLE) AS total_revenue
FROM product_totals JOIN products USING (product_id)
GROUP BY category_id
"""


def stored_table_sql(
    spark: SparkSession, data_dir: str, sql: str = CATEGORY_REVENUE_SQL
) -> DataFrame:
    """Run ad hoc SQL against the four tables. Defaults to revenue per product category."""
    return run_sql(spark, sql, read_order_book(spark, data_dir).tables())


def exploration_findings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the key findings and write them to a report with each table's schema and size."""
    book = read_order_book(spark, data_dir)
    findings = checkpoint(compute_key_findings(book))
    report = exploration_report(book.tables(), findings)
    resolve_export_folder(spark, out_dir).write_document(
        "exploration_report.md", report
    )
    return findings
