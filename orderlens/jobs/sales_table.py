"""Denormalised sales table: one row per order line, with order, customer and product attributes.

The reports use a plain join, which can drop or duplicate lines. This table preserves the order
line grain, so its totals always reconcile with the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count

from orderlens.functions.money import line_revenue, revenue_of_lines
from orderlens.model import OrderBook
from orderlens.plans.joins import join_null_safe
from orderlens.plans.ranking import top_k_per_group
from orderlens.sources.stored_table import StoredTable

TABLE_NAME = "sales"

# Lookup tables as (table name, join key, columns to add).
LOOKUPS = (
    (
        "order_headers",
        "order_id",
        ("customer_id", "order_date", "shipped_date", "ship_country"),
    ),
    ("customers", "customer_id", ("company_name",)),
    ("products", "product_id", ("product_name", "category_id")),
)


class ReconciliationError(RuntimeError):
    """The new sales table's totals don't match the order lines. The existing table is kept."""


def sales_lines(book: OrderBook) -> DataFrame:
    """Return one enriched row per order line, with nulls for unmatched lookups.

    Lookup tables are deduplicated on the join key, keeping the first row when sorted by the lookup
    columns in ascending order, nulls last.
    """
    revenue = line_revenue().alias("revenue")
    sales = book.order_details.select("order_id", "product_id", "quantity", revenue)
    for table_name, key, columns in LOOKUPS:
        lookup = book.table(table_name).select(key, *columns).dropna(subset=key)
        deduplicated = top_k_per_group(
            lookup, [key], list(map(asc_nulls_last, columns)), 1
        )
        sales = join_null_safe(sales, deduplicated.drop("position"), [key], "left")
    return sales


def build_sales_table(book: OrderBook, folder: str) -> DataFrame:
    """Overwrite the sales table after reconciling row count and revenue, then read it back."""
    expected = book.order_details.agg(count("*"), revenue_of_lines()).first()

    def reconcile(written: DataFrame) -> None:
        actual = written.agg(count("*"), F.sum("revenue")).first()
        if actual != expected:
            raise ReconciliationError(
                f"Lines and revenue are {actual[:]} instead of {expected[:]}"
            )

    table = StoredTable(book.order_details.sparkSession, folder, TABLE_NAME)
    table.replace(sales_lines(book), check=reconcile)
    return table.read()
