"""Key findings for an order book: top product, top account and worst shipping performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from orderlens.model import OrderBook
from orderlens.operators.accounts import single_account, wallet_shares
from orderlens.operators.products import product_revenue, compute_revenue_gaps
from orderlens.operators.sales import account_totals
from orderlens.operators.shipping import summarise_shipping_by_country, shipping_tallies
from orderlens.plans.joins import union_all
from orderlens.plans.lineage import checkpoint


def compute_key_findings(book: OrderBook) -> DataFrame:
    """Return a (``finding``, ``subject``, ``value``) row per finding, omitting any without data."""
    top_product = compute_revenue_gaps(product_revenue(book).dropna(), n=1)
    top_account = checkpoint(
        _get_top_row(account_totals(book), "company_name", "revenue")
    )
    account_name = top_account.agg(F.max("company_name")).first()[0]
    # Take the top two products, since at most one can have a null name.
    account_products = wallet_shares(single_account(book, account_name), n=2)
    top_account_product = _get_top_row(account_products, "product_name", "total_spent")
    shipping_stats = summarise_shipping_by_country(shipping_tallies(book.order_headers))
    slowest_country = _get_top_row(shipping_stats, "ship_country", "avg_days_to_ship")
    most_late_country = _get_top_row(shipping_stats, "ship_country", "late_shipments")
    findings = [
        ("top_product", top_product, "product_name", "total_revenue"),
        ("top_product_lead", top_product.dropna(), "product_name", "gap_to_next"),
        ("top_account", top_account, "company_name", "revenue"),
        ("top_account_orders", top_account, "company_name", "orders"),
        ("top_account_product", top_account_product, "product_name", "wallet_share"),
        ("slowest_country", slowest_country, "ship_country", "avg_days_to_ship"),
        ("most_late_country", most_late_country, "ship_country", "late_shipments"),
    ]
    return union_all(
        df.select(
            lit(finding).alias("finding"),
            col(subject_col).alias("subject"),
            col(value_col).cast("double").alias("value"),
        )
        for finding, df, subject_col, value_col in findings
    )


def _get_top_row(df: DataFrame, name_col: str, metric_col: str) -> DataFrame:
    return (
        df.dropna(subset=[name_col, metric_col])
        .orderBy(desc(metric_col), name_col)
        .limit(1)
    )
