"""Segment membership and behaviour reports. `segments` is the output of `rfm.rfm_segments`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when

from orderlens.functions.dates import is_late, is_shipped, ship_day
from orderlens.functions.labels import text
from orderlens.functions.money import multiply_amount
from orderlens.functions.ratios import exact_mean
from orderlens.model import OrderBook
from orderlens.operators import rfm
from orderlens.operators.products import leading_products
from orderlens.operators.sales import (
    count_occurrences,
    aggregate_order_totals,
    aggregate_purchases,
)
from orderlens.plans.joins import broadcast_if_small, join_null_safe
from orderlens.plans.lineage import checkpoint


def rfm_code() -> Column:
    """Format a row's three scores as a string, such as ``R:4 F:5 M:4``."""
    return text("R:", col("r_score"), " F:", col("f_score"), " M:", col("m_score"))


def count_customers_by_segment(segments: DataFrame) -> DataFrame:
    """Count the ``customers`` in each non-empty segment."""
    return segments.groupBy("segment").agg(count("*").alias("customers"))


def compute_segment_profile(segments: DataFrame) -> DataFrame:
    """Return ``avg_recency``, ``avg_frequency`` and ``avg_monetary`` by segment, ignoring nulls."""
    means = (
        exact_mean(F.sum(name), count(name)).alias(f"avg_{name}")
        for name in rfm.METRIC_COLUMNS
    )
    return segments.groupBy("segment").agg(*means)


def segment_roster(segments: DataFrame) -> DataFrame:
    """List every account with its segment's size, sorted by segment and then by spend."""
    segment_sizes = count_customers_by_segment(segments).withColumnRenamed(
        "customers", "segment_size"
    )
    # Safe to broadcast: at most one row per segment rule.
    return (
        segments.join(broadcast(segment_sizes), "segment")
        .select(
            "segment",
            "segment_size",
            "company_name",
            "monetary",
            rfm_code().alias("rfm_code"),
        )
        .orderBy("segment", *rfm.spend_sort_order())
    )


def get_segment_top_products(
    book: OrderBook, segments: DataFrame, n: int = 10
) -> DataFrame:
    """Return each segment's top `n` products by revenue, with buyer counts and revenue share.

    Ranking needs only segment-level revenue, so distinct buyers are counted for top products only.
    """
    customers = book.customers.select("customer_id", "company_name")
    labels = segments.select("company_name", "segment")
    book = book.replace(
        customers=checkpoint(join_null_safe(customers, labels, ["company_name"]))
    )
    purchases = aggregate_purchases(book, ["segment"], ["product_name"], pooled=True)
    top_products = checkpoint(leading_products(purchases, "segment", n))
    # Safe to broadcast: at most `n` rows per segment rule.
    products = join_null_safe(
        book.products, broadcast(top_products), ["product_name"], "left_semi"
    )
    buyer_counts = _count_buyers(book.replace(products=products))
    return join_null_safe(
        top_products, buyer_counts, ["segment", "product_name"]
    ).select(
        "segment",
        "position",
        "product_name",
        col("revenue").alias("total_revenue"),
        "buyers",
        col("share").alias("segment_share"),
    )


def find_at_risk_late_accounts(book: OrderBook, segments: DataFrame) -> DataFrame:
    """Return all at-risk accounts with metrics on late shipments, a possible cause of churn."""
    at_risk = segments.filter(col("segment") == rfm.AT_RISK)
    at_risk = checkpoint(at_risk.select("company_name", "recency", "monetary"))
    at_risk_customers = join_null_safe(
        book.customers, at_risk, ["company_name"], "left_semi"
    )
    shipped_orders = (
        book.order_headers.filter(is_shipped())
        .join(
            count_occurrences(at_risk_customers, "customer_id", "company_name"),
            "customer_id",
        )
        .groupBy("company_name", "order_id")
        .agg(
            F.sum(when(is_late(), col("copies"))).alias("late_copies"),
            F.max(when(is_late(), ship_day())).alias("last_late_day"),
        )
    )
    shipping_stats = (
        shipped_orders.join(aggregate_order_totals(book.order_details), "order_id")
        .groupBy("company_name")
        .agg(
            count("*").alias("shipped_orders"),
            count("late_copies").alias("late_orders"),
            F.sum(multiply_amount(col("revenue"), col("late_copies"))).alias(
                "late_revenue"
            ),
            F.max("last_late_day").alias("last_late_day"),
        )
    )
    account_stats = join_null_safe(at_risk, shipping_stats, ["company_name"], "left")
    return account_stats.fillna(0, ["shipped_orders", "late_orders", "late_revenue"])


def _count_buyers(book: OrderBook) -> DataFrame:
    """Count distinct buying accounts per ``segment`` and product name, including unpriced lines.

    Intended for a small set of products. Rows are deduplicated after each join to avoid fan-out in
    the next one.
    """
    products = broadcast_if_small(
        book.products.select("product_id", "product_name").distinct()
    )
    lines = book.order_details.join(products, "product_id").select(
        "order_id", "product_name"
    )
    orders = book.order_headers.select("order_id", "customer_id").join(
        lines.distinct(), "order_id"
    )
    buyers = orders.drop("order_id").distinct().join(book.customers, "customer_id")
    accounts = buyers.select("segment", "product_name", "company_name").distinct()
    return accounts.groupBy("segment", "product_name").agg(count("*").alias("buyers"))
