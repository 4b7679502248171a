"""Product revenue, product rankings and stockout exposure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_first,
    first,
    grouping,
    lead,
    struct,
)

from orderlens.functions.dates import with_order_month
from orderlens.functions.money import subtract_amount, revenue_of_lines
from orderlens.functions.ratios import percent
from orderlens.model import OrderBook
from orderlens.operators.sales import (
    join_attributes,
    aggregate_lines_by_product,
    aggregate_order_totals,
    aggregate_product_sales,
)
from orderlens.plans.joins import join_null_safe
from orderlens.plans.lineage import checkpoint
from orderlens.plans.ranking import top_k, top_k_per_group


def aggregate_revenue_by_name(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Sum `sales.aggregate_lines_by_product` into ``line_count`` and ``total_revenue`` by name."""
    return (
        join_attributes(totals, products, "product_id", "product_name")
        .groupBy("product_name")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("revenue").alias("total_revenue"),
        )
    )


def product_revenue(book: OrderBook) -> DataFrame:
    """Return ``total_revenue`` per product name sold, including lines with no order header."""
    return aggregate_revenue_by_name(
        aggregate_lines_by_product(book.order_details), book.products
    ).drop("line_count")


def get_top_products(revenue: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` rows of `product_revenue`. Null revenue ranks first to keep it visible."""
    return top_k(
        revenue, [desc_nulls_first("total_revenue"), asc_nulls_last("product_name")], n
    )


def compute_revenue_gaps(revenue: DataFrame, n: int = 10) -> DataFrame:
    """Return `get_top_products` with the revenue gap to the next product, including for row `n`."""
    next_revenue = lead("total_revenue").over(Window.orderBy("position"))
    return (
        get_top_products(revenue, n + 1)
        .withColumn("gap_to_next", subtract_amount(col("total_revenue"), next_revenue))
        .filter(col("position") <= n)
    )


def leading_products(
    sales: DataFrame, group: str, n: int, *measures: Column, keep_unpriced: bool = False
) -> DataFrame:
    """Return each group's top `n` product names by ``revenue``, with their ``share`` of its total.

    The group total is computed in the same aggregation and ranked ahead of the products, so it
    survives the per-task limit and no task has to hold an entire group. Products with null revenue
    rank first if `keep_unpriced` is set, and are otherwise excluded.
    """
    totals = sales.groupingSets(
        [[group, "product_name"], [group]], group, "product_name"
    ).agg(
        (grouping("product_name") == 1).alias("is_total"),
        F.sum("revenue").alias("revenue"),
        *measures,
    )
    if not keep_unpriced:
        totals = totals.filter(totals.revenue.isNotNull())
    sort_order = [
        desc("is_total"),
        desc_nulls_first("revenue"),
        asc_nulls_last("product_name"),
    ]
    group_revenue = first("revenue").over(Window.partitionBy(group).orderBy("position"))
    return (
        top_k_per_group(totals, [group], sort_order, n + 1)
        .withColumn("share", percent(col("revenue"), group_revenue))
        .withColumn("position", col("position") - 1)
        .filter(~col("is_total"))
        .drop("is_total")
    )


def get_monthly_top_products(book: OrderBook, n: int = 10) -> DataFrame:
    """Return each month's top `n` products with their overall rank in the previous month."""
    sales = aggregate_product_sales(
        with_order_month(book.order_headers), book.order_details, "month"
    )
    monthly_revenue = checkpoint(
        join_attributes(sales, book.products, "product_id", "product_name")
        .groupBy("month", "product_name")
        .agg(F.sum("revenue").alias("total_revenue"))
        .filter(col("total_revenue").isNotNull())
    )
    sort_order = [desc("total_revenue"), asc_nulls_last("product_name")]
    top_products = top_k_per_group(monthly_revenue, ["month"], sort_order, n)

    # Derive the previous rank by counting names sorted at or before it, avoiding a full ranking.
    # The top products and their previous sort keys are safe to broadcast: `n` rows per month.
    name = col("product_name")
    sort_key = struct(-col("total_revenue"), name.isNull(), name).alias("sort_key")
    previous_month = monthly_revenue.select(
        add_months("month", 1).alias("month"), name, sort_key
    )
    previous_keys = join_null_safe(
        previous_month, broadcast(top_products), ["month", "product_name"], "semi"
    )
    previous_ranks = (
        previous_month.select("month", col("sort_key").alias("rival_key"))
        .join(broadcast(previous_keys), "month")
        .filter(col("rival_key") <= col("sort_key"))
        .groupBy("month", "product_name")
        .agg(count("*").alias("previous_position"))
    )
    return join_null_safe(
        top_products, previous_ranks, ["month", "product_name"], "left"
    ).select("month", "position", "product_name", "total_revenue", "previous_position")


def compute_stockout_exposure(details: DataFrame) -> DataFrame:
    """Compute the total revenue of the orders that contain each product id."""
    lines = details.filter(col("order_id").isNotNull())
    order_totals = aggregate_order_totals(lines)
    order_product_totals = (
        lines.filter(col("product_id").isNotNull())
        .groupBy("order_id", "product_id")
        .agg(revenue_of_lines().alias("own_revenue"))
    )
    exposure = (
        join_null_safe(order_product_totals, order_totals, ["order_id"])
        .groupBy("product_id")
        .agg(
            count("*").alias("orders"),
            F.sum("own_revenue").alias("own_revenue"),
            F.sum("revenue").alias("exposed_revenue"),
        )
    )
    total_revenue = order_totals.agg(F.sum("revenue")).scalar()
    return exposure.withColumn(
        "exposed_share", percent(col("exposed_revenue"), total_revenue)
    )
