"""Revenue rollups, period-over-period bridges, and reconciliation of customer and product totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    grouping_id,
    lit,
    month,
    when,
    year,
    zeroifnull,
)

from orderlens.functions.dates import latest_order_day, order_day
from orderlens.functions.money import (
    gross_amount,
    subtract_amount,
    revenue_of_lines,
    multiply_amount,
)
from orderlens.model import OrderBook
from orderlens.operators import sales
from orderlens.plans.joins import join_null_safe


def compute_revenue_rollup(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Roll up distinct orders and gross and net revenue to month, year, country and grand total."""
    keys = ["ship_country", "order_year", "order_month"]
    dated_headers = headers.withColumns(
        {
            "order_year": year(order_day()).cast("bigint"),
            "order_month": month(order_day()).cast("bigint"),
        }
    )
    gross_revenue = F.sum(when(col("discount").isNotNull(), gross_amount())).alias(
        "gross_revenue"
    )
    order_sales = sales.build_order_sales(
        sales.aggregate_order_headers(dated_headers, *keys),
        sales.aggregate_order_totals(details, gross_revenue),
    )
    level = get(lit(["month", "year", "country", "total"]), bit_count(grouping_id()))
    subtotals = (
        sales.roll_up_sales(order_sales, *keys)
        .rollup(*keys)
        .agg(
            level.alias("level"),
            sales.count_distinct_orders().alias("orders"),
            F.sum("gross_revenue").alias("gross_revenue"),
            F.sum("revenue").alias("net_revenue"),
        )
    )
    return subtotals.select("level", *keys, "orders", "gross_revenue", "net_revenue")


def compute_revenue_bridge(book: OrderBook, period_days: int = 365) -> DataFrame:
    """Break down the period-over-period revenue change by won, grown, shrunk and lost accounts.

    Periods of `period_days` are counted back from the latest order day, so only the oldest can be
    partial. A period ``is_complete`` if the book covers all of it, and ``is_comparable`` if the
    previous period is also complete; otherwise its growth is overstated.
    """
    latest_day = latest_order_day(book.order_headers)
    earliest_day = book.order_headers.agg(F.min(order_day())).scalar()
    periods_ago = floor(datediff(latest_day, order_day()) / period_days).cast("int")
    headers = book.order_headers.dropna(subset="order_date").withColumn(
        "age", periods_ago
    )

    def value_for_side(is_closing: bool, value: Column) -> Column:
        return when(col("is_closing") == is_closing, value)

    # An account's revenue is the closing value of its period and the opening value of the next.
    account_revenue = (
        sales.aggregate_account_revenue(book.replace(order_headers=headers), "age")
        .withColumn("is_closing", explode(lit([True, False])))
        .withColumn("age", col("age") - (~col("is_closing")).cast("int"))
        .filter(col("age") >= 0)
        .groupBy("age", "company_name")
        .agg(
            F.sum(value_for_side(False, zeroifnull("revenue"))).alias("opening"),
            F.sum(value_for_side(True, zeroifnull("revenue"))).alias("closing"),
        )
    )
    opening = col("opening")
    closing = col("closing")
    components = {
        "opening_revenue": opening,
        "won": when(opening.isNull(), closing),
        "grown": when(closing > opening, subtract_amount(closing, opening)),
        "shrunk": when(closing < opening, subtract_amount(closing, opening)),
        "lost": when(closing.isNull(), -opening),
        "closing_revenue": closing,
    }
    period_end = date_sub(latest_day, col("age") * period_days)
    covered_days = datediff(period_end, earliest_day) + 1
    return (
        account_revenue.groupBy("age")
        .agg(
            *(
                zeroifnull(F.sum(amount)).alias(name)
                for name, amount in components.items()
            )
        )
        .select(
            date_sub(period_end, period_days - 1).alias("period_start"),
            period_end.alias("period_end"),
            (covered_days >= period_days).alias("is_complete"),
            (covered_days >= 2 * period_days).alias("is_comparable"),
            *components,
        )
    )


def reconcile_revenue(book: OrderBook) -> DataFrame:
    """Group order lines by join match status and compare customer-side and product-side revenue."""
    customer_counts = sales.count_occurrences(book.customers, "customer_id").dropna()
    product_counts = sales.count_occurrences(book.products, "product_id").dropna()
    order_matches = (
        join_null_safe(book.order_headers, customer_counts, ["customer_id"], "left")
        .filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(zeroifnull(F.sum("copies")).alias("customer_matches"))
    )
    revenue = zeroifnull(revenue_of_lines())
    line_totals = (
        join_null_safe(book.order_details, order_matches, ["order_id"], "left")
        .groupBy("product_id", "customer_matches")
        .agg(count("*").alias("line_count"), revenue.alias("amount"))
    )
    amount = col("amount")
    matches = col("customer_matches")
    match_status = (
        when(matches > 0, "matched")
        .when(matches == 0, "no_customer")
        .otherwise("no_order")
    )
    return (
        join_null_safe(line_totals, product_counts, ["product_id"], "left")
        .groupBy(
            match_status.alias("customer_link"),
            col("copies").isNotNull().alias("product_known"),
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum(amount).alias("line_revenue"),
            F.sum(multiply_amount(amount, zeroifnull(matches))).alias(
                "customer_side_revenue"
            ),
            F.sum(multiply_amount(amount, zeroifnull("copies"))).alias(
                "product_side_revenue"
            ),
        )
    )
