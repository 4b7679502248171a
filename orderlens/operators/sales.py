"""Core joins and aggregations that attribute revenue to orders, accounts and products.

Duplicate keys cause join fan-out, so a single duplicated key can blow up a join of the raw tables.
Each table is therefore pre-aggregated to one row per key with its row count in ``copies``, and
amounts are multiplied by that count. The results match a plain join, but hot keys are combined
before the shuffle, and names are joined only after the row count has been reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from orderlens.functions.dates import order_day
from orderlens.functions.money import line_revenue, revenue_of_lines, multiply_amount
from orderlens.model import OrderBook
from orderlens.plans.joins import (
    broadcast_if_small,
    join_null_safe,
    prefilter_by_keys,
    union_all,
)
from orderlens.plans.lineage import checkpoint

# Columns that are scaled by the match count when a row joins to duplicate rows.
AMOUNT_COLUMNS = ("revenue", "gross_revenue")
COUNT_COLUMNS = ("quantity", "line_count")

# Orders with more lines than this are treated as hot keys. Affects performance only, not results.
HUGE_ORDER_LINES = 1000


def count_occurrences(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Count the rows for each distinct combination of `columns`, as ``copies``."""
    return df.groupBy(*columns).agg(count("*").alias("copies"))


def join_attributes(
    sales: DataFrame, lookup: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Join `attributes` from `lookup` onto `sales`, scaling amounts and counts by match count."""
    return _scale_by_match_count(
        sales.join(count_occurrences(lookup, key, *attributes), key)
    )


def aggregate_order_totals(details: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate order lines into ``revenue`` and any `extra_aggs` per order id."""
    return details.groupBy("order_id").agg(
        revenue_of_lines().alias("revenue"), *extra_aggs
    )


def aggregate_order_headers(headers: DataFrame, *by: str | Column) -> DataFrame:
    """Project headers for `build_order_sales`, with `by`, ``copies`` and ``last_order_day``."""
    copies = lit(1).cast("bigint").alias("copies")
    return headers.select("order_id", *by, copies, order_day().alias("last_order_day"))


def build_order_sales(headers: DataFrame, totals: DataFrame) -> DataFrame:
    """Inner-join projected headers to order totals, in a form that `roll_up_sales` can sum.

    Nearly all orders have consistent headers, so they collapse to one row per order id and are
    counted in ``orders``. Only orders with conflicting headers are joined back to their header
    rows. These could be double-counted, so they keep their id in ``split_order_id`` for
    `count_distinct_orders` to deduplicate. No step collects all of an order's headers in one task.
    """
    attribute_cols = headers.drop("order_id", "copies").columns
    orders = headers.groupBy("order_id").agg(
        array_contains(
            array(*map(_has_conflicting_values, attribute_cols)), True
        ).alias("is_split"),
        F.sum("copies").alias("copies"),
        *(F.max(name).alias(name) for name in attribute_cols),
    )
    orders = orders.join(totals, "order_id")
    consistent_orders = (
        orders.filter(~col("is_split")).drop("is_split").withColumn("orders", lit(1))
    )

    # A derived join key forces a new shuffle, which lets AQE split a skewed order's partition.
    split_id = when(col("is_split"), col("order_id")).alias("split_order_id")
    split_totals = orders.filter("is_split").select(
        split_id, *totals.drop("order_id").columns
    )
    split_orders = headers.join(split_totals, col("order_id") == col("split_order_id"))
    return _scale_by_match_count(
        union_all([consistent_orders, split_orders.withColumn("orders", lit(0))])
    )


def roll_up_sales(sales: DataFrame, *by: str) -> DataFrame:
    """Aggregate `build_order_sales` output to a coarser grain that can be rolled up again."""
    amounts = [
        F.sum(name).alias(name) for name in AMOUNT_COLUMNS if name in sales.columns
    ]
    return sales.groupBy(*by, "split_order_id").agg(
        F.sum("orders").alias("orders"),
        F.max("last_order_day").alias("last_order_day"),
        *amounts,
    )


def count_distinct_orders() -> Column:
    """Return an aggregate counting distinct orders in raw or rolled-up `build_order_sales` rows."""
    return F.sum("orders") + count_distinct("split_order_id")


def aggregate_account_sales(
    sales: DataFrame, customers: DataFrame, *by: str
) -> DataFrame:
    """Roll up `build_order_sales` output by customer id and `by`, then join ``company_name``."""
    return join_attributes(
        roll_up_sales(sales, "customer_id", *by),
        customers,
        "customer_id",
        "company_name",
    )


def summarise_accounts(sales: DataFrame, customers: DataFrame, *by: str) -> DataFrame:
    """Return each account's ``last_order_day``, distinct ``orders`` and ``revenue``.

    `sales` is the output of `build_order_sales`.
    """
    return (
        aggregate_account_sales(sales, customers, *by)
        .groupBy(*by, "company_name")
        .agg(
            F.max("last_order_day").alias("last_order_day"),
            count_distinct_orders().alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )


def build_customer_order_sales(book: OrderBook, *by: str) -> DataFrame:
    """Run `build_order_sales` on the book, keeping the customer id and the `by` header columns."""
    headers = aggregate_order_headers(book.order_headers, "customer_id", *by)
    return build_order_sales(headers, aggregate_order_totals(book.order_details))


def account_totals(book: OrderBook, *by: str) -> DataFrame:
    """Run `summarise_accounts` on the whole book, optionally grouped by header columns."""
    return summarise_accounts(
        build_customer_order_sales(book, *by), book.customers, *by
    )


def aggregate_account_revenue(book: OrderBook, *by: str) -> DataFrame:
    """Aggregate only ``revenue`` per account, optionally grouped by header columns."""
    revenue = F.sum("revenue").alias("revenue")
    headers = book.order_headers.dropna(subset="order_id")
    orders = join_null_safe(
        headers, aggregate_order_totals(book.order_details), ["order_id"]
    )
    customer_revenue = orders.groupBy("customer_id", *by).agg(revenue)
    account_sales = join_attributes(
        customer_revenue, book.customers, "customer_id", "company_name"
    )
    return account_sales.groupBy(*by, "company_name").agg(revenue)


def aggregate_lines_by_product(details: DataFrame) -> DataFrame:
    """Return ``line_count`` and ``revenue`` per product id, including lines with no header."""
    return details.groupBy("product_id").agg(
        count("*").alias("line_count"), revenue_of_lines().alias("revenue")
    )


def aggregate_product_sales(
    headers: DataFrame, details: DataFrame, *by: str, customers: DataFrame | None = None
) -> DataFrame:
    """Sum ``quantity`` and ``revenue`` by product id and the `by` header columns.

    If `customers` is given, `by` names columns of that table instead.

    The join sends all of an order's lines to one task and repeats them for each of its headers, so
    lines of skewed orders are pre-aggregated by product. For other orders that would add a shuffle
    and remove few rows, so their lines are joined directly.
    """
    quantity = F.sum("quantity").alias("quantity")
    revenue = revenue_of_lines().alias("revenue")
    line_counts = count_occurrences(details.dropna(subset="order_id"), "order_id")
    hot_keys = broadcast_if_small(
        line_counts.filter(col("copies") > HUGE_ORDER_LINES).select("order_id")
    )
    keys = ["order_id", "product_id"]
    skewed_totals = (
        details.join(hot_keys, "order_id", "left_semi")
        .groupBy(*keys)
        .agg(quantity, revenue)
    )
    unskewed_lines = details.join(hot_keys, "order_id", "left_anti")
    lines = union_all(
        [
            skewed_totals,
            unskewed_lines.select(*keys, "quantity", line_revenue().alias("revenue")),
        ]
    )
    if customers is None:
        sales = join_attributes(lines, headers, "order_id", *by)
    else:
        sales = _scale_by_match_count(
            lines.join(_join_order_customers(headers, customers, *by), "order_id")
        )
    return sales.groupBy(*by, "product_id").agg(
        quantity, F.sum("revenue").alias("revenue")
    )


def aggregate_purchases(
    book: OrderBook,
    customer_cols: list[str],
    product_cols: list[str],
    pooled: bool = False,
) -> DataFrame:
    """Aggregate spend by customer id and product id, with attributes from both tables.

    If `pooled` is set, rows are grouped by `customer_cols` and have no customer id. Those columns
    are then joined to the orders instead of the far more numerous sales rows, but are carried on
    every sales row from there on, so this suits narrow or low-cardinality columns.
    """
    headers = book.order_headers
    details = book.order_details
    if pooled:
        enriched_sales = aggregate_product_sales(
            headers, details, *customer_cols, customers=book.customers
        )
    else:
        sales = aggregate_product_sales(headers, details, "customer_id")
        enriched_sales = join_attributes(
            sales, book.customers, "customer_id", *customer_cols
        )
    return join_attributes(enriched_sales, book.products, "product_id", *product_cols)


def filter_by_orders(book: OrderBook, headers: DataFrame) -> OrderBook:
    """Restrict the book to `headers`. For a small set, order lines are filtered at the scan."""
    headers = checkpoint(headers)
    details = prefilter_by_keys(book.order_details, headers, "order_id")
    return book.replace(order_headers=headers, order_details=details)


def filter_by_customers(book: OrderBook, customers: DataFrame) -> OrderBook:
    """Restrict the book to `customers`. For a small set, orders are filtered at the scan."""
    customers = checkpoint(customers.select("customer_id", "company_name"))
    headers = book.order_headers.select("order_id", "customer_id", "order_date")
    filtered_book = book.replace(customers=customers)
    return filter_by_orders(
        filtered_book, prefilter_by_keys(headers, customers, "customer_id")
    )


def _join_order_customers(
    headers: DataFrame, customers: DataFrame, *by: str
) -> DataFrame:
    """Join order ids to customer attributes, with the match count in ``copies``.

    Headers are aggregated before the join; aggregating afterwards would put all of a skewed
    customer's orders in one hash table.
    """
    order_counts = count_occurrences(
        headers, "order_id", "customer_id"
    ).withColumnRenamed("copies", "listed")
    joined = order_counts.join(
        count_occurrences(customers, "customer_id", *by), "customer_id"
    )
    return joined.select(
        "order_id", *by, (col("listed") * col("copies")).alias("copies")
    )


def _has_conflicting_values(name: str) -> Column:
    """Return an aggregate testing if an order's headers differ in a column, null being a value."""
    non_null_count = F.sum(when(col(name).isNotNull(), col("copies")))
    return coalesce(
        (F.min(name) != F.max(name)) | (non_null_count != F.sum("copies")), lit(False)
    )


def _scale_by_match_count(joined: DataFrame) -> DataFrame:
    match_count = col("copies")
    columns = joined.columns
    amounts = {
        name: multiply_amount(col(name), match_count)
        for name in AMOUNT_COLUMNS
        if name in columns
    }
    counts = {
        name: col(name) * match_count for name in COUNT_COLUMNS if name in columns
    }
    return joined.withColumns(amounts | counts).drop("copies")
