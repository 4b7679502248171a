"""Detect orders that are anomalous relative to the customer's other orders.

Each order is described by a few signals. Each signal is compared with a leave-one-out baseline, so
an outlier cannot mask itself by inflating the variance. The baseline is smoothed with a prior from
all customers, so a customer's second order is not scored against the first alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log,
    log1p,
    log2,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from orderlens.functions.money import gross_amount, revenue_of_lines
from orderlens.model import OrderBook
from orderlens.plans.joins import broadcast_if_small, join_null_safe
from orderlens.plans.lineage import checkpoint, spool

# Minimum standard deviation per signal, so small changes in a low-variance history are not flagged.
SIGNAL_FLOORS = {
    "size": 0.25,
    "lines": 0.25,
    "price": 0.1,
    "discount": 0.05,
    "mix": 0.15,
}
# Weight of the prior, as a number of pseudo-orders added to each customer's history.
PRIOR_ORDERS = 5
# Customers are bucketed by order count, with this many log-scale buckets from n to 2n orders.
BUCKETS_PER_DOUBLING = 2
# Minimum absolute z-score at which an order is flagged as unusual.
ANOMALY_THRESHOLD = 4.0


def order_signals(book: OrderBook) -> DataFrame:
    """Return one row per order and customer id, with its ``revenue`` and anomaly signals.

    * ``size``: the log of the order value before discount, with returns counted as positive;
    * ``lines``: the log of the line count;
    * ``price``: the largest relative difference between a charged price and the list price;
    * ``discount``: the largest discount or surcharge;
    * ``mix``: the share of lines in categories that appear in none of the customer's other orders.

    In a short order history, nearly every category is new. The prior for ``mix`` therefore comes
    from customers with a similar order count rather than from all customers.
    """
    catalogue = (
        book.products.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(
            F.max("unit_price").cast("double").alias("list_price"),
            F.min("category_id").alias("category_id"),
        )
    )
    price_deviation = F.abs(
        try_divide(col("unit_price").cast("double"), col("list_price")) - 1
    )
    order_categories = spool(
        join_null_safe(book.order_details, catalogue, ["product_id"], "left")
        .groupBy("order_id", "category_id")
        .agg(
            F.count("*").alias("lines"),
            revenue_of_lines().alias("revenue"),
            F.sum(F.abs(gross_amount().cast("double"))).alias("value"),
            F.max(price_deviation).alias("price"),
            F.max(F.abs("discount").cast("double")).alias("discount"),
        )
        .join(
            book.order_headers.select("order_id", "customer_id").dropna().distinct(),
            "order_id",
        )
    )
    category_counts = order_categories.groupBy("customer_id", "category_id").agg(
        F.count("*").alias("orders_with_it")
    )
    novel_lines = F.sum(when(col("orders_with_it") == 1, col("lines")).otherwise(0))
    return (
        join_null_safe(
            order_categories, category_counts, ["customer_id", "category_id"]
        )
        .groupBy("order_id", "customer_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            log1p(F.sum("value")).alias("size"),
            log(F.sum("lines")).alias("lines"),
            F.max("price").alias("price"),
            F.max("discount").alias("discount"),
            (novel_lines / F.sum("lines")).alias("mix"),
        )
    )


def order_deviations(book: OrderBook) -> DataFrame:
    """Compute each order's z-score per signal, relative to the customer's other orders."""
    signals = spool(order_signals(book))
    z_scores = {
        name: _deviation(name, min_stddev) for name, min_stddev in SIGNAL_FLOORS.items()
    }
    customer_stats = broadcast_if_small(_smoothed_customer_stats(signals))
    return join_null_safe(signals, customer_stats, ["customer_id"]).select(
        "order_id",
        "customer_id",
        "other_orders",
        "revenue",
        *(z_score.alias(f"{name}_deviation") for name, z_score in z_scores.items()),
    )


def find_unusual_orders(
    book: OrderBook, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return orders whose ``score`` (max absolute z-score) meets `threshold`, with a ``reason``."""
    abs_z_scores = {name: F.abs(f"{name}_deviation") for name in SIGNAL_FLOORS}
    reasons = (
        when(abs_z_score == col("score"), name)
        for name, abs_z_score in abs_z_scores.items()
    )
    return (
        order_deviations(book)
        .withColumn("score", greatest(*abs_z_scores.values()))
        .filter(col("score") >= threshold)
        .withColumn("reason", coalesce(*reasons))
    )


def _smoothed_customer_stats(signals: DataFrame) -> DataFrame:
    """Compute the sum and sum of squares per customer and signal, including the prior.

    ``weight`` is the reciprocal of the smoothed count, excluding the order being scored.
    """
    moments = {f"{name}_sum": col(name) for name in SIGNAL_FLOORS}
    moments |= {f"{name}_squares": col(name) * col(name) for name in SIGNAL_FLOORS}
    customer_stats = checkpoint(
        signals.groupBy("customer_id").agg(
            (F.count("*") - 1).alias("other_orders"),
            floor(BUCKETS_PER_DOUBLING * log2(F.count("*"))).alias("length_class"),
            *(F.sum(expr).alias(name) for name, expr in moments.items()),
            *(F.count(name).alias(f"{name}_count") for name in SIGNAL_FLOORS),
        )
    )

    def pooled_mean(moment: str) -> Column:
        count = F.sum(f"{moment.partition('_')[0]}_count")
        return zeroifnull(try_divide(F.sum(moment), count)).alias(f"typical_{moment}")

    mix_moments = ["mix_sum", "mix_squares"]
    priors = dict(
        zip(moments, map(lit, customer_stats.agg(*map(pooled_mean, moments)).first()))
    )
    priors |= {moment: col(f"typical_{moment}") for moment in mix_moments}
    totals = ((col(name) + PRIOR_ORDERS * priors[name]).alias(name) for name in moments)
    weights = (
        (1 / (col(f"{name}_count") + PRIOR_ORDERS - 1)).alias(f"{name}_weight")
        for name in SIGNAL_FLOORS
    )
    # The buckets are log-scale, so there are few enough to broadcast.
    mix_priors = broadcast(
        customer_stats.groupBy("length_class").agg(*map(pooled_mean, mix_moments))
    )
    return customer_stats.join(mix_priors, "length_class").select(
        "customer_id", "other_orders", *totals, *weights
    )


def _deviation(signal: str, min_stddev: float) -> Column:
    """Return a signal's leave-one-out z-score against the customer's smoothed history."""
    value = col(signal)
    weight = col(f"{signal}_weight")
    mean = (col(f"{signal}_sum") - value) * weight
    variance = (col(f"{signal}_squares") - value * value) * weight - mean * mean
    return (value - mean) / sqrt(greatest(variance, lit(min_stddev**2)))
