"""Predict each customer's churn and spend over a forecast horizon.

Both models train on historical snapshots of every customer, taken at whole multiples of the horizon
before the cutoff, back to the customer's first order. The outcomes of those snapshots are known and
serve as labels. The fitted models are then applied to the snapshot at the cutoff.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expm1,
    floor,
    greatest,
    lead,
    lit,
    log,
    log1p,
    log2,
    sequence,
    when,
    zeroifnull,
)

from orderlens.functions.dates import days_between, order_day
from orderlens.models.linear import fit_logistic
from orderlens.operators.sales import (
    aggregate_order_headers,
    build_order_sales,
    aggregate_order_totals,
)
from orderlens.plans.lineage import checkpoint
from orderlens.plans.ranking import weighted_median

HORIZON_DAYS = 90
# Smoothing added to a customer's tenure, so that one recent order doesn't inflate the order rate.
PRIOR_DAYS = 30


def predict_churn(
    headers: DataFrame, cutoff: datetime.date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's ``recency`` and ``lapse_probability`` (no order in the horizon)."""
    daily_orders = _with_age(headers, cutoff).groupBy("customer_id", "age").count()
    snapshots = _build_customer_snapshots(
        daily_orders.withColumnRenamed("count", "amount"), horizon
    )
    features = {
        "recency": log1p("recency"),
        "tenure": log(col("tenure") + PRIOR_DAYS),
        "orders": log("lifetime"),
        "recent_orders": log1p("previous"),
        "silence": log1p(_missed_orders(horizon)),
    }
    training_data = snapshots.filter(col("look_back") > 0)
    model = fit_logistic(training_data, features, col("following") == 0, lit(1))
    return snapshots.filter(col("look_back") == 0).select(
        "customer_id", "recency", model.probability(features).alias("lapse_probability")
    )


def daily_spend(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Return total ``spend`` per customer and ``order_date``, truncated to the day."""
    valid_headers = headers.withColumn("order_date", order_day()).dropna(
        subset=["customer_id", "order_date"]
    )
    sales = build_order_sales(
        aggregate_order_headers(valid_headers, "customer_id", "order_date"),
        aggregate_order_totals(details),
    )
    return sales.groupBy("customer_id", "order_date").agg(
        F.sum("revenue").alias("spend")
    )


def forecast_spend(
    spend: DataFrame, cutoff: datetime.date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's ``previous_spend`` and ``predicted_spend``, each over one horizon.

    `spend` is the output of `daily_spend`. The forecast is the customer's lifetime run rate times a
    factor learned from customers with similar order frequency and inactivity. The factor is the
    median ratio of actual spend to run rate, weighted by run rate, which minimises absolute error.
    """
    snapshots = _build_customer_snapshots(
        _with_age(spend, cutoff).withColumnRenamed("spend", "amount"), horizon
    )
    tenure_periods = (col("tenure") + PRIOR_DAYS) / horizon
    bucketed = snapshots.withColumns(
        {
            "run_rate": greatest(col("lifetime").cast("double"), lit(0.0))
            / tenure_periods,
            "pace": _log2_bucket(2 * col("active_days") / tenure_periods),
            "silence": _log2_bucket(_missed_orders(horizon)),
        }
    )
    ratio = greatest(col("following").cast("double"), lit(0.0)) / col("run_rate")
    # Round on a log scale, in steps of about 1%, to keep cardinality low even for large ratios.
    training_data = bucketed.filter(
        (col("look_back") > 0) & (col("run_rate") > 0)
    ).withColumn("ratio", expm1(F.round(log1p(ratio), 2)))
    factors = weighted_median(training_data, ["pace", "silence"], "ratio", "run_rate")
    # Safe to broadcast: there is at most one factor per pair of log-scale buckets.
    return (
        bucketed.filter(col("look_back") == 0)
        .join(broadcast(factors), ["pace", "silence"], "left")
        .select(
            "customer_id",
            col("previous").alias("previous_spend"),
            (col("run_rate") * coalesce("ratio", lit(1.0))).alias("predicted_spend"),
        )
    )


def _with_age(df: DataFrame, cutoff: datetime.date) -> DataFrame:
    history = df.filter(col("customer_id").isNotNull() & (order_day() <= cutoff))
    return history.withColumn("age", days_between(order_day(), lit(cutoff)))


def _build_customer_snapshots(daily_amounts: DataFrame, horizon: int) -> DataFrame:
    """Build a snapshot per customer and ``look_back`` from daily rows of ``age`` and ``amount``.

    Amounts are summed over the ``lifetime`` to date, the ``previous`` horizon and the ``following``
    horizon.
    """
    periods = daily_amounts.groupBy(
        "customer_id", floor(col("age") / horizon).alias("period")
    ).agg(
        F.min("age").alias("newest"),
        F.max("age").alias("oldest"),
        count("*").alias("days"),
        zeroifnull(F.sum("amount")).alias("amount"),
    )
    # The window has one row per horizon. Totals carry forward until the next period with orders.
    customer_window = Window.partitionBy("customer_id").orderBy(desc("period"))
    running_totals = periods.withColumns(
        {
            "oldest": F.max("oldest").over(customer_window),
            "active_days": F.sum("days").over(customer_window),
            "lifetime": F.sum("amount").over(customer_window),
            "next_period": lead("period", default=-1).over(customer_window),
            "next_amount": lead("amount").over(customer_window),
        }
    )
    look_back = col("look_back")
    min_look_back = col("next_period") + 1
    following = when(look_back == min_look_back, col("next_amount"))
    return checkpoint(
        running_totals.withColumn(
            "look_back", explode(sequence(min_look_back, "period"))
        ).select(
            "customer_id",
            "look_back",
            (col("newest") - look_back * horizon).alias("recency"),
            (col("oldest") - look_back * horizon).alias("tenure"),
            "active_days",
            "lifetime",
            when(look_back == col("period"), col("amount"))
            .otherwise(0)
            .alias("previous"),
            zeroifnull(following).alias("following"),
        )
    )


def _missed_orders(horizon: int) -> Column:
    """Estimate the order days missed since the last order, at the customer's historical rate."""
    active_span = col("tenure") - col("recency") + horizon
    return col("recency") * col("active_days") / active_span


def _log2_bucket(value: Column) -> Column:
    return floor(log2(1 + value))
