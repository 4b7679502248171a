"""Machine learning queries. Predictions are evaluated on a holdout of the most recent orders."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when, zeroifnull

from orderlens.functions.dates import days_to_ship, is_late, is_shipped, order_day
from orderlens.models import customer_outlook, order_volume, recommender
from orderlens.models.clusters import cluster_accounts
from orderlens.models.customer_outlook import HORIZON_DAYS
from orderlens.models.shipping_time import ShippingTimeModel
from orderlens.models.unusual_orders import find_unusual_orders
from orderlens.operators.rfm import SCORE_COLUMNS, rfm_segments
from orderlens.plans.joins import join_null_safe
from orderlens.plans.lineage import spool
from orderlens.queries.support import cast_decimals_to_double, resolve_output_dir
from orderlens.sources.tables import read_order_book

SHIPPING_HOLDOUT_DAYS = 180
FORECAST_WEEKS = 8


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to one of five clusters, alongside its rule-based segment."""
    segments = rfm_segments(read_order_book(spark, data_dir)).drop(*SCORE_COLUMNS)
    return cast_decimals_to_double(cluster_accounts(segments))


def late_shipment_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the shipping model, then predict each holdout order's late probability."""
    headers = read_order_book(spark, data_dir).order_headers
    out_dir = resolve_output_dir(spark, out_dir)
    cutoff = _get_cutoff_date(headers, SHIPPING_HOLDOUT_DAYS)
    ShippingTimeModel.fit(headers, cutoff).save(out_dir)
    predictions = ShippingTimeModel.load(spark, out_dir).predict(
        headers.filter(order_day() > cutoff)
    )
    label = when(is_shipped(), is_late()).alias("is_late")
    return predictions.select("order_id", "ship_country", label, "late_probability")


def days_to_ship_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual days to ship for each holdout order."""
    headers = read_order_book(spark, data_dir).order_headers
    cutoff = _get_cutoff_date(headers, SHIPPING_HOLDOUT_DAYS)
    predictions = ShippingTimeModel.fit(headers, cutoff).predict(
        headers.filter(order_day() > cutoff)
    )
    label = days_to_ship().alias("actual_days")
    return predictions.select("order_id", "ship_country", label, "predicted_days")


def customer_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability and actual label (no order in the last 90 days)."""
    headers = read_order_book(spark, data_dir).order_headers
    cutoff = _get_cutoff_date(headers, HORIZON_DAYS)
    customer_stats = headers.groupBy("customer_id").agg(
        count_distinct(when(order_day() <= cutoff, col("order_id"))).alias("frequency"),
        (F.max(order_day()) <= cutoff).alias("lapsed"),
    )
    return (
        customer_outlook.predict_churn(headers, cutoff)
        .join(customer_stats, "customer_id")
        .select("customer_id", "recency", "frequency", "lapsed", "lapse_probability")
    )


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual spend per customer for the last 90 days."""
    book = read_order_book(spark, data_dir)
    cutoff = _get_cutoff_date(book.order_headers, HORIZON_DAYS)
    spend = spool(customer_outlook.daily_spend(book.order_headers, book.order_details))
    holdout = spend.filter(order_day() > cutoff)
    actuals = holdout.groupBy("customer_id").agg(F.sum("spend").alias("spend"))
    joined = customer_outlook.forecast_spend(spend, cutoff).join(
        actuals, "customer_id", "left"
    )
    actual_spend = zeroifnull("spend").alias("actual_spend")
    return cast_decimals_to_double(
        joined.select("customer_id", "previous_spend", actual_spend, "predicted_spend")
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per customer as of 90 days ago, and flag those bought since."""
    book = read_order_book(spark, data_dir)
    headers = book.order_headers
    details = book.order_details
    is_train = order_day() <= _get_cutoff_date(headers, HORIZON_DAYS)
    train = recommender.build_purchase_log(headers.filter(is_train), details)
    holdout = recommender.build_purchase_log(headers.filter(~is_train), details)
    holdout = holdout.drop("order_id").distinct()
    return (
        recommender.recommend(train)
        .join(
            holdout.withColumn("bought_later", lit(True)),
            ["customer_id", "product_id"],
            "left",
        )
        .select("customer_id", "position", "product_id", "bought_later")
        .fillna({"bought_later": False})
    )


def country_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual order counts per country for the last eight full weeks."""
    headers = read_order_book(spark, data_dir).order_headers
    cutoff = _get_cutoff_date(headers, 7 * FORECAST_WEEKS)
    first_week = cutoff - datetime.timedelta(days=cutoff.weekday())
    weekly_counts = order_volume.weekly_orders(headers)
    forecast = order_volume.forecast_orders(weekly_counts, first_week, FORECAST_WEEKS)
    join_keys = ["ship_country", "week_start"]
    return join_null_safe(forecast, weekly_counts, join_keys, "left").select(
        *join_keys, zeroifnull("orders").alias("actual_orders"), "predicted_orders"
    )


def unusual_order_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect orders whose size, prices, discounts or product mix are anomalous for the customer."""
    return cast_decimals_to_double(
        find_unusual_orders(read_order_book(spark, data_dir))
    )


def _get_cutoff_date(headers: DataFrame, holdout_days: int) -> datetime.date:
    """Return the date `holdout_days` before the latest order date.

    If no order has a date, both splits are empty for any cutoff, so count back from today.
    """
    latest_date = headers.agg(F.max(order_day())).first()[0] or datetime.date.today()
    return latest_date - datetime.timedelta(days=holdout_days)
