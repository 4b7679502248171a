"""Streaming metrics with alert flags: dominant products and weekly late-shipment rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderlens.functions.ratios import meets_percent_threshold
from orderlens.operators.concentration import DOMINANT_SHARE_PERCENT
from orderlens.operators.products import aggregate_revenue_by_name
from orderlens.operators.sales import aggregate_lines_by_product
from orderlens.operators.shipping import count_weekly_shipments, with_late_rate
from orderlens.streaming.job import AggregateJob


class ProductRevenue(AggregateJob):
    """Tracks revenue per product from a stream of order lines and flags dominant products.

    Totals are stored by product ID. Names are joined at read time to avoid shuffling order lines.
    """

    table_name = "product_totals"
    keys = ("product_id",)

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame):
        super().__init__(spark, folder)
        self._products = products

    def plan(self, order_lines_df: DataFrame) -> DataFrame:
        return aggregate_lines_by_product(order_lines_df)

    def result(self) -> DataFrame:
        revenue_df = aggregate_revenue_by_name(self.table.read(), self._products)
        grand_total = revenue_df.agg(F.sum("total_revenue")).scalar()
        return revenue_df.withColumn(
            "is_whale",
            meets_percent_threshold(
                col("total_revenue"), grand_total, DOMINANT_SHARE_PERCENT
            ),
        )


class WeeklyLateRates(AggregateJob):
    """Tracks weekly late-shipment rates by country. Late-arriving rows update their own week."""

    table_name = "weekly_late_rates"
    keys = ("ship_country", "week_start")

    def plan(self, orders_df: DataFrame) -> DataFrame:
        return with_late_rate(count_weekly_shipments(orders_df))
