"""Market basket analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import baskets
from orderlens.operators.copurchase import copurchase_rank
from orderlens.sources.tables import read_order_book


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five orders, with their lift."""
    return baskets.product_pairs(read_order_book(spark, data_dir).order_details)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets that appear in at least twenty orders, as bundle candidates."""
    return baskets.frequent_product_sets(read_order_book(spark, data_dir).order_details)


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return copurchase_rank(read_order_book(spark, data_dir).order_details)
