"""Store an order book as bucketed catalog tables for repeated reporting.

Nearly all of a report's shuffling comes from joining order lines to headers. Bucketing both tables
by order id incurs that shuffle once at write time and avoids it on subsequent reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from orderlens.model import OrderBook
from orderlens.plans.joins import broadcast_if_small, join_null_safe

# Maximum rows per order id in a bucket. This affects storage layout only, never results.
MAX_ORDER_ROWS = 1_000_000
OVERFLOW_SUFFIX = "_overflow"


def save_bucketed_book(
    book: OrderBook, schema: str, buckets: int, max_order_rows: int = MAX_ORDER_ROWS
) -> None:
    """Overwrite the four tables in a catalog schema, creating the schema if needed.

    Each bucket is written and read by a single task. To avoid skew, any order id (including null)
    with more than `max_order_rows` rows is written to an unbucketed ``<name>_overflow`` table
    instead, which can be processed in parallel.
    """
    spark = book.order_headers.sparkSession
    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema)", {"schema": schema})

    def save_table(writer: DataFrameWriter, name: str) -> None:
        writer.saveAsTable(f"{schema}.{name}", format="parquet", mode="overwrite")

    for name, table in book.tables().items():
        if "order_id" not in table.columns:
            save_table(table.write, name)
            continue
        key_counts = table.groupBy("order_id").count()
        skewed_keys = broadcast_if_small(
            key_counts.filter(col("count") > max_order_rows).select("order_id")
        )
        save_table(
            join_null_safe(table, skewed_keys, ["order_id"], "left_semi").write,
            name + OVERFLOW_SUFFIX,
        )
        non_skewed_rows = join_null_safe(table, skewed_keys, ["order_id"], "left_anti")
        # Repartition to match the bucketing, so each bucket is written as one file.
        writer = non_skewed_rows.repartition(buckets, "order_id").write
        save_table(writer.bucketBy(buckets, "order_id").sortBy("order_id"), name)


def read_bucketed_book(spark: SparkSession, schema: str) -> OrderBook:
    """Read the order book from a catalog schema. Tables with overflow rows still need a shuffle."""

    def read_table(name: str) -> DataFrame:
        table = spark.table(f"{schema}.{name}")
        overflow_name = f"{schema}.{name}{OVERFLOW_SUFFIX}"
        if (
            spark.catalog.tableExists(overflow_name)
            and not spark.table(overflow_name).isEmpty()
        ):
            return table.unionByName(spark.table(overflow_name))
        return table

    return OrderBook(read_table)
