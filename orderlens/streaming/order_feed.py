"""Streaming jobs for the order change feed, which contains late and duplicate updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from orderlens.functions.dates import days_between, due_day, is_shipped
from orderlens.incremental.order_store import PRECEDENCE_COLUMNS
from orderlens.plans.lineage import checkpoint
from orderlens.sources.stored_table import StoredTable
from orderlens.streaming.job import AggregateJob, RunningMaximum, StreamJob

_STATE_COLUMNS = (
    "is_deleted",
    "customer_id",
    "required_date",
    "shipped_date",
    "ship_country",
)


class OrderUpserts(AggregateJob):
    """Upserts the latest state of each changed order, with its count of distinct ``versions``."""

    table_name = "latest_orders"
    keys = ("order_id",)

    def plan(self, updates_df: DataFrame) -> DataFrame:
        return (
            updates_df.filter(col("order_id").isNotNull())
            .dropDuplicates(["update_id"])
            .groupBy("order_id")
            .agg(_latest_order_state(), count("*").alias("versions"))
            .select("order_id", "winner.*", "versions")
            .select("order_id", "update_id", "changed_at", *_STATE_COLUMNS, "versions")
        )


class OverdueOrders(StreamJob):
    """Tracks unshipped orders whose required date is before the feed's latest event time.

    The result is recomputed after every micro-batch, since advancing event time alone can make an
    order overdue. It is computed from a table of open orders only, so shipped orders add no cost.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.open_orders = StoredTable(spark, folder, "open_orders")
        self._clock = RunningMaximum(spark, folder, "changed_at")
        self._overdue = StoredTable(spark, folder, "overdue_orders")

    def plan(self, updates_df: DataFrame) -> DataFrame:
        # Keep updates with a null order ID, as one row, because they still advance event time.
        return (
            updates_df.groupBy("order_id")
            .agg(_latest_order_state())
            .select("order_id", "winner.*")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits its state only when the batch is fully consumed, even on a replay.
        changed_df = checkpoint(batch_df)
        is_open = col("order_id").isNotNull() & ~col("is_deleted") & ~is_shipped()
        open_df = changed_df.filter(is_open & col("required_date").isNotNull()).select(
            "order_id", "customer_id", "ship_country", "required_date"
        )
        if self.open_orders.exists():
            open_df = open_df.union(
                self.open_orders.read().join(changed_df, "order_id", "left_anti")
            )
        self.open_orders.replace(open_df.hint("rebalance"), batch_id)
        self._clock.include(changed_df, batch_id)

        max_event_time = self._clock.value()
        overdue_df = self.open_orders.read().filter(
            col("required_date") < max_event_time
        )
        days_overdue = days_between(due_day(), max_event_time.cast("date"))
        self._overdue.replace(
            overdue_df.withColumn("days_overdue", days_overdue), batch_id
        )

    def result(self) -> DataFrame:
        return self._overdue.read()


def _latest_order_state() -> Column:
    return F.max(struct(*PRECEDENCE_COLUMNS, *_STATE_COLUMNS)).alias("winner")
