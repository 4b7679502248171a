"""Per-account recency, frequency and monetary (RFM) metrics from order header and line streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from orderlens.functions.dates import order_day
from orderlens.functions.money import revenue_of_lines
from orderlens.incremental.account_deltas import AFTER, BEFORE, apply_account_deltas
from orderlens.operators import rfm
from orderlens.operators.sales import build_order_sales, summarise_accounts
from orderlens.plans.joins import union_all
from orderlens.plans.key_ranges import build_key_range_filter
from orderlens.plans.lineage import checkpoint
from orderlens.sources.stored_table import KeyedTable, StoredTable
from orderlens.streaming.job import RunningMaximum, StreamJob


class AccountMetrics(StreamJob):
    """Maintains account totals regardless of the delay between an order line and its header.

    A stream-stream join would keep every raw row in state and skew a repeated order onto one task.
    Instead, each batch is pre-aggregated per order and stored in a table sorted by order ID. Only
    the key ranges affected by a batch are read. Those orders are then totalled before and after the
    batch, and the delta is applied to their accounts.
    """

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame):
        super().__init__(spark, folder)
        self._customers = customers
        self.held = StoredTable(spark, folder, "held_order_parts", sorted_by="order_id")
        self._totals = KeyedTable(spark, folder, "account_totals", ["company_name"])
        self._anchor = RunningMaximum(spark, folder, "last_order_day")

    def plan(self, headers: DataFrame, details: DataFrame) -> DataFrame:
        header_events = headers.select(
            "order_id",
            lit(True).alias("is_header"),
            "customer_id",
            order_day().alias("day"),
        )
        line_events = details.select(
            "order_id",
            lit(False).alias("is_header"),
            "unit_price",
            "quantity",
            "discount",
        )
        return union_all([header_events, line_events])

    def store(self, batch_df: DataFrame, batch: int) -> None:
        partial_aggs = checkpoint(
            batch_df.groupBy("order_id", "is_header", "customer_id").agg(
                count("*").alias("copies"),
                F.max("day").alias("last_order_day"),
                revenue_of_lines().alias("revenue"),
            )
        )
        # Update the totals first, while the stored partial aggregates still exclude this batch.
        if not self._totals.has_batch(batch):
            self._totals.upsert(self._touched_totals(partial_aggs), batch)
        self._anchor.include(partial_aggs, batch)
        self.held.append(partial_aggs, batch)

    def result(self) -> DataFrame:
        batch = self._anchor.last_batch()
        return rfm.round_monetary(
            rfm.compute_rfm_metrics(
                self._totals.read_batch(batch), self._anchor.value()
            )
        )

    def _touched_totals(self, partial_aggs: DataFrame) -> DataFrame:
        if not self._totals.exists():
            return self._account_totals(partial_aggs)
        candidate_aggs = self.held.read().filter(
            build_key_range_filter(partial_aggs, "order_id")
        )
        prior_aggs = checkpoint(
            candidate_aggs.join(partial_aggs, "order_id", "left_semi")
        )
        contributions = union_all(
            self._account_totals(aggs).withColumn("side", lit(side))
            for side, aggs in [
                (BEFORE, prior_aggs),
                (AFTER, prior_aggs.unionByName(partial_aggs)),
            ]
        )
        # The input is append-only, so there are no deletions that would require a recount.
        return apply_account_deltas(self._totals.read(), contributions).drop(
            "needs_recount"
        )

    def _account_totals(self, partial_aggs: DataFrame) -> DataFrame:
        header_aggs = partial_aggs.filter("is_header").drop("is_header", "revenue")
        line_aggs = partial_aggs.filter(~col("is_header"))
        order_totals = line_aggs.groupBy("order_id").agg(
            F.sum("revenue").alias("revenue")
        )
        return summarise_accounts(
            build_order_sales(header_aggs, order_totals), self._customers
        )
