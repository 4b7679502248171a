"""Materialised account totals and segments, refreshed after order changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from orderlens.functions.dates import latest_order_day
from orderlens.incremental.account_deltas import AFTER, BEFORE, apply_account_deltas
from orderlens.incremental.order_store import OrderChanges, OrderStore
from orderlens.model import OrderBook
from orderlens.operators import rfm
from orderlens.operators.sales import (
    account_totals,
    filter_by_customers,
    filter_by_orders,
)
from orderlens.plans.joins import join_null_safe, union_all
from orderlens.plans.lineage import checkpoint
from orderlens.sources.stored_table import KeyedTable, StoredTable


class SegmentView:
    """Account totals and segments, tagged with the order store version they reflect.

    A refresh upserts totals for the affected accounts only. Scores are relative, so they are then
    recomputed for all accounts, from the stored totals rather than from the orders.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._totals = KeyedTable(spark, folder, "account_totals", ["company_name"])
        self._segments = StoredTable(spark, folder, "account_segments")

    def refresh(
        self,
        store: OrderStore,
        customers: DataFrame,
        details: DataFrame,
        up_to: int | None = None,
    ) -> None:
        """Refresh the view to store version `up_to` (default: latest), unless already up to date.

        Customers and order lines must be unchanged since earlier refreshes.
        """
        last_version = self._totals.last_batch()
        version = up_to or store.version()
        headers = store.orders(version)
        book = OrderBook.of(
            customers=customers, order_headers=headers, order_details=details
        )
        if last_version is None:
            self._totals.replace(account_totals(book), batch=version)
        elif last_version < version:
            self._totals.upsert(
                self._touched_totals(book, store.changes(last_version, version)),
                version,
            )

        if not self._segments.has_batch(version):
            # A row with a zero order count is the tombstone for an account with no orders left.
            totals = self._totals.read_batch(version).filter(col("orders") > 0)
            scores = rfm.score(
                rfm.compute_rfm_metrics(totals, latest_order_day(headers))
            )
            self._segments.replace(rfm.segment(scores), batch=version)

    def segments(self, version: int | None = None) -> DataFrame:
        """Return the scored accounts for a refreshed store version (default: the last refresh)."""
        return (
            self._segments.read()
            if version is None
            else self._segments.read_batch(version)
        )

    def _touched_totals(self, book: OrderBook, changes: OrderChanges) -> DataFrame:
        changed_orders = union_all(
            df.withColumn("side", lit(side))
            for side, df in zip((BEFORE, AFTER), changes)
        )
        deltas = account_totals(filter_by_orders(book, changed_orders), "side")
        adjusted = checkpoint(apply_account_deltas(self._totals.read(), deltas))

        to_recompute = adjusted.filter("needs_recount")
        customers = join_null_safe(
            book.customers, to_recompute, ["company_name"], "left_semi"
        )
        recomputed = account_totals(filter_by_customers(book, customers))
        return (
            adjusted.filter(~col("needs_recount"))
            .drop("needs_recount")
            .unionByName(recomputed)
        )


def compare_segments(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return accounts from either snapshot with new metrics, old segment and ``change`` type."""
    old_segment = col("old_segment")
    new_segment = col("segment")
    change_type = (
        when(old_segment.isNull(), "added")
        .when(new_segment.isNull(), "removed")
        .when(old_segment != new_segment, "moved")
        .otherwise("same")
    )
    previous = old_df.select("company_name", new_segment.alias("old_segment"))
    joined = join_null_safe(
        new_df.drop(*rfm.SCORE_COLUMNS), previous, ["company_name"], "full"
    )
    return joined.withColumn("change", change_type)
