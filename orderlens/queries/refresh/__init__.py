"""Incremental refresh of stored orders and derived views from the ``order_updates`` change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.incremental.order_store import OrderStore, split_into_batches
from orderlens.incremental.segment_view import SegmentView, compare_segments
from orderlens.incremental.shipping_view import ShippingView
from orderlens.queries.support import cast_decimals_to_double, resolve_output_dir
from orderlens.sources.tables import read_order_book, read_table


def order_updates_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Merge the change feed into the order store and return all orders."""
    store = _create_order_store(spark, data_dir, resolve_output_dir(spark, out_dir))
    for batch in split_into_batches(
        read_table(spark, data_dir, "order_updates"), num_batches
    ):
        store.apply(batch)
    return store.orders()


def shipping_incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Incrementally refresh the shipping report after each batch of changes, and return it."""
    out_dir = resolve_output_dir(spark, out_dir)
    store = _create_order_store(spark, data_dir, out_dir)
    view = ShippingView(spark, out_dir)
    view.refresh(store)
    for batch in split_into_batches(
        read_table(spark, data_dir, "order_updates"), num_batches
    ):
        store.apply(batch)
        view.refresh(store)
    return cast_decimals_to_double(view.report())


def rfm_incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the change feed, refresh the segments, and report which accounts changed segment.

    The baseline is always the initial snapshot of the orders, so reruns return the same rows.
    """
    book = read_order_book(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    store = _create_order_store(spark, data_dir, out_dir)
    view = SegmentView(spark, out_dir)
    baseline_version = store.initial_version()
    view.refresh(store, book.customers, book.order_details, up_to=baseline_version)
    store.apply(read_table(spark, data_dir, "order_updates"))
    view.refresh(store, book.customers, book.order_details)
    return cast_decimals_to_double(
        compare_segments(view.segments(baseline_version), view.segments())
    )


def _create_order_store(spark: SparkSession, data_dir: str, out_dir: str) -> OrderStore:
    store = OrderStore(spark, out_dir)
    store.initialise(read_order_book(spark, data_dir).order_headers)
    return store
