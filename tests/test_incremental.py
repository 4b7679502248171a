"""The order store and its views with late-arriving, replayed and interrupted batches."""

import pytest

from orderlens.incremental.order_store import OrderStore, split_into_batches
from orderlens.incremental.segment_view import SegmentView, compare_segments
from orderlens.incremental.shipping_view import ShippingView
from orderlens.operators import rfm
from orderlens.operators.shipping import summarise_shipping_by_country, shipping_tallies
from orderlens.queries.refresh import rfm_incremental_refresh
from orderlens.queries.support import load_sql
from orderlens.sources.stored_table import StoredTable
from tests import samples
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import make_df, header, removal, update


@pytest.fixture
def feed(spark):
    return lambda *rows: make_df(spark, "order_updates", rows)


def make_order_store(headers, folder):
    store = OrderStore(headers.sparkSession, str(folder))
    store.initialise(headers)
    return store


def test_late_arriving_change_does_not_overwrite_newer_change(spark, feed, tmp_path):
    initial_headers = [header(key, country="old") for key in (1, 1, 2, 3, 4, 4, None)]
    store = make_order_store(make_df(spark, "order_headers", initial_headers), tmp_path)
    first_batch = feed(
        update(1, "2024-01-05", header(1, country="newest")),
        removal(2, "2024-01-05", 2),
        removal(3, "2024-01-05", 3),
    )
    second_batch = feed(
        update(4, "2024-01-04", header(1, country="stale")),
        update(5, "2024-01-04", header(2, country="stale")),
        update(6, "2024-01-05", header(3, country="revived")),
        removal(7, "2024-01-09", None),
    )
    store.apply(first_batch)
    store.apply(second_batch)
    version = store.version()
    store.apply(first_batch)
    store.initialise(make_df(spark, "order_headers", initial_headers))
    assert store.version() == version
    assert_same_rows(
        store.orders().select("order_id", "ship_country"),
        [(1, "newest"), (3, "revived"), (4, "old"), (4, "old"), (None, "old")],
    )


def test_batches_cover_the_feed_exactly_once(feed):
    updates = feed(
        *(
            removal(update_id, "2024-01-01", 1)
            for update_id in (-(2**63), 0, 0, 2**63 - 1)
        )
    )
    assert [batch.count() for batch in split_into_batches(updates, 3)] == [1, 2, 1]


def test_shipping_view_catches_up_after_missed_refreshes(
    spark, example, feed, tmp_path
):
    store = make_order_store(example.order_headers, tmp_path)
    ShippingView(spark, str(tmp_path)).refresh(store)
    store.apply(
        feed(
            update(
                1, "2024-04-01", header(108, 5, "2024-02-10", None, "2024-02-14", "AA")
            )
        )
    )
    store.apply(
        feed(removal(2, "2024-04-02", 101), update(3, "2024-04-02", header(102, 7)))
    )

    restarted_view = ShippingView(spark, str(tmp_path))
    for _ in range(2):
        restarted_view.refresh(store)
    assert_same_rows(
        restarted_view.report(),
        summarise_shipping_by_country(shipping_tallies(store.orders())),
    )
    assert sorted(row.ship_country for row in restarted_view.report().collect()) == [
        "AA",
        "BB",
        "CC",
    ]


def test_segment_view_matches_full_rebuild_after_interruption(
    spark, feed, tmp_path, monkeypatch
):
    names = ["Loses latest", "Loses price", "Leaves", "Joins", "Untouched"]
    orders = [(1, 0, 1), (2, 0, 20), (3, 1, 5), (4, 1, 9), (5, 2, 7), (6, 4, 8)]
    book = samples.book(
        spark,
        customers=list(enumerate(names)),
        order_headers=[
            header(order, customer, f"2024-01-{day:02}")
            for order, customer, day in orders
        ],
        order_details=[
            (order, 1, None if order == 4 else 10 * order, 1, 0)
            for order in range(1, 8)
        ],
    )
    store = make_order_store(book.order_headers, tmp_path)
    view = SegmentView(spark, str(tmp_path))
    view.refresh(store, book.customers, book.order_details)
    previous_segments = view.segments()
    store.apply(
        feed(
            removal(1, "2024-02-01", 2),
            removal(2, "2024-02-01", 3),
            update(3, "2024-02-01", header(5, 3, "2024-01-07")),
            update(4, "2024-02-01", header(7, 3, "2024-02-01")),
        )
    )
    with monkeypatch.context() as patch, pytest.raises(samples.Stop):
        patch.setattr(StoredTable, "replace", samples.stop)
        view.refresh(store, book.customers, book.order_details)
    for _ in range(2):
        view.refresh(store, book.customers, book.order_details)

    assert_same_rows(
        view.segments(), rfm.rfm_segments(book.replace(order_headers=store.orders()))
    )
    changes = {
        row.company_name: row
        for row in compare_segments(previous_segments, view.segments()).collect()
    }
    assert (changes["Leaves"].change, changes["Joins"].change) == ("removed", "added")
    assert (changes["Loses latest"].recency, changes["Loses price"].monetary) == (
        31,
        None,
    )


def test_segment_changes_are_reported_after_interruption(
    spark, messy_dir, tmp_path, monkeypatch
):
    original_apply = OrderStore.apply
    with monkeypatch.context() as patch, pytest.raises(samples.Stop):
        patch.setattr(
            OrderStore, "apply", lambda *args: samples.stop(original_apply(*args))
        )
        rfm_incremental_refresh(spark, messy_dir, str(tmp_path))
    resumed_df = rfm_incremental_refresh(spark, messy_dir, str(tmp_path))
    assert_matches_sql(resumed_df, load_sql("rfm_incremental_refresh"), messy_dir)
