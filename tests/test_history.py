"""Backfilling and recomputing the quarterly history table."""

from datetime import date

import pytest

from orderlens.jobs.history import QuarterlyHistory
from orderlens.sources.stored_table import StoredTable
from tests import samples
from tests.comparison import assert_same_rows
from tests.samples import header

Q1 = date(2024, 3, 31)
Q2 = date(2024, 6, 30)
Q3 = date(2024, 9, 30)


def book(spark, price, days=("2024-01-15", "2024-04-15", "2024-07-15")):
    return samples.book(
        spark,
        customers=[(1, "Alder")],
        order_headers=[header(order_id, 1, day) for order_id, day in enumerate(days)],
        order_details=[(order_id, 1, price, 1, 0) for order_id in range(len(days))],
    )


def spend(history):
    return history.read().select("quarter_end", "monetary")


def test_recompute_overwrites_only_the_requested_quarter(spark, tmp_path):
    history = QuarterlyHistory(spark, str(tmp_path))
    history.backfill(book(spark, 10))
    history.redo(book(spark, 100), [Q2])
    assert_same_rows(spend(history), [(Q1, 10), (Q2, 200), (Q3, 30)])
    history.redo(book(spark, 100, days=["2024-04-15"]), [Q1])
    assert_same_rows(spend(history), [(Q2, 200), (Q3, 30)])


def test_backfill_completes_missing_quarters_after_interruption(
    spark, tmp_path, monkeypatch
):
    history = QuarterlyHistory(spark, str(tmp_path))
    history.redo(book(spark, 1), [Q1, Q2])
    with monkeypatch.context() as patch, pytest.raises(samples.Stop):
        patch.setattr(StoredTable, "replace", samples.stop)
        history.redo(book(spark, 10), [Q3])
    assert_same_rows(spend(history), [(Q1, 1), (Q2, 2)])
    history.backfill(book(spark, 10))
    assert_same_rows(spend(history), [(Q1, 1), (Q2, 20), (Q3, 30)])
