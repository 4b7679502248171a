"""Tests for product revenue rankings and sales table reconciliation."""

import pytest

from orderlens.jobs import sales_table
from orderlens.operators import products
from orderlens.queries.support import cast_decimals_to_double
from orderlens.sources.tables import read_table
from tests import samples
from tests.comparison import assert_same_rows


def test_product_revenue_groups_by_name_and_includes_lines_without_header(example):
    assert_same_rows(
        cast_decimals_to_double(products.product_revenue(example)),
        [("Bolt", 1100.0), ("Gear", 480.0), ("Nut", 71.005)],
    )


def test_top_products_break_ties_by_name(spark):
    names = list("KJIHGFEDCBA")
    book = samples.book(
        spark,
        products=list(enumerate(names)),
        order_details=[(1, product_id, 5, 1, 0) for product_id in range(11)],
    )
    gaps = products.compute_revenue_gaps(products.product_revenue(book)).collect()
    assert [row.product_name for row in gaps] == sorted(names)[:10]
    assert gaps[-1].gap_to_next == 0


def test_failed_reconciliation_preserves_sales_table(
    spark, example, tmp_path, monkeypatch
):
    original = sales_table.build_sales_table(example, str(tmp_path))
    monkeypatch.setattr(
        sales_table, "sales_lines", lambda _: original.dropna(subset="customer_id")
    )
    with pytest.raises(sales_table.ReconciliationError, match="11.*instead of.*12"):
        sales_table.build_sales_table(example, str(tmp_path))
    assert_same_rows(read_table(spark, str(tmp_path), "sales"), original)
