"""Tests for the reports that join order lines to both customers and products."""

import re

import pytest
from pyspark.sql.functions import lit

from orderlens.operators import concentration, sales, segments
from orderlens.plans import joins
from orderlens.queries.risk import whale_loss_impact
from orderlens.queries.segmentation import segment_top_products
from orderlens.queries.support import load_sql
from tests import samples
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan

# Synthetic data with null, duplicate, shared and unmatched values in every table.
EDGE_CASE_BOOK = {
    "customers": [
        *[(1, "Alder"), (1, "Alder"), (1, "Birch"), (2, "Alder"), (3, None), (4, None)],
        *[(5, ""), (6, "Unpriced"), (7, "Even"), (8, "Idle"), (None, "Lost")],
    ],
    "products": [
        *[
            (1, "Bolt", 1),
            (1, "Bolt", 1),
            (1, "Screw", 2),
            (2, "Bolt", 1),
            (3, None, None),
        ],
        *[(4, None, 2), (5, "", 3), (6, "Écrou", 3), (7, "axle", 3), (8, "Zinc", 3)],
        *[(None, "Lost", 1), *((20 + n, f"Part {9 - n}", 4) for n in range(10))],
    ],
    "order_headers": [
        *[(10, 1), (10, 1), (10, 3), (11, 2), (12, 4), (13, 5), (14, 6), (15, 7)],
        *[(16, None), (17, 99), (18, 2), (None, 1)],
    ],
    "order_details": [
        *[
            (10, 1, 10, 2, 0.1),
            (10, 1, 10, 2, 0.1),
            (10, 1, None, 5, 0),
            (10, 3, 50, 3, 0),
        ],
        *[(11, 2, 1.0001, 7, 0.3333), (11, 99, 40, 1, 0), (11, None, 30, 1, 0)],
        *[(12, 4, 20, 1, 0), (12, 2, 5, None, 0), (14, 1, 3, 1, None)],
        *((13, product, 2, 1, 0) for product in [3, 5, 6, 7, 8, *range(20, 30)]),
        *[(15, 5, 4, 1, 0), (15, 6, 4, -1, 0), (16, 1, 9, 1, 0), (17, 2, 9, 1, 0)],
        *[(99, 1, 9, 1, 0), *[(None, 1, 9, 1, 0)] * 4, ()],
    ],
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_BOOK)


@pytest.fixture(scope="module")
def crowd(spark):
    """Build an order book where 200 accounts buy the same three products, account 0 in bulk."""
    return samples.book(
        spark,
        customers=[(n, f"Account {n}") for n in range(200)],
        products=[(1, "Bolt", 1), (2, "Gear", 1), (3, "Nut", 1)],
        order_headers=[(n, n) for n in range(200)],
        order_details=[
            (n, k, k, 1 if n else 801, 0) for n in range(200) for k in (1, 2, 3)
        ],
    )


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_shuffle_keys(df):
    """Execute `df` and return the set of key columns for each hash shuffle in its final plan."""
    df.collect()
    plan = get_physical_plan(df).rpartition("Initial Plan")[0]
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    return [set(re.findall(r"(\w+)#", shuffle)) for shuffle in shuffles]


@pytest.mark.parametrize("query", [segment_top_products, whale_loss_impact])
@pytest.mark.parametrize(
    ("huge_lines", "broadcast_bytes"), [(1000, 1000), (3, 1000), (3, 0)]
)
def test_edge_cases_match_reference_sql(
    spark, odd_dir, settings, monkeypatch, query, huge_lines, broadcast_bytes
):
    monkeypatch.setattr(sales, "HUGE_ORDER_LINES", huge_lines)
    settings({joins.BROADCAST_BYTES_SETTING: str(broadcast_bytes)})
    assert_matches_sql(query(spark, odd_dir), load_sql(query.__name__), odd_dir)


def test_only_large_orders_are_shuffled_twice(example, monkeypatch):
    tables = example.order_headers, example.order_details
    assert {"order_id", "product_id"} not in get_shuffle_keys(
        sales.aggregate_product_sales(*tables)
    )
    monkeypatch.setattr(sales, "HUGE_ORDER_LINES", 1)
    assert {"order_id", "product_id"} in get_shuffle_keys(
        sales.aggregate_product_sales(*tables)
    )


def test_segment_top_products_aggregates_across_accounts_before_ranking(
    crowd, monkeypatch
):
    leading_products = segments.leading_products
    row_counts = []

    def leading_products_spy(purchases, *args):
        row_counts.append(purchases.count())
        return leading_products(purchases, *args)

    monkeypatch.setattr(segments, "leading_products", leading_products_spy)
    labels = crowd.customers.withColumn("segment", lit("All"))
    assert_same_rows(
        segments.get_segment_top_products(crowd, labels, n=1),
        [("All", 1, "Nut", 3000, 200, 50.0)],
    )
    assert row_counts == [3]


def test_loss_impact_does_not_shuffle_by_customer_and_product(crowd, monkeypatch):
    spool, spooled_dfs = concentration.spool, []
    monkeypatch.setattr(
        concentration, "spool", lambda df: spooled_dfs.append(df) or spool(df)
    )
    impact = concentration.dominant_account_loss_impact(crowd)
    assert_same_rows(impact, [("Account 0", 1, 4806, 6000, 80.1, 0)])
    for step_df in [*spooled_dfs, impact]:
        assert {"customer_id", "product_id"} not in get_shuffle_keys(step_df)


def test_loss_impact_is_empty_without_dominant_accounts(crowd):
    assert (
        concentration.dominant_account_loss_impact(crowd, min_share=81).collect() == []
    )
