"""Tests for the query plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from orderlens.operators import baskets, copurchase, sales, shipping
from orderlens.operators.products import product_revenue
from orderlens.plans import joins
from orderlens.plans.key_ranges import build_key_range_filter
from orderlens.plans.ranking import with_position
from orderlens.sources.bucketed import read_bucketed_book, save_bucketed_book
from tests.comparison import assert_same_rows, get_physical_plan


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )


@pytest.fixture
def hot_keys_are_small(settings):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def test_scans_use_predicate_pushdown_and_column_pruning(example):
    plan = get_physical_plan(shipping.shipping_tallies(example.order_headers))
    assert "PushedFilters: [IsNotNull(shipped_date)]" in plan and "freight" not in plan
    assert "order_id" not in get_physical_plan(product_revenue(example))


def test_account_totals_avoids_windows_and_scans_order_details_once(example):
    totals = sales.account_totals(example)
    totals.collect()
    plan = get_physical_plan(totals)
    assert "Window" not in plan
    assert plan.partition("Initial Plan")[0].count("order_details.parquet") == 1


def test_order_with_many_customers_uses_skew_join(spark, hot_keys_are_small):
    headers = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS order_id",
        "hash(id) AS customer_id",
        "date(NULL) AS order_date",
    )
    totals = spark.range(60_000).selectExpr("id AS order_id", "decimal(2) AS revenue")
    order_sales = sales.build_order_sales(
        sales.aggregate_order_headers(headers, "customer_id"), totals
    )
    summary = order_sales.agg(
        sales.count_distinct_orders(), F.sum("revenue"), F.max("customer_id")
    )
    assert summary.collect()[0][:2] == (40_001, 120_000)
    assert "skew=true" in get_physical_plan(summary)


def test_drops_rare_products_before_pairing(spark):
    lines = spark.range(9).selectExpr(
        "id div 3 AS order_id", "if(id % 3 = 0, -1, id) product_id"
    )
    assert_same_rows(baskets.drop_rare_products(lines, 3), [(0, -1), (1, -1), (2, -1)])


def test_copurchase_rank_does_not_reshuffle_edges(example, monkeypatch):
    inflow, plans = copurchase._inflow, []

    def inflow_spy(*dfs):
        plans.append(get_physical_plan(inflow(*dfs)))
        return inflow(*dfs)

    monkeypatch.setattr(copurchase, "_inflow", inflow_spy)
    details = example.order_details.withColumn("order_id", lit(1))
    ranked = copurchase.copurchase_rank(details, iterations=2, links_per_slice=2)
    assert_same_rows(ranked.drop("product_id"), [(4, 0.2)] * 5)
    assert [plan.count("Exchange") for plan in plans] == [1, 1]


def test_key_range_filter_adds_narrow_range_for_outlier_key(spark):
    keys = spark.range(990_000, 1_000_000).union(spark.range(1234, 1235))
    filtered = spark.range(1_000_000).filter(build_key_range_filter(keys, "id"))
    assert filtered.count() == 10_001


def test_duplicate_keys_in_every_table_do_not_cause_join_explosion(spark, example):
    """A naive join of these tables would produce 10^15 rows."""
    copies = spark.range(100_000)
    book = example.replace(
        customers=copies.selectExpr("1 AS customer_id", "'Alder' AS company_name"),
        order_headers=copies.selectExpr(
            "7 AS order_id", "1 AS customer_id", "date(NULL) order_date"
        ),
        order_details=copies.selectExpr(
            "7 AS order_id", "2 unit_price", "1 quantity", "0 discount"
        ),
    )
    assert_same_rows(sales.account_totals(book), [("Alder", None, 1, 2 * 10**15)])


def test_large_order_with_many_customers_does_not_cause_join_explosion(spark):
    """A naive join of these tables would produce 10^10 rows."""
    headers = spark.range(20_000).selectExpr("7 AS order_id", "id AS customer_id")
    details = spark.range(500_000).selectExpr(
        "7 AS order_id",
        "id % 2 AS product_id",
        "2 AS unit_price",
        "1 AS quantity",
        "0 AS discount",
    )
    purchases = sales.aggregate_product_sales(headers, details, "customer_id")
    assert_same_rows(
        purchases.groupBy("quantity", "revenue").count(), [(250_000, 500_000, 40_000)]
    )


def test_null_safe_join_to_own_aggregate_uses_skew_join(spark, hot_keys_are_small):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) key", "hash(id) x"
    )
    joined = joins.join_null_safe(df, df.groupBy("key").count(), ["key"])
    summary = joined.agg(F.max("count"), F.max("x"))
    assert summary.collect()[0][0] == 20_000
    assert "skew=true" in get_physical_plan(summary)


def test_ranking_distributes_large_group_across_partitions(spark):
    df = spark.range(50_000).withColumn("market", lit("only"))
    ranked = with_position(df, [desc("id")], ["market"])
    assert (
        ranked.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 20_000
    )


@pytest.mark.parametrize(("limit", "fits"), [("24", True), ("23", False)])
def test_broadcast_depends_on_measured_size(spark, settings, limit, fits):
    settings({joins.BROADCAST_BYTES_SETTING: limit})
    df, keys = spark.range(10), spark.range(3)
    assert (
        "Broadcast" in get_physical_plan(df.join(joins.broadcast_if_small(keys), "id"))
    ) == fits
    assert joins.prefilter_by_keys(df, keys, "id").count() == (3 if fits else 10)


@pytest.mark.parametrize("wide", ["repeat('x', 2000)", "sequence(1, 1000)"])
def test_wide_rows_over_size_limit_are_not_broadcast(spark, settings, wide):
    settings({joins.BROADCAST_BYTES_SETTING: "1000"})
    wide_df = joins.broadcast_if_small(
        spark.range(1).selectExpr("id", f"{wide} AS content")
    )
    assert "Broadcast" not in get_physical_plan(spark.range(10).join(wide_df, "id"))


def test_bucketed_tables_join_on_order_id_without_shuffle(spark, example):
    for _ in range(2):
        save_bucketed_book(example, "bucketed", buckets=3)
    totals = sales.account_totals(read_bucketed_book(spark, "bucketed"))
    assert "hashpartitioning(order_id" in get_physical_plan(
        sales.account_totals(example)
    )
    assert "hashpartitioning(order_id" not in get_physical_plan(totals)
    assert_same_rows(totals, sales.account_totals(example))


def test_skewed_orders_are_excluded_from_buckets_but_included_on_read(spark, example):
    line = example.order_details.dropna().orderBy("order_id", "product_id").limit(1)
    copies = line.withColumn("copy", explode(sequence(lit(1), lit(200))))
    hot_key = when(col("copy") > 100, col("order_id"))
    details = example.order_details.union(
        copies.withColumn("order_id", hot_key).drop("copy")
    )
    book = example.replace(order_details=details)
    save_bucketed_book(book, "overflowing", buckets=3, max_order_rows=50)
    line_counts = spark.table("overflowing.order_details").groupBy("order_id").count()
    assert 0 < max(row["count"] for row in line_counts.collect()) <= 50
    assert_same_rows(read_bucketed_book(spark, "overflowing").order_details, details)
