"""Approximate queries stay within their error bounds of the exact results."""

import math
from bisect import bisect_left

import pytest

from orderlens.operators.estimates import find_heavy_hitter_products
from orderlens.queries import estimates
from orderlens.queries.support import load_sql
from tests.comparison import assert_same_rows, fetch_sql_rows


@pytest.fixture(params=["messy_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_rfm_scores_match_percentile_rank_within_tolerance(spark, data_dir):
    rows = estimates.approx_rfm_scores(spark, data_dir).collect()
    assert_same_rows(
        (row[:4] for row in rows), fetch_sql_rows(load_sql("rfm_base"), data_dir)
    )
    for measure, sign in [("recency", -1), ("frequency", 1), ("monetary", 1)]:
        pairs = [(row[measure], row[f"{measure[0]}_score"]) for row in rows]
        assert all((value is None) == (score is None) for value, score in pairs)
        non_null_pairs = sorted(
            (sign * value, score) for value, score in pairs if value is not None
        )
        signed_values, scores = zip(*non_null_pairs)
        assert list(scores) == sorted(scores) and len(set(non_null_pairs)) == len(
            set(signed_values)
        )
        for signed_value, score in non_null_pairs:
            percentile_rank = bisect_left(signed_values, signed_value) / len(
                signed_values
            )
            assert (
                1 + int(5 * (percentile_rank - 0.002))
                <= score
                <= 1 + int(5 * (percentile_rank + 0.002))
            )


def test_active_customers_are_within_three_percent(spark, data_dir):
    sql = """
        SELECT ['country_month', 'country', 'month', 'total'][grouping(ship_country, month) + 1],
               ship_country, month, count(DISTINCT customer_id)
        FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM order_headers)
        WHERE customer_id IS NOT NULL AND month IS NOT NULL
        GROUP BY CUBE (ship_country, month)
    """
    exact = {row[:3]: row[3] for row in fetch_sql_rows(sql, data_dir)}
    rows = estimates.approx_active_customers(spark, data_dir).collect()
    assert {row[:3]: row[3] for row in rows} == pytest.approx(exact, rel=0.03, abs=1)


def test_order_value_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"""
        SELECT ship_country, list(value ORDER BY value)
        FROM (
            SELECT ship_country, sum(revenue)::DOUBLE AS value
            FROM order_headers JOIN ({load_sql("priced_lines")}) USING (order_id)
            GROUP BY ship_country, order_id
        )
        WHERE value IS NOT NULL
        GROUP BY ship_country
    """
    exact = dict(fetch_sql_rows(sql, data_dir))
    rows = estimates.approx_order_value_quantiles(spark, data_dir).collect()
    assert {row[0]: row[1] for row in rows} == {
        key: len(values) for key, values in exact.items()
    }
    for country, n, *quantiles in rows:
        for p, quantile in zip((0.5, 0.9, 0.99), quantiles):
            tolerance_window = exact[country][
                max(int((p - 0.002) * n) - 1, 0) : math.ceil((p + 0.002) * n)
            ]
            assert tolerance_window[0] - 1e-6 <= quantile <= tolerance_window[-1] + 1e-6


def test_heavy_hitter_counts_are_within_error_bounds(spark, data_dir):
    sql = "SELECT product_id, count(*) FROM order_details WHERE product_id IS NOT NULL GROUP BY 1"
    exact = dict(fetch_sql_rows(sql, data_dir))
    total = sum(exact.values())
    rows = estimates.approx_heavy_products(spark, data_dir).collect()
    assert {key for key, n in exact.items() if n >= 0.005 * total} <= {
        row[0] for row in rows
    }
    for product_id, estimate, total_lines in rows:
        assert exact[product_id] >= 0.004 * total and total_lines == total
        assert abs(estimate - exact[product_id]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counters(spark):
    product_expr = "if(id < 2000, -1, if(id % 200 = 0, -2, if(id % 256 = 1, -3, id)))"
    lines = spark.range(400_000, numPartitions=3).selectExpr(
        f"{product_expr} AS product_id"
    )
    heavy_hitters = dict(
        find_heavy_hitter_products(lines).drop("total_lines").collect()
    )
    assert heavy_hitters == pytest.approx({-1: 2000, -2: 1990}, abs=200)
