"""Test revenue shares, the Herfindahl-Hirschman index (HHI) and top contributors (whales)."""

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.operators import concentration
from orderlens.operators.products import product_revenue
from orderlens.plans.literals import create_literal_df


def make_revenue_df(spark, values, multiplier="1"):
    rows = [
        (f"name {index}", Decimal(value) * Decimal(multiplier))
        for index, value in enumerate(values)
    ]
    return create_literal_df(spark, rows, "name string, revenue decimal(38,8)")


def test_worked_example(example):
    dimensions = concentration.revenue_dimensions(
        concentration.account_spend(example), product_revenue(example)
    )
    bands = concentration.concentration_bands(dimensions).collect()
    assert {row.dimension: round(row.hhi, 2) for row in bands} == {
        "customer": 4591.15,
        "product": 5302.78,
    }
    top_contributors = (
        concentration.whales(dimensions).orderBy("dimension", "position").collect()
    )
    assert [(row.name, round(row.revenue_share, 2)) for row in top_contributors] == [
        ("Alder", 62.45),
        ("Birch", 23.42),
        ("Fir", 11.71),
        ("Bolt", 66.63),
        ("Gear", 29.07),
    ]


@pytest.mark.parametrize(
    ("values", "hhi", "band"),
    [
        ([1, 1, 1, 1], 2500, "MODERATE CONCENTRATION"),
        ([10_000, 10_000, 10_000, "10000.01"], 2500, "HIGH CONCENTRATION"),
        ([10**15 + 7] * 3 + ["1000000000000006.999"], 2500, "HIGH CONCENTRATION"),
        (["-987654321098765.432"] * 4, 2500, "MODERATE CONCENTRATION"),
        ([10**15] * 10, 1000, "HEALTHY DIVERSIFICATION"),
        ([20, 20, 15, 15, 10, 10, 5, 5], 1500, "HEALTHY DIVERSIFICATION"),
        ([7], 10_000, "HIGH CONCENTRATION"),
        ([5, -5], 0, "HEALTHY DIVERSIFICATION"),
        ([], 0, "HEALTHY DIVERSIFICATION"),
    ],
)
def test_band_thresholds_are_scale_invariant(spark, values, hhi, band):
    dimensions = {
        multiplier: make_revenue_df(spark, values, multiplier)
        for multiplier in ["1", "0.07", "1234.56789"]
    }
    for row in concentration.concentration_bands(dimensions).collect():
        assert (row.hhi, row.band) == (pytest.approx(hhi), band)


def test_ten_equal_shares_all_qualify_as_top_contributors(spark):
    assert (
        concentration.whales({"any": make_revenue_df(spark, [1] * 10, "0.07")}).count()
        == 10
    )


def test_top_contributors_are_largest_losses_when_total_is_negative(spark):
    top_contributors_df = concentration.whales(
        {"any": make_revenue_df(spark, [-3, -9, 2])}
    ).orderBy("position")
    assert [row.revenue for row in top_contributors_df.collect()] == [-9, -3]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=30))
def test_hhi_equals_sum_of_squared_shares(spark, cents):
    revenue_df = make_revenue_df(spark, cents, "0.01")
    shares = [
        row.revenue_share
        for row in concentration.with_shares(revenue_df, "revenue").collect()
    ]
    hhi = concentration.concentration_bands({"any": revenue_df}).first().hhi
    assert sum(shares) == pytest.approx(100)
    assert hhi == pytest.approx(sum(share**2 for share in shares))
