"""Tests for recency, frequency and monetary (RFM) metrics, scores and segments."""

import datetime
from decimal import Decimal

from pyspark.sql.functions import lit

from orderlens.operators import rfm
from orderlens.queries.support import cast_decimals_to_double
from orderlens.reports import charts
from tests import samples
from tests.comparison import assert_same_rows
from tests.samples import header


def test_rfm_segments_match_worked_example(example):
    assert_same_rows(
        cast_decimals_to_double(rfm.rfm_segments(example)),
        [
            ("Birch", 71, 2, 300.0, 1, 3, 4, "At Risk / Can't Lose"),
            ("Douglas", 50, 1, 0.0, 1, 1, 1, "Hibernating"),
            ("Érable", 50, 1, 30.0, 2, 2, 2, "Hibernating"),
            ("Fir", 16, 2, 150.0, 3, 4, 3, "Loyal Customers"),
            ("Alder", 3, 3, 800.0, 4, 5, 5, "Champions"),
            ("Cedar", 1, 1, 1.01, 5, 1, 1, "New Customers"),
        ],
    )


def test_as_of_sets_reference_date_without_filtering(example):
    metrics = rfm.rfm_base(example, as_of=datetime.date(2024, 3, 29))
    recency = dict(metrics.select("company_name", "recency").collect())
    assert (len(recency), recency["Alder"], recency["Cedar"]) == (6, 1, -1)


def test_segment_rules_cover_all_score_combinations(spark):
    scores = spark.range(125).selectExpr(
        "id % 5 + 1 AS r_score",
        "id div 5 % 5 + 1 AS f_score",
        "id div 25 + 1 AS m_score",
    )
    assert dict(rfm.segment(scores).groupBy("segment").count().collect()) == {
        "Champions": 8,
        "At Risk / Can't Lose": 32,
        "Loyal Customers": 21,
        "New Customers": 20,
        "Hibernating": 44,
    }


def test_segment_accepts_custom_rules(spark):
    scores = spark.sql("FROM VALUES (5, 1, 1), (1, 1, 1) t(r_score, f_score, m_score)")
    rules = {"Fresh": lambda r, f, m: r == 5, "Other": lambda r, f, m: lit(True)}
    assert [row.segment for row in rfm.segment(scores, rules).collect()] == [
        "Fresh",
        "Other",
    ]


def test_monetary_value_is_ranked_before_rounding(spark):
    book = samples.book(
        spark,
        customers=[(1, "A"), (2, "B")],
        order_headers=[header(1, 1), header(2, 2)],
        order_details=[(1, 1, "10.004", 1, 0), (2, 1, "10.001", 1, 0)],
    )
    assert_same_rows(
        rfm.compute_rfm_scores(book).select("company_name", "monetary", "m_score"),
        [("A", Decimal("10.00"), 2), ("B", Decimal("10.00"), 1)],
    )


def test_duplicates_multiply_monetary_value_but_not_frequency(spark):
    book = samples.book(
        spark,
        customers=[(1, "A"), (1, "A"), (2, "A"), (2, "B")],
        order_headers=[header(7, 1), header(7, 1), header(7, 2)],
        order_details=[(7, 1, 10, 1, 0)],
    )
    assert_same_rows(
        cast_decimals_to_double(rfm.rfm_base(book)),
        [("A", None, 1, 50.0), ("B", None, 1, 10.0)],
    )


def test_scatter_data_accepts_custom_callouts(example):
    points = charts.build_rfm_scatter_data(
        rfm.rfm_segments(example), callouts=["Cedar"]
    )
    assert [point.company_name for point in points.filter("is_callout").collect()] == [
        "Cedar"
    ]
