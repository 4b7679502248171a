"""Edge cases for money, ratio and label expressions."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, lit

from orderlens.functions import labels, money, ratios


def amount(text):
    return lit(text).cast("decimal(38,8)")


@pytest.fixture
def evaluate(spark):
    return lambda column: spark.range(1, numPartitions=1).select(column).first()[0]


def test_line_revenue_preserves_precision_at_maximum_values(spark):
    line = spark.sql(
        "SELECT 9999999999.9999 unit_price, 2147483647 quantity, -9.9999 discount"
    )
    revenue = line.select(money.line_revenue()).first()[0]
    assert revenue == Decimal(f"{99999999999999 * 2147483647 * 109999}e-8")


def test_fast_revenue_sum_matches_decimal_sum_at_every_magnitude(spark):
    def build_random_int_expr(seed, max_digits):
        """Return SQL for a pseudorandom, sometimes null, signed integer of up to `max_digits` digits."""
        modulus = f"bigint(pow(10, pmod(hash(id, {seed}), {max_digits + 1})))"
        return f"nullif(xxhash64(id, {seed}) % {modulus}, 3)"

    lines = spark.range(200_000).selectExpr(
        "id div 3 AS order_id",
        f"CAST({build_random_int_expr(1, 14)} * 0.0001 AS DECIMAL(14, 4)) AS unit_price",
        f"int({build_random_int_expr(2, 9)}) AS quantity",
        f"CAST({build_random_int_expr(3, 5)} * 0.0001 AS DECIMAL(5, 4)) AS discount",
    )
    sums_match = (
        money.revenue_of_lines().eqNullSafe(F.sum(money.line_revenue())).alias("agree")
    )
    assert lines.rollup("order_id").agg(sums_match).agg(bool_and("agree")).first()[0]


@pytest.mark.parametrize(
    ("value", "copies", "expected"),
    [
        ("0.00000001", 3, "0.00000003"),
        ("-1.99999999", 2, "-3.99999998"),
        ("5.5", 0, "0"),
        ("100000000000000000000.00000001", 1000, "100000000000000000000000.00001"),
    ],
)
def test_multiply_amount_preserves_precision(evaluate, value, copies, expected):
    assert evaluate(
        money.multiply_amount(amount(value), lit(copies).cast("bigint"))
    ) == Decimal(expected)


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        ("0.3", "3", True),
        ("99999999999.99999999", "1000000000000", False),
        ("-2", "-10", True),
        ("2", "-10", False),
        ("1", "0", False),
        (None, "10", False),
    ],
)
def test_percent_threshold_is_exact_and_inclusive(evaluate, part, whole, expected):
    assert (
        evaluate(ratios.meets_percent_threshold(amount(part), amount(whole), 10))
        is expected
    )


def test_mean_just_below_midpoint_rounds_down(evaluate):
    mean = ratios.exact_mean(lit(1_004_999_999), lit(1_000_000_000))
    assert evaluate(F.round(mean, 2)) == Decimal("1.00")


@pytest.mark.parametrize(
    ("value", "places", "expected"),
    [
        ("1234.505", 2, "$1,234.51"),
        ("-5", 2, "$-5.00"),
        ("2.5", 0, "$3"),
        ("-2.5", 0, "$-3"),
        ("-0.4", 0, "$0"),
        (None, 2, None),
    ],
)
def test_format_dollars(evaluate, value, places, expected):
    assert evaluate(labels.format_dollars(amount(value), places)) == expected


def test_padding_counts_characters_and_never_truncates(evaluate):
    texts = array(*(labels.padded(lit(text), 3) for text in ["🥝", "abcd", None]))
    assert evaluate(texts) == ["🥝  ", "abcd", "   "]


def test_markdown_row_renders_nulls_as_empty_cells(evaluate):
    assert (
        evaluate(labels.format_markdown_row(lit(None), lit(7), "a|b"))
        == "|  | 7 | a|b |"
    )
