"""Tests for days to ship, late shipment rates and the open order backlog."""

from datetime import date

from orderlens.operators import shipping
from orderlens.queries.support import cast_decimals_to_double
from tests.comparison import assert_same_rows
from tests.samples import make_df, header


def shipments(country, late_count, total_count, shipped_date="2024-01-10"):
    due_dates = ["2023-12-01"] * late_count + ["2024-12-01"] * (
        total_count - late_count
    )
    return [
        header(1, 1, "2023-11-01", due_date, shipped_date, country)
        for due_date in due_dates
    ]


def test_shipping_summary_matches_worked_example(example):
    assert_same_rows(
        cast_decimals_to_double(
            shipping.summarise_shipping_by_country(
                shipping.shipping_tallies(example.order_headers)
            )
        ),
        [("BB", 3, 5.33, 0), ("AA", 2, 5.0, 1), ("CC", 3, 2.67, 0), (None, 1, -1.0, 0)],
    )


def test_shipment_after_due_time_on_same_day_is_late(spark):
    rows = [header(1, 1, "2024-01-01", "2024-01-05", "2024-01-05 09:00:00")]
    metrics = shipping.shipping_tallies(make_df(spark, "order_headers", rows))
    assert metrics.first().late_shipments == 1


def test_hotspot_threshold_includes_exactly_fifteen_percent(spark):
    rows = (
        shipments("Edge", 3, 20) + shipments("Below", 2, 14) + shipments("Worst", 1, 1)
    )
    hotspots = shipping.find_late_hotspots(
        shipping.shipping_tallies(make_df(spark, "order_headers", rows))
    )
    assert_same_rows(hotspots, [(1, "Worst", 1, 1, 100.0), (2, "Edge", 20, 3, 15.0)])


def test_rolling_late_rate_uses_28_day_window(spark):
    daily_late_counts = [
        ("2024-01-01", 1),
        ("2024-01-28", 0),
        ("2024-01-29", 0),
        ("2024-01-30", 1),
    ]
    rows = [
        row for day, count in daily_late_counts for row in shipments("A", count, 1, day)
    ]
    rates = shipping.compute_rolling_late_rates(
        make_df(spark, "order_headers", rows)
    ).orderBy("ship_day")
    assert [
        (row.shipments, row.is_hotspot, row.is_new_hotspot) for row in rates.collect()
    ] == [
        (1, True, True),
        (2, True, False),
        (2, False, False),
        (3, True, True),
    ]


def test_backlog_handles_sentinel_dates(spark):
    rows = [
        header(1, 1, "2024-01-01", "1900-01-01", "9999-12-31", "A"),
        header(2, 1, "2024-03-01", "9999-12-31", None, "B"),
    ]
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    assert_same_rows(
        shipping.compute_open_order_backlog(make_df(spark, "order_headers", rows)),
        [
            ("A", january, 1, 1),
            ("A", march, 1, 1),
            ("B", january, 0, 0),
            ("B", march, 1, 0),
        ],
    )


def test_week_start_is_independent_of_session_time_zone(spark, settings):
    headers = make_df(
        spark, "order_headers", shipments("A", 0, 1, "2024-03-31 23:30:00")
    )
    settings({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    assert shipping.count_weekly_shipments(headers).first().week_start == date(
        2024, 3, 25
    )
