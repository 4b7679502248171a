"""Recency, frequency and monetary value (RFM) metrics, scores and segments for accounts."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_first,
    desc_nulls_last,
    lit,
    when,
)

from orderlens.functions.dates import days_between, latest_order_day
from orderlens.functions.money import round_to_cents
from orderlens.model import OrderBook
from orderlens.operators.sales import account_totals
from orderlens.plans.ranking import top_k, with_tiles

DEFAULT_NUM_TILES = 5
METRIC_COLUMNS = ("recency", "frequency", "monetary")
SCORE_COLUMNS = ("r_score", "f_score", "m_score")

AT_RISK = "At Risk / Can't Lose"

# Maps each segment to a predicate on the three scores. The first match wins.
SegmentRules = Mapping[str, Callable[[Column, Column, Column], Column]]
SEGMENT_RULES: SegmentRules = {
    "Champions": lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4),
    AT_RISK: lambda r, f, m: (r <= 2) & ((f >= 4) | (m >= 4)),
    "Loyal Customers": lambda r, f, m: (f >= 3) & (m >= 3),
    "New Customers": lambda r, f, m: (r >= 4) & (f <= 2),
    "Hibernating": lambda r, f, m: lit(True),
}


def compute_rfm_metrics(
    totals: DataFrame, reference_date: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Derive ``recency``, ``frequency`` and unrounded ``monetary`` from account totals.

    Recency is the number of days from the last order to `reference_date`.
    """
    return totals.select(
        *by,
        "company_name",
        days_between("last_order_day", reference_date).alias("recency"),
        col("orders").alias("frequency"),
        col("revenue").alias("monetary"),
    )


def round_monetary(metrics: DataFrame) -> DataFrame:
    """Round ``monetary`` to cents."""
    return metrics.withColumn("monetary", round_to_cents("monetary"))


def score(
    metrics: DataFrame, by: Sequence[str] = (), tiles: int = DEFAULT_NUM_TILES
) -> DataFrame:
    """Score each metric in equal-count tiles, 1 being worst, breaking ties by company name.

    Spend is ranked before it is rounded to cents. Tiles are computed within each `by` group.
    """
    orderings = {
        "r_score": ("recency", desc_nulls_first),
        "f_score": ("frequency", asc_nulls_last),
        "m_score": ("monetary", asc_nulls_last),
    }
    return round_monetary(with_tiles(metrics, orderings, "company_name", tiles, by))


def segment(scores: DataFrame, rules: SegmentRules = SEGMENT_RULES) -> DataFrame:
    """Add the ``segment`` of the first rule that a row's scores satisfy."""
    score_cols = [col(name) for name in SCORE_COLUMNS]
    matches = (when(rule(*score_cols), label) for label, rule in rules.items())
    return scores.withColumn("segment", coalesce(*matches))


def rfm_base(book: OrderBook, as_of: datetime.date | None = None) -> DataFrame:
    """Return each account's days since last order, distinct order count and spend rounded to cents.

    Recency is relative to the book's latest order day. `as_of` overrides that reference date but
    does not filter any rows.
    """
    return round_monetary(
        compute_rfm_metrics(account_totals(book), _anchor(book, as_of))
    )


def compute_rfm_scores(
    book: OrderBook,
    by: Sequence[str] = (),
    as_of: datetime.date | None = None,
    tiles: int = DEFAULT_NUM_TILES,
) -> DataFrame:
    """Return the `rfm_base` metrics and their scores, optionally grouped by header columns."""
    return score(
        compute_rfm_metrics(account_totals(book, *by), _anchor(book, as_of), by),
        by,
        tiles,
    )


def rfm_segments(
    book: OrderBook, by: Sequence[str] = (), as_of: datetime.date | None = None
) -> DataFrame:
    """Return `compute_rfm_scores` with each account's segment."""
    return segment(compute_rfm_scores(book, by, as_of))


def spend_sort_order() -> list[Column]:
    """Return the sort order for accounts: spend descending, then company name."""
    return [desc_nulls_last("monetary"), asc_nulls_last("company_name")]


def get_top_spenders(accounts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` accounts by ``monetary``, with their rank."""
    return top_k(accounts, spend_sort_order(), n)


def _anchor(book: OrderBook, as_of: datetime.date | None) -> Column:
    return lit(as_of) if as_of else latest_order_day(book.order_headers)
