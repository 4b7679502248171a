"""Customer segmentation queries based on recency, frequency and monetary (RFM) scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlens.jobs.history import QuarterlyHistory
from orderlens.jobs.report_run import export_roster, export_segments
from orderlens.operators import rfm, rfm_history, segments
from orderlens.plans.lineage import checkpoint
from orderlens.queries.support import (
    cast_decimals_to_double,
    resolve_export_folder,
    resolve_output_dir,
)
from orderlens.reports import charts, rosters
from orderlens.sources.tables import read_order_book


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's days since last order, order count and lifetime spend."""
    return cast_decimals_to_double(rfm.rfm_base(read_order_book(spark, data_dir)))


def rfm_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each account's RFM quintile scores and segment, and export them as CSV."""
    account_segments = checkpoint(_segments(spark, data_dir))
    export_segments(resolve_export_folder(spark, out_dir), account_segments)
    return cast_decimals_to_double(account_segments)


def rfm_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by spend, with RFM scores computed across all accounts."""
    return cast_decimals_to_double(
        rfm.get_top_spenders(rfm.compute_rfm_scores(read_order_book(spark, data_dir)))
    )


def rfm_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment accounts per destination, so small markets get their own quintiles."""
    return cast_decimals_to_double(
        rfm.rfm_segments(read_order_book(spark, data_dir), by=["ship_country"])
    )


def rfm_quarterly_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill and return the table of quarter-end RFM scores and segments."""
    history = QuarterlyHistory(spark, resolve_output_dir(spark, out_dir))
    history.backfill(read_order_book(spark, data_dir))
    return cast_decimals_to_double(history.read())


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the migration of accounts and their spend between segments over the last 90 days."""
    return cast_decimals_to_double(
        rfm_history.compute_segment_migration(read_order_book(spark, data_dir))
    )


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account count per segment, largest first, as bar chart data."""
    return charts.build_segment_bar_data(_segments(spark, data_dir))


def segment_profile_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's mean recency, frequency and spend as labelled heatmap cells."""
    return cast_decimals_to_double(
        charts.build_segment_heatmap_data(_segments(spark, data_dir))
    )


def rfm_scatter_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data of spend against recency, with the top three spenders flagged."""
    return cast_decimals_to_double(
        charts.build_rfm_scatter_data(checkpoint(_segments(spark, data_dir)))
    )


def segment_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with its segment size and RFM code, as a table for downstream tools."""
    return cast_decimals_to_double(
        segments.segment_roster(checkpoint(_segments(spark, data_dir)))
    )


def customer_roster_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the Markdown roster of all accounts by segment, and return its numbered lines."""
    roster = rosters.render_markdown_roster(checkpoint(_segments(spark, data_dir)))
    export_roster(resolve_export_folder(spark, out_dir), roster)
    return roster.drop("is_data")


def segment_roster_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fixed-width roster of all accounts, and return each segment's numbered lines."""
    roster = rosters.render_text_roster(checkpoint(_segments(spark, data_dir)))
    resolve_export_folder(spark, out_dir).write_document("segment_roster.txt", roster)
    return roster.filter(col("line") != "").drop("is_data")


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by spend for each segment."""
    book = read_order_book(spark, data_dir)
    return cast_decimals_to_double(
        segments.get_segment_top_products(book, rfm.rfm_segments(book))
    )


def at_risk_late_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an outreach list of high-value accounts at risk of churn, with their late shipments."""
    book = read_order_book(spark, data_dir)
    return cast_decimals_to_double(
        segments.find_at_risk_late_accounts(book, rfm.rfm_segments(book))
    )


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segments(read_order_book(spark, data_dir))
