"""Rosters of all accounts, sorted alphabetically by segment and then by descending spend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc_nulls_first, col, lit, posexplode, upper

from orderlens.functions.labels import (
    format_dollars,
    format_markdown_header,
    format_markdown_row,
    padded,
    text,
)
from orderlens.operators.rfm import spend_sort_order
from orderlens.operators.segments import rfm_code, count_customers_by_segment
from orderlens.plans.joins import union_all
from orderlens.plans.literals import create_literal_df
from orderlens.plans.ranking import with_position

ROSTER_TITLE = "Active Customer Roster Report"
NAME_WIDTH = 40
DIVIDER = "-" * 60


def render_markdown_roster(segments: DataFrame, title: str = ROSTER_TITLE) -> DataFrame:
    """Render a Markdown roster with one table per segment and line numbers in ``line_no``."""
    header_lines = [
        text("## Segment: ", _format_segment_heading()),
        *format_markdown_header("Company Name", "Lifetime Spend", "RFM Score"),
    ]
    account_line = format_markdown_row(
        col("company_name"), format_dollars(col("monetary")), rfm_code()
    )
    # The title lines have a null segment, so they sort first.
    title_lines = create_literal_df(
        segments.sparkSession,
        [(0, f"# {title}", False), (1, "", False)],
        "slot int, line string, is_data boolean",
    )
    lines = union_all(
        [_build_segment_blocks(segments, header_lines, account_line), title_lines]
    )
    numbered_lines = with_position(
        lines, [asc_nulls_first("segment"), col("slot"), *spend_sort_order()]
    )
    return numbered_lines.select(
        col("position").alias("line_no"), "line", "is_data"
    ).orderBy("line_no")


def render_text_roster(segments: DataFrame) -> DataFrame:
    """Render a fixed-width roster with lines numbered by ``position`` within each ``segment``."""
    header_lines = [
        lit(DIVIDER),
        text("📦 SEGMENT: ", _format_segment_heading()),
        lit(DIVIDER),
    ]
    name = padded(col("company_name"), NAME_WIDTH)
    spend = format_dollars(col("monetary"))
    account_line = text("• ", name, " | Spend: ", spend, " | (", rfm_code(), ")")
    lines = _build_segment_blocks(segments, header_lines, account_line)
    numbered_lines = with_position(
        lines, [col("slot"), *spend_sort_order()], by=["segment"]
    )
    return numbered_lines.select("segment", "position", "line", "is_data").orderBy(
        "segment", "position"
    )


def _format_segment_heading() -> Column:
    return text(upper("segment"), " (", col("customers"), " Companies)")


def _build_segment_blocks(
    segments: DataFrame, header_lines: Sequence[Column | str], account_line: Column
) -> DataFrame:
    """Build each segment's header, account lines and trailing blank line, indexed by ``slot``."""
    data_lines = segments.select(
        "segment",
        lit(len(header_lines)).alias("slot"),
        "monetary",
        "company_name",
        account_line.alias("line"),
        lit(True).alias("is_data"),
    )
    # The null placeholder reserves the slot for the account lines.
    slot_and_line = posexplode(array(*map(lit, [*header_lines, None, ""]))).alias(
        "slot", "line"
    )
    layout_lines = count_customers_by_segment(segments).select(
        "segment", slot_and_line, lit(False).alias("is_data")
    )
    return union_all([data_lines, layout_lines.dropna(subset="line")])
