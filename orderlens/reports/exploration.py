"""The data exploration report: table profiles and key findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, element_at, lit

from orderlens.functions.labels import format_grouped_number, format_markdown_row
from orderlens.operators.profiling import Tables, row_counts, table_columns
from orderlens.plans.lineage import checkpoint
from orderlens.reports.outline import Section, render, build_section_lines

# Display title for each finding, in report row order.
FINDING_TITLES = {
    "top_product": "Best-selling product (revenue)",
    "top_product_lead": "Its lead over the runner-up",
    "top_account": "Largest account (spend)",
    "top_account_orders": "Its number of orders",
    "top_account_product": "Its main product (% of its spend)",
    "slowest_country": "Slowest destination (mean days to ship)",
    "most_late_country": "Most missed deadlines",
}

_OUTLINE = (
    "# Order Book Exploration",
    "",
    "## Tables",
    "",
    Section("tables", columns=("Table", "Rows", "Columns")),
    "",
    "## Key Findings",
    "",
    Section(
        "findings",
        columns=("Finding", "Subject", "Value"),
        if_empty="The tables hold nothing to draw a finding from.",
    ),
)


def exploration_report(tables: Tables, findings: DataFrame) -> DataFrame:
    """Render a Markdown report of each table's row count and columns, followed by the findings."""
    table_name = col("table_name")
    finding = col("finding")
    table_lines = build_section_lines(
        "tables",
        row_counts(tables).join(table_columns(tables), "table_name"),
        array_position(lit(list(tables)), table_name),
        format_markdown_row(
            table_name, format_grouped_number(col("row_count"), 0), col("columns")
        ),
    )
    finding_position = array_position(lit(list(FINDING_TITLES)), finding).cast("int")
    title = element_at(lit(list(FINDING_TITLES.values())), finding_position)
    finding_row = format_markdown_row(
        title, col("subject"), format_grouped_number(col("value"), 2)
    )
    finding_lines = build_section_lines(
        "findings", findings, finding_position, finding_row
    )
    return render(_OUTLINE, checkpoint(table_lines.unionByName(finding_lines)))
