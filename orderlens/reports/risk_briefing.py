"""The executive risk briefing: concentration, dominant accounts and products, late shipping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, element_at, lit

from orderlens.functions.labels import (
    format_dollars,
    format_fixed_number,
    format_markdown_row,
    text,
)
from orderlens.functions.ratios import HIGH_HHI, MODERATE_HHI, round_float_noise
from orderlens.operators.concentration import (
    DOMINANT_SHARE_PERCENT,
    concentration_bands,
    revenue_dimensions,
    whales,
)
from orderlens.operators.shipping import HOTSPOT_RATE_THRESHOLD, find_late_hotspots
from orderlens.plans.joins import union_all
from orderlens.reports.outline import Section, render, build_section_lines

BRIEFING_TITLE = "Revenue and Fulfilment Risk Briefing"

# Display title for each dimension's HHI, in bullet order.
INDEX_TITLES = {"customer": "Customer Account HHI", "product": "Product Inventory HHI"}

# Matches the data lines in a rendered briefing, skipping table headers. A row is matched through
# its last two numeric cells, since a name may contain line breaks and pipe characters.
DATA_LINE_PATTERN = (
    r"(?dms)^(?:\|[^\n]*\n\| :--- [^\n]*\n)?"
    r"(- \*\*[^\n]*|\| .*? \| \$?[-\d,.]+ \| -?[\d.]+% \|)$"
)

_OUTLINE = (
    "",
    "## 1. Concentration",
    "",
    "The Herfindahl-Hirschman index (HHI) adds up the squared percentage shares of revenue. "
    f"It counts as moderate above {MODERATE_HHI:,} and as high above {HIGH_HHI:,}.",
    "",
    Section("concentration"),
    "",
    "## 2. Exposure",
    "",
    f"Losing any one of these would take away at least {DOMINANT_SHARE_PERCENT}% of revenue.",
    "",
    "### Accounts",
    "",
    Section(
        "accounts",
        columns=("Account", "Spend", "Share"),
        if_empty=f"All clear: every account stays below {DOMINANT_SHARE_PERCENT}% of customer spend.",
    ),
    "",
    "### Products",
    "",
    Section(
        "products",
        columns=("Product", "Net Revenue", "Share"),
        if_empty=f"All clear: every product stays below {DOMINANT_SHARE_PERCENT}% of product revenue.",
    ),
    "",
    "## 3. Fulfilment",
    "",
    f"Destinations where at least {HOTSPOT_RATE_THRESHOLD}% of the shipped orders left after their deadline.",
    "",
    Section(
        "shipping",
        columns=("Country", "Shipped Orders", "Late Orders", "Late Rate"),
        if_empty=f"All clear: every destination has a late rate below {HOTSPOT_RATE_THRESHOLD}%.",
    ),
)


def build_risk_lines(
    account_spend: DataFrame, product_revenue: DataFrame, shipping_stats: DataFrame
) -> DataFrame:
    """Build the briefing's data lines from account spend, product revenue and shipping statistics."""
    dimensions = revenue_dimensions(account_spend, product_revenue)
    position = col("position")

    bullet_position = array_position(lit(list(INDEX_TITLES)), col("dimension")).cast(
        "int"
    )
    index_title = element_at(lit(list(INDEX_TITLES.values())), bullet_position)
    bullet = text(
        "- **", index_title, ":** ", _format_two_decimals("hhi"), " — ", col("band")
    )
    exposure_row = format_markdown_row(
        col("name"),
        format_dollars(col("revenue")),
        text(_format_two_decimals("revenue_share"), "%"),
    )
    hotspot_row = format_markdown_row(
        col("ship_country"),
        col("total_orders"),
        col("late_orders"),
        text(_format_two_decimals("late_rate"), "%"),
    )

    def build_exposure_lines(section: str, dimension: str) -> DataFrame:
        return build_section_lines(
            section, whales({dimension: dimensions[dimension]}), position, exposure_row
        )

    return union_all(
        [
            build_section_lines(
                "concentration",
                concentration_bands(dimensions),
                bullet_position,
                bullet,
            ),
            build_exposure_lines("accounts", "customer"),
            build_exposure_lines("products", "product"),
            build_section_lines(
                "shipping", find_late_hotspots(shipping_stats), position, hotspot_row
            ),
        ]
    )


def render_risk_briefing(
    data_lines: DataFrame, title: str = BRIEFING_TITLE
) -> DataFrame:
    """Render the Markdown briefing from the output of `build_risk_lines`."""
    return render([f"# {title}", *_OUTLINE], data_lines)


def _format_two_decimals(column_name: str) -> Column:
    return format_fixed_number(round_float_noise(col(column_name)))
