"""Chart-ready datasets: the values, order and labels that a plotting tool needs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, lit, log10, row_number

from orderlens.functions.labels import (
    format_dollars,
    format_fixed_number,
    format_grouped_number,
)
from orderlens.operators.products import get_top_products
from orderlens.operators.rfm import get_top_spenders
from orderlens.operators.segments import (
    count_customers_by_segment,
    compute_segment_profile,
)
from orderlens.operators.shipping import get_slowest_countries
from orderlens.plans.joins import join_null_safe

DEFAULT_CALLOUTS = 3

# The heatmap's column titles.
METRIC_TITLES = {
    "avg_recency": "Avg Recency (Days)",
    "avg_frequency": "Avg Frequency (Orders)",
    "avg_monetary": "Avg Spend ($)",
}


def build_rfm_scatter_data(
    segments: DataFrame, callouts: Collection[str] | None = None
) -> DataFrame:
    """Build scatter plot data of recency against log10 spend, with one point per account.

    Accounts named in `callouts` are flagged for annotation. Defaults to the top three spenders.
    """
    points = segments.select(
        "company_name",
        "segment",
        "recency",
        "monetary",
        log10("monetary").alias("log10_monetary"),
        format_dollars(col("monetary"), places=0).alias("label"),
    )
    if callouts is None:
        top_spenders = get_top_spenders(
            segments.dropna(subset="monetary"), DEFAULT_CALLOUTS
        )
        callout_flags = top_spenders.select(
            "company_name", lit(True).alias("is_callout")
        )
        flagged_points = join_null_safe(
            points, broadcast(callout_flags), ["company_name"], "left"
        )
    else:
        flagged_points = points.withColumn(
            "is_callout", col("company_name").isin(list(callouts))
        )
    return flagged_points.fillna({"is_callout": False})


def build_segment_heatmap_data(segments: DataFrame) -> DataFrame:
    """Unpivot the segment averages into one labelled heatmap cell per segment and metric."""
    profile = compute_segment_profile(segments).withColumnsRenamed(METRIC_TITLES)
    cells = profile.unpivot("segment", None, "metric", "value")
    return cells.withColumn("label", format_grouped_number(col("value"), places=1))


def build_segment_bar_data(segments: DataFrame) -> DataFrame:
    """Build bar chart data of account counts per segment, ranked by descending count."""
    position = row_number().over(Window.orderBy(desc("customers"), "segment"))
    return count_customers_by_segment(segments).withColumn(
        "position", position.cast("bigint")
    )


def build_product_bar_data(product_revenue: DataFrame, n: int = 10) -> DataFrame:
    """Build bar chart data for the top `n` products by revenue, labelled in dollars."""
    return get_top_products(product_revenue, n).withColumn(
        "label", format_dollars(col("total_revenue"))
    )


def build_delay_bar_data(shipping_stats: DataFrame, n: int = 10) -> DataFrame:
    """Build bar chart data for the `n` slowest countries, labelled with mean days to ship."""
    label = format_fixed_number(col("avg_days_to_ship"))
    return get_slowest_countries(shipping_stats, n).withColumn("label", label)


def build_revenue_quantity_data(
    top_products: DataFrame, account_products: DataFrame
) -> DataFrame:
    """Join overall revenue and one account's quantities by product, for a two-panel chart."""
    return join_null_safe(
        top_products.select("product_name", "total_revenue"),
        account_products.select("product_name", "total_quantity"),
        ["product_name"],
        "full",
    )
