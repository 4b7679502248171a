"""Sketch-based approximate aggregations, for when an exact sort or count is too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

from orderlens.functions.dates import with_order_month
from orderlens.operators import rfm
from orderlens.operators.sales import join_attributes, aggregate_order_totals
from orderlens.plans.lineage import checkpoint

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2^14 registers give a standard error of 0.8% in at most 16 KB.
DISTINCT_SKETCH_BITS = 14
# With this many counters, the error in an item's count is less than 0.05% of all rows.
TRACKED_ITEMS = 6_000
# Per-task frequent-item sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256


def compute_approx_rfm_scores(
    metrics: DataFrame, tiles: int = rfm.DEFAULT_NUM_TILES
) -> DataFrame:
    """Score and segment `rfm.rfm_base` by approximate quantile boundaries instead of a sort.

    Equal values get equal scores, so tiles can differ in size. A null metric gets a null score.
    """
    metrics = checkpoint(metrics)
    score_inputs = {
        "r_score": -col("recency").cast("double"),
        "f_score": col("frequency").cast("double"),
        "m_score": col("monetary").cast("double"),
    }
    fractions = [i / tiles for i in range(1, tiles)]
    quantiles = (
        percentile_approx(metric, fractions, QUANTILE_ACCURACY).alias(name)
        for name, metric in score_inputs.items()
    )
    with_bounds = metrics.withColumn("bounds", metrics.agg(struct(*quantiles)).scalar())

    def compute_score(name: str) -> Column:
        bounds = col("bounds")[name]
        return 1 + sum(
            (score_inputs[name] > bounds[i]).cast("bigint") for i in range(tiles - 1)
        )

    return rfm.segment(
        with_bounds.select(
            *metrics.columns,
            *(compute_score(name).alias(name) for name in score_inputs),
        )
    )


def customer_sketches(headers: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the customer ids with orders in each country and month."""
    return (
        with_order_month(headers)
        .filter(col("customer_id").isNotNull())
        .groupBy("ship_country", "month")
        .agg(hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS).alias("sketch"))
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per country and month, with all subtotals, from the sketches."""
    level = get(
        lit(["country_month", "country", "month", "total"]), grouping_id().cast("int")
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.cube("ship_country", "month")
        .agg(level.alias("level"), estimate.alias("active_customers"))
        .select("level", "ship_country", "month", "active_customers")
    )


def estimate_order_value_quantiles(
    headers: DataFrame, details: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return the priced order count and approximate order value percentiles per country."""
    orders = join_attributes(
        aggregate_order_totals(details), headers, "order_id", "ship_country"
    )
    fractions = [p / 100 for p in percentiles]
    quantiles = percentile_approx(
        col("revenue").cast("double"), fractions, QUANTILE_ACCURACY
    )
    return (
        orders.filter(col("revenue").isNotNull())
        .groupBy("ship_country")
        .agg(
            count("*").alias("orders"),
            *(
                quantiles[index].alias(f"p{p}_value")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitter_products(details: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Find products on at least `min_share` percent of order lines, in one pass and fixed memory.

    The threshold is lowered by the sketch's error bound, so there are no false negatives, but
    products just below `min_share` may appear as false positives.
    """
    threshold = min_share / 100 - 3 / TRACKED_ITEMS
    if threshold <= 1 / TRACKED_ITEMS:
        raise ValueError(
            f"A share of {min_share}% is too small to tell from the summary's error"
        )
    partial_sketches = (
        details.filter(col("product_id").isNotNull())
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {TRACKED_ITEMS})").alias(
                "summary"
            ),
            count("*").alias("lines"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global merge would fail on it.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(summary, {TRACKED_ITEMS})").alias("summary"),
        F.sum("lines").alias("total_lines"),
    )
    top_items = expr(f"approx_top_k_estimate(summary, {TRACKED_ITEMS})")
    counts = merged_sketch.select(
        inline(top_items).alias("product_id", "estimated_lines"), "total_lines"
    )
    return counts.filter(col("estimated_lines") >= threshold * col("total_lines"))
