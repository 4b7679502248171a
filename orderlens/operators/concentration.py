"""Revenue concentration metrics for accounts and products."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from orderlens.functions.money import round_to_cents
from orderlens.functions.ratios import (
    HIGH_HHI,
    MODERATE_HHI,
    concentration_band,
    hhi,
    percent,
    meets_percent_threshold,
)
from orderlens.model import OrderBook
from orderlens.operators.accounts import monthly_account_revenue
from orderlens.operators.sales import aggregate_account_revenue, aggregate_purchases
from orderlens.operators.shipping import compute_late_rates, shipping_tallies
from orderlens.plans.joins import join_null_safe, union_all
from orderlens.plans.lineage import checkpoint, spool
from orderlens.plans.ranking import with_running_total

# Minimum revenue share, in percent, for an account or product to be dominant (a "whale").
DOMINANT_SHARE_PERCENT = 10


def account_spend(book: OrderBook) -> DataFrame:
    """Return each account's spend rounded to cents (``monetary``), used for customer shares."""
    return aggregate_account_revenue(book).select(
        "company_name", round_to_cents("revenue").alias("monetary")
    )


def with_shares(df: DataFrame, amount_col: str) -> DataFrame:
    """Add ``revenue_share``: each row's `amount_col` as a percentage of the grand total."""
    return df.withColumn(
        "revenue_share", percent(col(amount_col), _grand_total(df, amount_col))
    )


def revenue_dimensions(
    accounts: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """Return account spend and product revenue as DataFrames of ``name`` and ``revenue``.

    Their totals differ, because product revenue includes the lines of unknown orders and customers.
    """
    return {
        "customer": accounts.select("company_name", "monetary").toDF("name", "revenue"),
        "product": products.select("product_name", "total_revenue").toDF(
            "name", "revenue"
        ),
    }


def concentration_bands(
    dimensions: Mapping[str, DataFrame],
    moderate_hhi: float = MODERATE_HHI,
    high_hhi: float = HIGH_HHI,
) -> DataFrame:
    """Compute the Herfindahl-Hirschman index of each dimension's ``revenue``, and its band."""
    revenue = col("revenue")
    metrics = [
        hhi(revenue).alias("hhi"),
        concentration_band(revenue, moderate_hhi, high_hhi).alias("band"),
    ]
    return union_all(
        df.agg(lit(dimension).alias("dimension"), *metrics)
        for dimension, df in dimensions.items()
    )


def filter_dominant(
    df: DataFrame, amount_col: str, min_share: float = DOMINANT_SHARE_PERCENT
) -> DataFrame:
    """Return rows with at least `min_share` percent of the `amount_col` total, with that share."""
    is_dominant = meets_percent_threshold(
        col(amount_col), _grand_total(df, amount_col), min_share
    )
    return with_shares(df, amount_col).filter(is_dominant)


def whales(
    dimensions: Mapping[str, DataFrame], min_share: float = DOMINANT_SHARE_PERCENT
) -> DataFrame:
    """Apply `filter_dominant` to each dimension and rank the results by descending share."""
    dominant = union_all(
        filter_dominant(df, "revenue", min_share).select(
            lit(dimension).alias("dimension"),
            "name",
            col("revenue").cast("decimal(38,8)"),
            "revenue_share",
        )
        for dimension, df in dimensions.items()
    )
    # A dominant amount has the same sign as its total, so its absolute value orders shares exactly.
    rank_window = Window.partitionBy("dimension").orderBy(
        F.abs("revenue").desc(), asc_nulls_last("name")
    )
    position = row_number().over(rank_window).cast("bigint").alias("position")
    return dominant.select("dimension", "name", position, "revenue", "revenue_share")


def revenue_pareto(accounts: DataFrame) -> DataFrame:
    """Rank accounts with non-null ``monetary`` in descending order, with their cumulative share."""
    valid_accounts = checkpoint(accounts.filter(col("monetary").isNotNull()))
    sort_order = [desc("monetary"), asc_nulls_last("company_name")]
    return with_running_total(valid_accounts, sort_order, "monetary").select(
        "position",
        "company_name",
        "monetary",
        col("running_total").alias("cumulative_revenue"),
        percent(col("running_total"), _grand_total(valid_accounts, "monetary")).alias(
            "cumulative_share"
        ),
    )


def trailing_concentration(
    book: OrderBook, window_months: int = 12, min_share: float = DOMINANT_SHARE_PERCENT
) -> DataFrame:
    """Compute customer concentration over the trailing `window_months`, per month with orders."""
    month_offsets = explode(sequence(lit(0), lit(window_months - 1)))
    # An account has at most one row per calendar month. Repartition before exploding, so the
    # copies (one per trailing window containing that month) are not shuffled.
    trailing_revenue = spool(
        monthly_account_revenue(book)
        .repartition("company_name")
        .withColumn("age", month_offsets)
        .groupBy(add_months("month", col("age")).alias("month"), "company_name")
        .agg(F.sum("revenue").alias("revenue"), F.min("age").alias("age"))
        .drop("company_name")
    )
    summary = (
        trailing_revenue.groupBy("month")
        .agg(*_account_concentration_aggs(), F.min("age").alias("newest"))
        .filter(col("newest") == 0)
    )
    is_dominant = meets_percent_threshold(
        col("revenue"), col("total_revenue"), min_share
    )
    # The summary has one row per calendar month, so it is safe to broadcast.
    return (
        trailing_revenue.join(broadcast(summary), "month")
        .groupBy("month", "accounts", "total_revenue", "hhi", "band")
        .agg(count_if(is_dominant).alias("whales"))
        .select("month", "accounts", "total_revenue", "hhi", "whales", "band")
    )


def country_risk_scorecard(book: OrderBook) -> DataFrame:
    """Return revenue, customer concentration and late shipment rate per destination country."""
    country_metrics = (
        aggregate_account_revenue(book, "ship_country")
        .groupBy("ship_country")
        .agg(*_account_concentration_aggs())
    )
    late_rates = compute_late_rates(shipping_tallies(book.order_headers)).drop(
        "total_orders", "late_orders"
    )
    return join_null_safe(country_metrics, late_rates, ["ship_country"], "left").fillna(
        {"is_hotspot": False}
    )


def product_buyer_dependency(book: OrderBook) -> DataFrame:
    """Return each product's top buyer and buyer concentration, among buyers with positive spend."""
    revenue = col("revenue")
    buyer = col("company_name")
    per_product = (
        aggregate_purchases(book, ["company_name"], ["product_name"])
        .groupBy("product_name", "company_name")
        .agg(F.sum("revenue").alias("revenue"))
        .filter(revenue > 0)
        .groupBy("product_name")
        .agg(
            count("*").alias("buyers"),
            F.sum(revenue).alias("total_revenue"),
            F.min(struct((-revenue).alias("negated"), buyer.isNull(), buyer)).alias(
                "top"
            ),
            hhi(revenue).alias("hhi"),
        )
    )
    return per_product.select(
        "product_name",
        "buyers",
        "total_revenue",
        col("top.company_name").alias("top_buyer"),
        percent(-col("top.negated"), col("total_revenue")).alias("top_buyer_share"),
        "hhi",
    )


def dominant_account_loss_impact(
    book: OrderBook, min_share: float = DOMINANT_SHARE_PERCENT
) -> DataFrame:
    """Compute the revenue each product category would lose if a dominant account churned.

    Dominant accounts are identified first from order totals, to avoid aggregating products for
    every customer.
    """
    dominant_accounts = filter_dominant(
        spool(account_spend(book)), "monetary", min_share
    )
    dominant_flags = dominant_accounts.select(
        "company_name", lit(True).alias("is_whale")
    )
    # Collapse all other accounts into one null-named buyer to keep the window partitions small.
    customers = join_null_safe(
        book.customers, dominant_flags, ["company_name"], "left"
    ).withColumn("company_name", when(col("is_whale"), col("company_name")))
    buyer_keys = ["is_whale", "company_name"]
    impact = (
        aggregate_purchases(
            book.replace(customers=customers), buyer_keys, ["category_id"], pooled=True
        )
        .groupBy("category_id", "product_id", *buyer_keys)
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn(
            "buyers", count("*").over(Window.partitionBy("category_id", "product_id"))
        )
        .groupBy("category_id", *buyer_keys)
        .agg(
            F.sum("revenue").alias("lost_revenue"),
            count_if(col("buyers") == 1).alias("sole_buyer_products"),
        )
        .withColumn(
            "category_revenue",
            F.sum("lost_revenue").over(Window.partitionBy("category_id")),
        )
    )
    return impact.filter("is_whale").select(
        "company_name",
        "category_id",
        "lost_revenue",
        "category_revenue",
        percent(col("lost_revenue"), col("category_revenue")).alias("lost_share"),
        "sole_buyer_products",
    )


def _grand_total(df: DataFrame, amount_col: str) -> Column:
    return df.agg(F.sum(amount_col)).scalar()


def _account_concentration_aggs() -> list[Column]:
    revenue = col("revenue")
    return [
        count("*").alias("accounts"),
        F.sum(revenue).alias("total_revenue"),
        hhi(revenue).alias("hhi"),
        concentration_band(revenue).alias("band"),
    ]
