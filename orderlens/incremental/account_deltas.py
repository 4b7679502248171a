"""Incremental updates to stored account totals from changed orders, avoiding a full scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from orderlens.plans.joins import join_null_safe, union_all
from orderlens.plans.lineage import checkpoint

# Values of the ``side`` column, marking the orders' contributions before and after the change.
BEFORE, AFTER = "before", "after"
_STORED_SIDE = "stored"


def apply_account_deltas(stored_totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return updated totals for the accounts in `deltas`.

    Both DataFrames hold account totals; `deltas` covers only the changed orders, once per ``side``.
    A delta cannot retract a maximum or reset a sum to null, so an account that may have lost its
    latest order or its last remaining priced order is flagged ``needs_recount``.
    """
    deltas = checkpoint(deltas)
    affected_totals = join_null_safe(
        stored_totals, deltas, ["company_name"], "left_semi"
    )

    def net_sum(col_name: str) -> Column:
        return F.sum(
            when(col("side") == BEFORE, -col(col_name)).otherwise(col(col_name))
        )

    def max_for_side(side: str, col_name: str) -> Column:
        return F.max(when(col("side") == side, col(col_name)))

    last_day = F.max("last_order_day")
    latest_retracted = (
        max_for_side(BEFORE, "last_order_day") == last_day
    ) & ~last_day.eqNullSafe(max_for_side(AFTER, "last_order_day"))
    revenue_may_be_null = (net_sum("revenue") == 0) & max_for_side(
        AFTER, "revenue"
    ).isNull()
    needs_recount = (net_sum("orders") > 0) & (latest_retracted | revenue_may_be_null)
    return (
        union_all([affected_totals.withColumn("side", lit(_STORED_SIDE)), deltas])
        .groupBy("company_name")
        .agg(
            last_day.alias("last_order_day"),
            net_sum("orders").alias("orders"),
            net_sum("revenue").alias("revenue"),
            coalesce(needs_recount, lit(False)).alias("needs_recount"),
        )
    )
