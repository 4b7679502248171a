"""Data quality checks for issues that silently drop or duplicate rows in the reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, when

from orderlens.functions.dates import due_day, order_day, ship_day
from orderlens.model import RELATIONS, OrderBook
from orderlens.plans.joins import union_all

VALID = "valid"


def audit_relation(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of a relation's null, orphaned, duplicate and unused join keys.

    Both sides are counted per key in one aggregation, so the join being audited is never run.
    """
    key_counts = (
        child.select(key, lit(True).alias("is_child"))
        .unionByName(parent.select(key, lit(False).alias("is_child")).dropna())
        .groupBy(key)
        .agg(
            count_if("is_child").alias("children"),
            count_if(~col("is_child")).alias("parents"),
        )
    )
    child_count = col("children")
    parent_count = col("parents")
    has_key = col(key).isNotNull()
    return key_counts.agg(
        lit(key).alias("join_key"),
        F.sum(child_count).alias("child_rows"),
        F.sum(when(~has_key, child_count)).alias("null_rows"),
        F.sum(when(has_key & (parent_count == 0), child_count)).alias("orphan_rows"),
        F.sum(when(parent_count > 1, child_count)).alias("multiplied_rows"),
        F.sum(child_count * parent_count).alias("joined_rows"),
        count_if(parent_count > 1).alias("repeated_keys"),
        count_if(child_count == 0).alias("unused_keys"),
    ).fillna(0)


def audit_key_integrity(book: OrderBook) -> DataFrame:
    """Run `audit_relation` on each foreign key relation in the order book."""
    return union_all(
        audit_relation(book.table(child), book.table(parent), key)
        for key, child, parent in RELATIONS
    )


def get_row_validation_rules() -> dict[str, dict[str, Column]]:
    """Return each table's row-level failure conditions by rule name, in evaluation order."""

    def any_null(*columns: str) -> Column:
        return greatest(*(col(name).isNull() for name in columns))

    return {
        "order_headers": {
            "missing_key": any_null("order_id", "customer_id"),
            "missing_order_date": col("order_date").isNull(),
            "shipped_before_ordered": ship_day() < order_day(),
            "due_before_ordered": due_day() < order_day(),
        },
        "order_details": {
            "missing_key": any_null("order_id", "product_id"),
            "missing_amount": any_null("unit_price", "quantity", "discount"),
            "negative_price": col("unit_price") < 0,
            "discount_out_of_range": ~col("discount").between(0, 1),
        },
    }


def outcome(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first validation rule that a row fails, or `VALID`."""
    return coalesce(
        *(when(is_invalid, name) for name, is_invalid in rules.items()), lit(VALID)
    )
