"""Entity resolution: identify customer records that refer to the same company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    length,
    lower,
    octet_length,
    pandas_udf,
    regexp_replace,
    trim,
)

from orderlens.model import OrderBook
from orderlens.operators.sales import build_customer_order_sales
from orderlens.plans.components import connected_components
from orderlens.plans.joins import join_null_safe
from orderlens.plans.lineage import checkpoint


def with_normalized_name(customers: DataFrame) -> DataFrame:
    """Add ``normal_name`` (Unicode NFC, lowercase, single spaces) and drop rows with null names."""
    # Spark has no Unicode normalization, so the few non-ASCII names go through a pandas UDF.
    normalize_nfc = pandas_udf(lambda names: names.str.normalize("NFC"), "string")
    name = col("company_name")
    is_ascii = length(name) == octet_length(name)
    nfc_customers = (
        customers.where(is_ascii)
        .withColumn("normal_name", name)
        .unionByName(
            customers.where(~is_ascii).withColumn("normal_name", normalize_nfc(name))
        )
    )
    normalized_name = trim(regexp_replace(lower("normal_name"), r"[ \t\r\n]+", " "))
    return nfc_customers.withColumn("normal_name", normalized_name)


def find_name_variants(customers: DataFrame) -> DataFrame:
    """Find normalized names that have multiple spellings or multiple customer ids."""
    return (
        with_normalized_name(customers.select("customer_id", "company_name"))
        .groupBy("normal_name")
        .agg(
            count_distinct("company_name").alias("spellings"),
            count_distinct("customer_id").alias("customer_ids"),
            F.min("customer_id").alias("first_customer_id"),
        )
        .where((col("normal_name") != "") & (greatest("spellings", "customer_ids") > 1))
    )


def resolve_customer_groups(customers: DataFrame) -> DataFrame:
    """Map each customer id to a ``group_id``, the smallest id in its connected component.

    Two ids are connected if they share a company name or phone number.
    """
    valid_customers = customers.where(col("customer_id").isNotNull())
    match_keys = valid_customers.unpivot(
        "customer_id", ["company_name", "phone"], "kind", "value"
    )
    match_keys = match_keys.where(col("value") != "")
    # Link each id to the smallest id with the same match key to avoid generating all pairs.
    min_ids = match_keys.groupBy("kind", "value").agg(
        F.min("customer_id").alias("first_id")
    )
    edges = join_null_safe(match_keys, min_ids, ["kind", "value"]).select(
        "customer_id", "first_id"
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    return (
        valid_customers.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .select("customer_id", coalesce("root", "customer_id").alias("group_id"))
    )


def summarise_account_groups(book: OrderBook) -> DataFrame:
    """Return `resolve_customer_groups` with each group's id count and total revenue."""
    members = checkpoint(resolve_customer_groups(book.customers))
    customer_revenue = (
        build_customer_order_sales(book)
        .groupBy("customer_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    group_totals = (
        members.join(customer_revenue, "customer_id", "left")
        .groupBy("group_id")
        .agg(count("*").alias("group_size"), F.sum("revenue").alias("group_revenue"))
    )
    return join_null_safe(members, group_totals, ["group_id"])
