"""The schema of the sales system's CSV export, and its mapping to the order book."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from orderlens.functions.csv_fields import parse_strict
from orderlens.functions.money import DISCOUNT_TYPE, PRICE_TYPE, QUANTITY_DIGITS
from orderlens.model import OrderBook, SchemaError


class FieldMapping(NamedTuple):
    """A mapping from a CSV column to an order book column and type.

    A number longer than `max_digits` is treated as unreadable, like one that overflows its type.
    """

    header: str
    column: str
    data_type: str
    max_digits: int | None = None


class TableMapping(NamedTuple):
    """The source table and field mappings for an order book table.

    `fields` are required by the reports. `extras` are optional fields used by other analyses.
    """

    source_table: str
    fields: Sequence[FieldMapping]
    extras: Sequence[FieldMapping] = ()


TABLE_MAPPINGS = {
    "customers": TableMapping(
        "customers",
        fields=[
            FieldMapping("customerID", "customer_id", "string"),
            FieldMapping("companyName", "company_name", "string"),
        ],
        extras=[
            FieldMapping(name, name, "string")
            for name in ("address", "city", "country", "phone")
        ],
    ),
    "order_headers": TableMapping(
        "orders",
        fields=[
            FieldMapping("orderID", "order_id", "bigint"),
            FieldMapping("customerID", "customer_id", "string"),
            FieldMapping("orderDate", "order_date", "date"),
            FieldMapping("requiredDate", "required_date", "timestamp_ntz"),
            FieldMapping("shippedDate", "shipped_date", "timestamp_ntz"),
            FieldMapping("shipCountry", "ship_country", "string"),
        ],
        extras=[
            FieldMapping("shipVia", "ship_via", "bigint"),
            FieldMapping("freight", "freight", PRICE_TYPE),
        ],
    ),
    "order_details": TableMapping(
        "order_details",
        fields=[
            FieldMapping("orderID", "order_id", "bigint"),
            FieldMapping("productID", "product_id", "bigint"),
            FieldMapping("unitPrice", "unit_price", PRICE_TYPE),
            FieldMapping("quantity", "quantity", "bigint", QUANTITY_DIGITS),
            FieldMapping("discount", "discount", DISCOUNT_TYPE),
        ],
    ),
    "products": TableMapping(
        "products",
        fields=[
            FieldMapping("productID", "product_id", "bigint"),
            FieldMapping("productName", "product_name", "string"),
        ],
        extras=[
            FieldMapping("categoryID", "category_id", "bigint"),
            FieldMapping("unitPrice", "unit_price", PRICE_TYPE),
        ],
    ),
}

# Codes, names and IDs, which schema inference must not convert to any other type.
EXACT_TYPES = {
    field.header: field.data_type
    for mapping in TABLE_MAPPINGS.values()
    for field in mapping.fields
    if field.data_type in ("string", "bigint")
}


def as_order_book(read_source_table: Callable[[str], DataFrame]) -> OrderBook:
    """Build an order book from the export tables returned by `read_source_table`."""

    def read_table(name: str) -> DataFrame:
        source_table, fields, extras = TABLE_MAPPINGS[name]
        source_df = read_source_table(source_table)
        available_extras = [
            field for field in extras if field.header in source_df.columns
        ]
        return convert_fields(source_df, [*fields, *available_extras]).drop(
            "unreadable_fields"
        )

    return OrderBook(read_table)


def convert_fields(
    df: DataFrame, fields: Sequence[FieldMapping], *passthrough_cols: str
) -> DataFrame:
    """Select `passthrough_cols`, followed by the renamed and cast `fields`.

    Non-null values that fail conversion become null and are counted in ``unreadable_fields``.
    """
    cast_values = _cast_fields(df, fields)
    unreadable_count = sum(
        _is_unreadable(field, value).cast("bigint")
        for field, value in cast_values.items()
    )
    return df.select(
        *passthrough_cols,
        *(value.alias(field.column) for field, value in cast_values.items()),
        unreadable_count.alias("unreadable_fields"),
    )


def count_unreadable_values(df: DataFrame, fields: Sequence[FieldMapping]) -> DataFrame:
    """Count the ``unreadable_values`` that `convert_fields` sets to null, per ``column_name``."""
    cast_values = _cast_fields(df, fields)
    counts = df.agg(
        *(
            count_if(_is_unreadable(f, v)).alias(f.header)
            for f, v in cast_values.items()
        )
    )
    return counts.unpivot([], counts.columns, "column_name", "unreadable_values")


def _cast_fields(
    df: DataFrame, fields: Sequence[FieldMapping]
) -> dict[FieldMapping, Column]:
    source_types = dict(df.dtypes)
    missing_cols = [
        field.header for field in fields if field.header not in source_types
    ]
    if missing_cols:
        raise SchemaError(f"The header lacks the columns {', '.join(missing_cols)}")
    return {
        field: _nullify_out_of_range(
            field, _cast_field(field, source_types[field.header])
        )
        for field in fields
    }


def _cast_field(field: FieldMapping, source_type: str) -> Column:
    source_col = col(field.header)
    if source_type == field.data_type:
        return source_col
    if source_type in ("bigint", "double") and field.data_type.startswith("decimal"):
        return source_col.try_cast(field.data_type)
    return parse_strict(source_col.cast("string"), field.data_type)


def _nullify_out_of_range(field: FieldMapping, value: Column) -> Column:
    if field.max_digits is None:
        return value
    max_value = 10**field.max_digits - 1
    return when(value.between(-max_value, max_value), value)


def _is_unreadable(field: FieldMapping, value: Column) -> Column:
    return col(field.header).isNotNull() & value.isNull()
