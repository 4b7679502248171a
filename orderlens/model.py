"""Order book data model: ``customers 1-N order_headers 1-N order_details N-1 products``.

These tables have no enforced constraints. Any value may be null, ids and rows may be duplicated,
and foreign keys may be orphaned. All reports follow the same three rules:

* joins are inner joins, so unmatched rows are dropped and duplicate rows fan out;
* an *account* is identified by company name and a product by product name, both matched exactly;
* null is a regular grouping value for names, countries and categories.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

TABLE_NAMES = ("customers", "order_headers", "order_details", "products")

# Join key, child table and parent table of each relation.
RELATIONS = (
    ("customer_id", "order_headers", "customers"),
    ("order_id", "order_details", "order_headers"),
    ("product_id", "order_details", "products"),
)

ORDER_HEADERS_SCHEMA = (
    "order_id bigint, customer_id bigint, order_date timestamp_ntz, required_date timestamp_ntz, "
    "shipped_date timestamp_ntz, ship_via int, freight decimal(14,4), ship_country string"
)
ORDER_DETAILS_SCHEMA = (
    "order_id bigint, product_id bigint, unit_price decimal(14,4), quantity int, "
    "discount decimal(5,4)"
)
ORDER_UPDATES_SCHEMA = f"update_id bigint, changed_at timestamp_ntz, is_deleted boolean, {ORDER_HEADERS_SCHEMA}"

_ID_TYPES = (IntegralType, StringType)
_DATETIME_TYPES = (DateType, TimestampNTZType, TimestampType)

# Columns required by the reports, with their accepted types.
REQUIRED_COLUMNS = {
    "customers": {"customer_id": _ID_TYPES, "company_name": StringType},
    "order_headers": {
        "order_id": _ID_TYPES,
        "customer_id": _ID_TYPES,
        "order_date": _DATETIME_TYPES,
        "required_date": _DATETIME_TYPES,
        "shipped_date": _DATETIME_TYPES,
        "ship_country": StringType,
    },
    "order_details": {
        "order_id": _ID_TYPES,
        "product_id": _ID_TYPES,
        "unit_price": NumericType,
        "quantity": IntegralType,
        "discount": NumericType,
    },
    "products": {"product_id": _ID_TYPES, "product_name": StringType},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an unsupported type."""


class OrderBook:
    """The four tables of an order book, each loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = functools.cache(load_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> OrderBook:
        """Build an order book from DataFrames passed by table name."""
        return cls(tables.__getitem__)

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    @property
    def order_details(self) -> DataFrame:
        return self.table("order_details")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    def tables(self) -> dict[str, DataFrame]:
        """Return all four tables, keyed by name."""
        return {name: self.table(name) for name in TABLE_NAMES}

    def replace(self, **tables: DataFrame) -> OrderBook:
        """Return a copy of this order book with the given tables replaced."""
        return OrderBook(
            lambda name: tables[name] if name in tables else self.table(name)
        )

    def check(self) -> None:
        """Raise a `SchemaError` listing any missing columns, bad types and mismatched join keys."""
        column_types = {
            (name, field.name): field.dataType
            for name, table in self.tables().items()
            for field in table.schema
        }
        errors = []
        for name, columns in REQUIRED_COLUMNS.items():
            for column, accepted_types in columns.items():
                actual_type = column_types.get((name, column))
                if actual_type is None:
                    errors.append(f"{name}.{column} is missing")
                elif not isinstance(actual_type, accepted_types):
                    errors.append(
                        f"{name}.{column} cannot be of type {actual_type.simpleString()}"
                    )
        for key, child, parent in RELATIONS:
            key_types = [
                column_types[name, key]
                for name in (child, parent)
                if (name, key) in column_types
            ]
            if len({isinstance(key_type, StringType) for key_type in key_types}) > 1:
                errors.append(f"{key} is text in only one of {child} and {parent}")
        if errors:
            raise SchemaError("; ".join(errors))
