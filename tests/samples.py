"""Helpers for building small test tables. All names and figures are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderlens import OrderBook

_ID = pa.int64()
_TEXT = pa.string()
_MOMENT = pa.timestamp("us")
_MONEY = pa.decimal128(14, 4)
_ORDER_HEADER_COLUMNS = {
    "order_id": _ID,
    "customer_id": _ID,
    "order_date": _MOMENT,
    "required_date": _MOMENT,
    "shipped_date": _MOMENT,
    "ship_via": pa.int32(),
    "freight": _MONEY,
    "ship_country": _TEXT,
}
COLUMNS = {
    "customers": {
        "customer_id": _ID,
        "company_name": _TEXT,
        "address": _TEXT,
        "city": _TEXT,
        "country": _TEXT,
        "phone": _TEXT,
    },
    "products": {
        "product_id": _ID,
        "product_name": _TEXT,
        "category_id": _ID,
        "quantity_per_unit": _TEXT,
        "unit_price": _MONEY,
        "discontinued": pa.int32(),
    },
    "order_headers": _ORDER_HEADER_COLUMNS,
    "order_details": {
        "order_id": _ID,
        "product_id": _ID,
        "unit_price": _MONEY,
        "quantity": pa.int32(),
        "discount": pa.decimal128(5, 4),
    },
    "order_updates": {
        "update_id": _ID,
        "changed_at": _MOMENT,
        "is_deleted": pa.bool_(),
        **_ORDER_HEADER_COLUMNS,
    },
    "source_lines": {
        "file_name": _TEXT,
        "line_no": _ID,
        "folder": _TEXT,
        "line_text": _TEXT,
    },
    "load_manifest": {"target_table": _TEXT, "folder": _TEXT},
}


class Stop(Exception):
    """A simulated failure in the middle of a job."""


def stop(*_arguments, **_options):
    """Raise `Stop`. Patch this over any step to make the job fail at that point."""
    raise Stop


def header(
    order_id,
    customer_id=None,
    ordered=None,
    due=None,
    shipped=None,
    country=None,
    ship_via=None,
    freight=None,
):
    """Build an order_headers row."""
    return order_id, customer_id, ordered, due, shipped, ship_via, freight, country


def update(update_id, changed_at, order):
    """Build an order_updates row that upserts `order`, a row returned by `header`."""
    return update_id, changed_at, False, *order


def removal(update_id, changed_at, order_id):
    """Build an order_updates row that deletes an order."""
    return update_id, changed_at, True, order_id


def make_csv_source_lines(
    folder: str, file_name: str, lines: Iterable[str]
) -> list[tuple]:
    """Build the source_lines rows for one file."""
    return [
        (file_name, line_no, folder, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def make_arrow_table(table_name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build the named Arrow table, casting values from strings and null-padding short rows."""

    def build_column(index: int, data_type: pa.DataType) -> pa.Array:
        values = (row[index] if index < len(row) else None for row in rows)
        return pa.array([None if v is None else str(v) for v in values], _TEXT).cast(
            data_type
        )

    schema = COLUMNS[table_name]
    return pa.table(
        [build_column(*indexed_type) for indexed_type in enumerate(schema.values())],
        list(schema),
    )


def make_df(
    spark: SparkSession, table_name: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Build a Spark DataFrame from the rows using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(table_name, rows), _ddl(table_name))


def book(spark: SparkSession, **tables: Sequence[Sequence]) -> OrderBook:
    """Build an OrderBook from the given rows. Omitted tables are empty."""
    return OrderBook(
        lambda table_name: make_df(spark, table_name, tables.get(table_name, []))
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every table to `data_dir` as Parquet and return its path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in COLUMNS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def append_table_file(
    data_dir: Path, table_name: str, rows: Sequence[Sequence]
) -> None:
    """Append a Parquet file to a table to simulate an incremental feed."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def read_exported_lines(export_path: Path, has_header: bool = False) -> list[str]:
    """Read lines from a file or an export's sorted part files, keeping only the first header."""
    files = (
        [export_path] if export_path.is_file() else sorted(export_path.glob("part-*"))
    )
    parts = [file.read_text("utf-8").splitlines() for file in files]
    return [
        line
        for index, part in enumerate(parts)
        for line in part[has_header and index > 0 :]
    ]


def _ddl(table_name: str) -> str:
    spark_types = {
        _ID: "bigint",
        pa.int32(): "int",
        pa.bool_(): "boolean",
        _MOMENT: "timestamp_ntz",
    }
    return ", ".join(
        f"{column} {spark_types.get(data_type, str(data_type).replace('128', ''))}"
        for column, data_type in COLUMNS[table_name].items()
    )


WORKED_EXAMPLE = {
    # Customers 1 and 7 share a name; 8 has no orders.
    "customers": list(
        enumerate(
            ["Alder", "Birch", "Cedar", "Douglas", "Érable", "Fir", "Alder", "Gum"],
            start=1,
        )
    ),
    # Products 1 and 4 share a name; 5 is never sold.
    "products": list(enumerate(["Bolt", "Gear", "Nut", "Bolt", "Washer"], start=1)),
    # 102 is late, 104 ships on its due date, and 111 has an unknown customer but is the latest order.
    "order_headers": [
        header(101, 1, "2024-03-01", "2024-03-10", "2024-03-05", "AA"),
        header(102, 7, "2024-03-20", "2024-03-25", "2024-03-26", "AA"),
        header(103, 1, "2024-03-28", "2024-04-05", None, "AA"),
        header(104, 2, "2024-01-05", "2024-01-10", "2024-01-10", "BB"),
        header(105, 2, "2024-01-20", None, "2024-01-30", "BB"),
        header(106, 3, "2024-03-30", "2024-04-09", "2024-03-31", "BB"),
        header(107, 4, "2024-02-10", "2024-02-20", "2024-02-12", "CC"),
        header(108, 5, "2024-02-10", "2024-02-20", "2024-02-09", None),
        header(109, 6, "2024-03-01", "2024-03-08", "2024-03-04", "CC"),
        header(110, 6, "2024-03-15", "2024-03-20", "2024-03-18", "CC"),
        header(111, 99, "2024-03-31", "2024-04-10", None, "DD"),
    ],
    # 106 totals exactly 1.005, 107 is free, 108 has an unknown product, and 999 has no header.
    "order_details": [
        (101, 1, 100, 5, 0),
        (101, 2, 20, 10, 0.1),
        (102, 4, 50, 2, 0),
        (103, 3, 10, 2, 0),
        (104, 2, 20, 10, 0),
        (105, 2, 20, 5, 0),
        (106, 3, 2.01, 1, 0.5),
        (107, 3, 10, 1, 1),
        (108, 9, 30, 1, 0),
        (109, 1, 100, 1, 0),
        (110, 3, 10, 5, 0),
        (999, 1, 100, 4, 0),
    ],
}
