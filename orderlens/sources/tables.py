"""Read the tables in a data folder and query them with SQL.

A JDBC URL can be passed instead of a folder to read the tables from that database.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens.model import OrderBook
from orderlens.sources.database import Database, is_jdbc_url
from orderlens.sources.export_layout import TABLE_MAPPINGS, as_order_book
from orderlens.sources.paths import child_path, matching
from orderlens.sources.stored_table import StoredTable


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a folder, falling back to the `StoredTable` called `name`."""
    if is_jdbc_url(data_dir):
        return Database.at(spark, data_dir).read_table(name)
    path = child_path(data_dir, f"{name}.parquet")
    if matching(spark, path):
        return spark.read.parquet(path)
    return StoredTable(spark, data_dir, name).read()


def read_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all tables with valid SQL names from a folder, or a database's order book tables."""
    if is_jdbc_url(data_dir):
        return read_order_book(spark, data_dir).tables()
    entries = [path.split("/")[-1] for path in matching(spark, f"{data_dir}/*")]
    names = {
        entry.removesuffix(".parquet")
        for entry in entries
        if entry.endswith(".parquet") or StoredTable(spark, data_dir, entry).exists()
    }
    return {
        name: read_table(spark, data_dir, name)
        for name in sorted(names)
        if name.isidentifier()
    }


def read_order_book(spark: SparkSession, data_dir: str) -> OrderBook:
    """Read the order book from a folder. Tables written by the load job are converted on read."""
    if is_jdbc_url(data_dir):
        return Database.at(spark, data_dir).order_book()
    table_reader = partial(read_table, spark, data_dir)
    has_export_schema = StoredTable(
        spark, data_dir, TABLE_MAPPINGS["order_headers"].source_table
    ).exists()
    return as_order_book(table_reader) if has_export_schema else OrderBook(table_reader)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read ``<name>.parquet`` as a stream, processing each file once."""
    # The braces make the path a glob, which lets the file stream source accept a single file too.
    pattern = f"{str(data_dir).rstrip('/')}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)


def run_sql(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register each of `tables` as a temporary view under its name, then run `query`."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
