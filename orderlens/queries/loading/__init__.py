"""Data ingestion and export: CSV sources, CSV exports and a relational database."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs.files_to_reports import load_and_report
from orderlens.jobs.load import load_tables, load_typed_orders
from orderlens.jobs.recover import load_with_repairs, build_recovery_report
from orderlens.queries.support import (
    cast_decimals_to_double,
    resolve_export_folder,
    resolve_output_dir,
)
from orderlens.sources import csv_lines
from orderlens.sources.database import Database
from orderlens.sources.exports import ExportFolder
from orderlens.sources.paths import child_path
from orderlens.sources.tables import read_order_book, read_table

ORDERS_FOLDER = "inbox/orders"


def load_source_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each source in ``load_manifest`` into its target table and return the load statuses."""
    open_folder = partial(
        csv_lines.CsvFolder.open, read_table(spark, data_dir, "source_lines")
    )
    return load_tables(
        spark,
        _read_manifest(spark, data_dir),
        open_folder,
        resolve_output_dir(spark, out_dir),
    )


def files_to_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all sources, write every report from the loaded tables, and return the segments."""
    open_folder = partial(
        csv_lines.CsvFolder.open, read_table(spark, data_dir, "source_lines")
    )
    out_dir = resolve_output_dir(spark, out_dir)
    tables_dir = child_path(out_dir, "tables")
    reports = ExportFolder(child_path(out_dir, "reports"))
    result = load_and_report(
        spark, _read_manifest(spark, data_dir), open_folder, tables_dir, reports
    )
    return cast_decimals_to_double(result.segments)


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the lines that the loader rejects for having too many fields."""
    lines = read_table(spark, data_dir, "source_lines")
    export_folder = resolve_export_folder(spark, out_dir)
    parsed_lines = csv_lines.split_all_folders(
        lines, csv_lines.extract_folder_headers(lines)
    )
    export_folder.write_parquet("quarantine", csv_lines.rejected_lines(parsed_lines))
    return export_folder.read_parquet(spark, "quarantine")


def rejected_line_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load every folder, repairing rejected lines where possible, and return a recovery report."""
    lines = read_table(spark, data_dir, "source_lines")
    load_with_repairs(lines, resolve_output_dir(spark, out_dir))
    return build_recovery_report(lines)


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type without sampling, and count its missing values."""
    return csv_lines.infer_schema(read_table(spark, data_dir, "source_lines"))


def csv_typed_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str = ORDERS_FOLDER,
) -> DataFrame:
    """Load the raw order files with a fixed schema, counting unparseable values per row."""
    lines = read_table(spark, data_dir, "source_lines")
    return load_typed_orders(lines, folder, resolve_output_dir(spark, out_dir))


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the customer list as CSV with display headers, then read it back."""
    headers = {
        "customer_id": "Customer ID",
        "company_name": "Company Name",
        "address": "Address",
        "country": "Country",
    }
    customers = read_order_book(spark, data_dir).customers.select(*headers)
    export_df = customers.withColumnsRenamed(headers)
    export_folder = resolve_export_folder(spark, out_dir)
    export_folder.write_csv("customer_list", export_df)
    return export_folder.read_csv(spark, "customer_list", export_df.schema).toDF(
        *headers
    )


def _read_manifest(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Map target tables to source folders. Safe to collect: the manifest has one row per table."""
    manifest = read_table(spark, data_dir, "load_manifest")
    return dict(manifest.select("target_table", "folder").collect())
