"""End-to-end job that loads raw CSV files and writes the reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from orderlens.jobs.load import load_tables, require_loaded
from orderlens.jobs.report_run import ReportRun, run_reports
from orderlens.plans.joins import union_all
from orderlens.sources.csv_lines import CsvFolder
from orderlens.sources.export_layout import (
    EXACT_TYPES,
    TABLE_MAPPINGS,
    as_order_book,
    count_unreadable_values,
)
from orderlens.sources.exports import ExportFolder
from orderlens.sources.stored_table import StoredTable


def load_and_report(
    spark: SparkSession,
    manifest: Mapping[str, str],
    open_folder: Callable[[str], CsvFolder],
    tables_dir: str,
    export_folder: ExportFolder,
) -> ReportRun:
    """Load all sources into `tables_dir`, then write the reports from the loaded tables.

    The run aborts if any of the four order tables fails to load, to avoid reporting on stale data.
    It also writes ``unreadable_values.csv``, which counts unparseable values that were set to null.
    """
    source_tables = [mapping.source_table for mapping in TABLE_MAPPINGS.values()]
    require_loaded(
        load_tables(spark, manifest, open_folder, tables_dir, EXACT_TYPES),
        source_tables,
    )

    tables = {
        name: StoredTable(spark, tables_dir, name).read() for name in source_tables
    }
    error_counts = union_all(
        count_unreadable_values(tables[name], fields).select(
            lit(name).alias("table_name"), "*"
        )
        for name, fields, _ in TABLE_MAPPINGS.values()
    )
    export_folder.write_csv(
        "unreadable_values", error_counts.orderBy("table_name", "column_name")
    )
    return run_reports(as_order_book(tables.__getitem__), export_folder)
