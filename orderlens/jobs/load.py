"""Ingestion job that loads CSV sources into stored tables and quarantines all rejected lines."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.concurrency import map_concurrently
from orderlens.plans.literals import create_literal_df
from orderlens.sources.csv_lines import CsvFolder, MissingHeaderError
from orderlens.sources.export_layout import TABLE_MAPPINGS, convert_fields
from orderlens.sources.stored_table import StoredTable

log = logging.getLogger(__name__)


class LoadOutcome(NamedTuple):
    """The result of loading one table."""

    table_name: str
    status: str
    row_count: int | None = None
    rejected_count: int | None = None
    error: str | None = None


_OUTCOME_SCHEMA = "table_name string, status string, row_count bigint, rejected_count bigint, error string"


class LoadError(RuntimeError):
    """Raised when a required table could not be loaded."""


def read_quarantined_lines(
    spark: SparkSession, target_dir: str, table_name: str
) -> DataFrame:
    """Read the lines rejected by the load that produced the table's current rows."""
    table = StoredTable(spark, target_dir, table_name)
    return _get_quarantine_table(table).read_batch(table.last_batch() or 0)


def load_tables(
    spark: SparkSession,
    manifest: Mapping[str, str],
    open_folder: Callable[[str], CsvFolder],
    target_dir: str,
    expected_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite each table in the manifest from its CSV folder and return the load outcomes.

    `manifest` maps table names to folders. If a source fails, the failure is reported, its existing
    table is left unchanged, and the other sources still load.
    """

    def load_table(table_name: str) -> LoadOutcome:
        try:
            source = open_folder(manifest[table_name])
            typed_df = source.typed_rows(expected_types)
            table = StoredTable(spark, target_dir, table_name)
            quarantine = _get_quarantine_table(table)
            # Both writes share a batch id; rejected lines are visible only once the table commits.
            batch_id = max(table.last_batch() or 0, quarantine.last_batch() or 0) + 1
            quarantine.replace(source.rejected_lines(), batch_id)
            table.replace(typed_df, batch_id)
            return LoadOutcome(
                table_name, "loaded", table.read().count(), quarantine.read().count()
            )
        except Exception as error:
            log.warning("Could not load %s: %s", table_name, error)
            return LoadOutcome(
                table_name, "failed", error=str(error) or type(error).__name__
            )

    return create_literal_df(
        spark, map_concurrently(spark, load_table, manifest), _OUTCOME_SCHEMA
    )


def require_loaded(outcomes: DataFrame, table_names: Iterable[str]) -> None:
    """Raise `LoadError` unless the `load_tables` outcomes show all `table_names` as loaded."""
    errors = {outcome.table_name: outcome.error for outcome in outcomes.collect()}
    failures = {name: errors.get(name, "not in the manifest") for name in table_names}
    if any(failures.values()):
        raise LoadError(
            "; ".join(f"{name}: {error}" for name, error in failures.items() if error)
        )


def load_typed_orders(lines: DataFrame, folder: str, target_dir: str) -> DataFrame:
    """Load a folder's orders into ``typed_orders`` with a fixed schema and return that table.

    Raises an error if the header lacks required columns. If the folder has no files, returns an
    empty DataFrame and leaves the existing table unchanged.
    """
    fields = TABLE_MAPPINGS["order_headers"].fields

    def apply_schema(source: CsvFolder) -> DataFrame:
        return convert_fields(
            source.text_rows("file_name", "line_no"), fields, "file_name", "line_no"
        )

    try:
        orders = apply_schema(CsvFolder.open(lines, folder))
    except MissingHeaderError as error:
        log.warning("No orders to load: %s", error)
        return apply_schema(
            CsvFolder(lines.limit(0), [field.header for field in fields])
        )
    table = StoredTable(lines.sparkSession, target_dir, "typed_orders")
    table.replace(orders)
    return table.read()


def _get_quarantine_table(table: StoredTable) -> StoredTable:
    return StoredTable(table.spark, table.path, "rejected_lines")
