"""Recovery job: repair malformed CSV lines that a regular load would reject."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, size, try_element_at

from orderlens.functions.csv_fields import null_if_missing
from orderlens.jobs.load import load_tables, require_loaded
from orderlens.plans.joins import broadcast_if_small
from orderlens.sources.csv_lines import CsvFolder, extract_folder_headers, split_lines
from orderlens.sources.csv_repair import (
    ADDRESS_HEADERS,
    find_column_position,
    repair_fields,
)

COUNTRY_HEADERS = ("country", "shipCountry")


def load_with_repairs(lines: DataFrame, target_dir: str) -> None:
    """Write each folder's valid and repaired rows to a table named after the folder.

    Only lines that cannot be repaired are quarantined.
    """
    folders = [
        row.folder for row in extract_folder_headers(lines).select("folder").collect()
    ]
    open_folder = partial(CsvFolder.open, lines, repair=True)
    manifest = {folder: folder for folder in folders}
    require_loaded(
        load_tables(lines.sparkSession, manifest, open_folder, target_dir), folders
    )


def build_recovery_report(lines: DataFrame) -> DataFrame:
    """Return a ``recovered`` flag and the repaired values for each line with too many fields."""
    headers = extract_folder_headers(lines).withColumn(
        "expected_fields", size("header")
    )
    rejected = split_lines(lines.join(broadcast_if_small(headers), "folder")).filter(
        "is_rejected"
    )
    header = col("header")

    def get_repaired_field(position: Column) -> Column:
        return null_if_missing(try_element_at("repaired", position))

    return rejected.withColumn("repaired", repair_fields(col("fields"), header)).select(
        "file_name",
        "line_no",
        "folder",
        col("repaired").isNotNull().alias("recovered"),
        get_repaired_field(lit(1)).alias("row_id"),
        get_repaired_field(find_column_position(header, ADDRESS_HEADERS)).alias(
            "address"
        ),
        get_repaired_field(find_column_position(header, COUNTRY_HEADERS)).alias(
            "country"
        ),
    )
