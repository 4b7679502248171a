"""Ingest CSV files exactly once as they arrive, quarantining malformed lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, count_if, size, transform, when

from orderlens.functions.csv_fields import null_if_missing
from orderlens.plans.concurrency import map_concurrently
from orderlens.plans.joins import union_all
from orderlens.plans.literals import create_literal_df
from orderlens.sources.csv_files import (
    TEXT_OPTIONS,
    as_source_lines,
    with_block_metadata,
)
from orderlens.sources.csv_lines import CsvFolder, rejected_lines, split_lines
from orderlens.sources.paths import child_path
from orderlens.sources.stored_table import StoredTable
from orderlens.streaming.job import StreamJob

_FILE_KEY_COLUMNS = ("folder", "file_name")


def watch_folders(
    spark: SparkSession, folders: Sequence[str], files_per_batch: int = 1000
) -> DataFrame:
    """Stream the text of all files that arrive in `folders`, as input for `FileIngest`."""
    reader = spark.readStream.options(
        **TEXT_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return union_all(
        with_block_metadata(reader.text(folder), folder) for folder in folders
    )


class FileIngest(StreamJob):
    """Appends each source folder's rows to its own table, and rejected lines to a quarantine table.

    The input is a `watch_folders` stream or a stream of numbered source lines. `headers` maps each
    source folder to its field names. Values are stored as strings, since a later file might not
    conform to a narrower type.
    """

    def __init__(
        self, spark: SparkSession, folder: str, headers: Mapping[str, Sequence[str]]
    ):
        super().__init__(spark, folder)
        self._headers = headers
        self.quarantine = StoredTable(spark, folder, "rejected_lines")
        self._counts = StoredTable(spark, folder, "file_counts")

    def table(self, source_folder: str) -> StoredTable:
        """Return the table of rows loaded from `source_folder`, each with its ``file_name``."""
        return StoredTable(self.spark, child_path(self.folder, "tables"), source_folder)

    def plan(self, lines: DataFrame) -> DataFrame:
        return lines

    def store(self, batch_df: DataFrame, batch: int) -> None:
        lines = batch_df if "line_no" in batch_df.columns else as_source_lines(batch_df)
        field_counts = [
            (source, len(header)) for source, header in self._headers.items()
        ]
        field_counts_df = create_literal_df(
            self.spark, field_counts, "folder string, expected_fields int"
        )
        parsed_df = split_lines(lines.join(field_counts_df, "folder"))
        outputs = {
            self.quarantine: rejected_lines(parsed_df),
            self._counts: _compute_file_counts(parsed_df),
        }
        for source, header in self._headers.items():
            csv_folder = CsvFolder(lines.filter(col("folder") == source), header)
            outputs[self.table(source)] = csv_folder.text_rows("file_name")
        lines.persist()
        try:
            map_concurrently(
                self.spark, lambda table: table.append(outputs[table], batch), outputs
            )
        finally:
            lines.unpersist()

    def result(self) -> DataFrame:
        """Return the counts of loaded rows, rejected rows and missing values for each file."""
        counts = self._counts.read()
        totals = (
            F.sum(name).alias(name) for name in counts.drop(*_FILE_KEY_COLUMNS).columns
        )
        return counts.groupBy(*_FILE_KEY_COLUMNS).agg(*totals)


def _compute_file_counts(parsed_df: DataFrame) -> DataFrame:
    is_loaded = ~col("is_rejected")
    value_count = size(
        array_compact(transform("fields", lambda field: null_if_missing(field)))
    )
    missing_count = when(is_loaded, col("expected_fields") - value_count).otherwise(0)
    return parsed_df.groupBy(*_FILE_KEY_COLUMNS).agg(
        count_if(is_loaded).alias("loaded_rows"),
        count_if("is_rejected").alias("rejected_rows"),
        F.sum(missing_count).alias("missing_values"),
    )
