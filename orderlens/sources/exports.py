"""Read and write published datasets and reports.

An export that grows with the data is written as a folder of part files whose names sort in row
order. An export known to be small is written as a single file. Each write overwrites the export of
the same name and leaves the rest of the output folder unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from orderlens.plans.lineage import new_scratch_path
from orderlens.sources.paths import child_path, copy_file, matching, remove_on_exit

# RFC 4180 quoting with no trimming. By default Spark trims whitespace and escapes with backslashes.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ExportFolder:
    """An output folder. Each write returns the number of data rows written.

    `single_file` writes each export as one file, which only suits results that fit in one task.
    """

    path: str
    single_file: bool = False

    def for_short_exports(self) -> ExportFolder:
        """Return a copy with `single_file` enabled."""
        return replace(self, single_file=True)

    def write_csv(
        self, name: str, df: DataFrame, headers: Mapping[str, str] | None = None
    ) -> int:
        """Write ``<name>.csv``, using `headers` to map column names to display names."""
        renamed_df = df.withColumnsRenamed(dict(headers or {}))
        return self._write(
            renamed_df, f"{name}.csv", "csv", {**CSV_DIALECT, "emptyValue": ""}
        )

    def read_csv(
        self, spark: SparkSession, name: str, schema: StructType | str
    ) -> DataFrame:
        """Read ``<name>.csv``, whose header must match `schema`. Empty strings become null."""
        # An explicit line separator preserves carriage returns inside quoted fields.
        reader = spark.read.options(**CSV_DIALECT, multiLine=True, lineSep="\n")
        return reader.csv(
            child_path(self.path, f"{name}.csv"), schema, enforceSchema=False
        )

    def write_parquet(self, name: str, df: DataFrame) -> int:
        """Write ``<name>.parquet``."""
        return self._write(df, f"{name}.parquet", "parquet", {})

    def read_parquet(self, spark: SparkSession, name: str) -> DataFrame:
        """Read ``<name>.parquet``."""
        return spark.read.parquet(child_path(self.path, f"{name}.parquet"))

    def write_document(self, file_name: str, lines: DataFrame) -> int:
        """Write the ``line`` column as UTF-8 text. Only lines marked ``is_data`` are counted."""
        lines, observation = _observe_row_count(lines, col("is_data"))
        self._save(lines.select("line"), file_name, "text", {})
        return observation.get["rows"]

    def _write(
        self, df: DataFrame, file_name: str, file_format: str, options: dict
    ) -> int:
        df, observation = _observe_row_count(df, lit(True))
        self._save(df, file_name, file_format, options)
        return observation.get["rows"]

    def _save(
        self, df: DataFrame, file_name: str, file_format: str, options: dict
    ) -> None:
        spark = df.sparkSession
        target_path = child_path(self.path, file_name)
        if not self.single_file:
            df.write.mode("overwrite").save(target_path, file_format, **options)
            return
        staging_dir = new_scratch_path(spark, "export")
        df.coalesce(1).write.option("maxRecordsPerFile", 0).save(
            staging_dir, file_format, **options
        )
        remove_on_exit(spark, staging_dir)
        (part_file,) = matching(spark, f"{staging_dir}/part-*")
        copy_file(spark, part_file, target_path)


def _observe_row_count(
    df: DataFrame, condition: Column
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, count_if(condition).alias("rows")), observation
