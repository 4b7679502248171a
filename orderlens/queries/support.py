"""Shared helpers for the query modules."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlens.plans.lineage import new_scratch_path
from orderlens.sources.exports import ExportFolder


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double."""
    decimal_columns = [
        name for name, data_type in df.dtypes if data_type.startswith("decimal")
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if provided, otherwise a new scratch path."""
    return out_dir or new_scratch_path(spark, "output")


def resolve_export_folder(spark: SparkSession, out_dir: str | None) -> ExportFolder:
    """Return an `ExportFolder` for the path from `resolve_output_dir`."""
    return ExportFolder(resolve_output_dir(spark, out_dir))


def load_sql(name: str) -> str:
    """Read ``<name>.sql``, replacing each ``{{other}}`` with ``other.sql`` as a subquery."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
