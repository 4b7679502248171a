"""Surrogate row ids for distributing rows with null or duplicate ids across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id, xxhash64

from orderlens.plans.lineage import spool


def spool_numbered(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique row id as `output_col`, then write the rows and read them back.

    A retried task could assign different ids, so they must be materialised before they are safe to
    use as shuffle or join keys.
    """
    return spool(df.withColumn(output_col, monotonically_increasing_id()))


def with_row_numbers(
    df: DataFrame, id_col: str, output_col: str, max_repeats: int = 1
) -> DataFrame:
    """Add a stable integer column `output_col` with at most `max_repeats` rows per value.

    Values are derived from `id_col` if a count confirms that they meet this limit, which avoids
    materialising the rows.
    """
    row_id = coalesce(col(id_col).try_cast("long"), xxhash64(id_col))
    hot_keys = df.groupBy(row_id).count().filter(col("count") > max_repeats)
    return (
        df.withColumn(output_col, row_id)
        if hot_keys.isEmpty()
        else spool_numbered(df, output_col)
    )
