"""Checkpointing helpers for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import temporary_settings
from orderlens.sources.paths import remove_on_exit

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors must be able to access.

    It may only be unset in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="orderlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared directory and truncate its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_bucketed(rows: DataFrame, *keys: str) -> DataFrame:
    """Checkpoint a DataFrame partitioned and sorted by `keys` so joins on them don't shuffle it."""
    # A checkpoint only preserves partitioning and sort order when adaptive query execution is off.
    with temporary_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint(rows.repartition(*keys).sortWithinPartitions(*keys))


def spool(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a temporary Parquet table that is deleted on application exit.

    Slower to set up than `checkpoint` but much cheaper to read, so it suits fact-table-sized data.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "spool")
    rows.write.parquet(path)
    remove_on_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)
