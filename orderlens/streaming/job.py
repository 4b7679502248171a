"""Base classes for streaming jobs: checkpoint location, output tables and query execution."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.session import temporary_settings
from orderlens.sources.paths import child_path
from orderlens.sources.stored_table import KeyedTable, StoredTable

# With changelog checkpointing, each micro-batch uploads only the state that it changed.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in a dedicated `folder`.

    A new job on the same folder resumes from the checkpoint. On restart, Spark replays the last
    micro-batch with its original batch ID, and the stored tables skip IDs that they have already
    committed. Together this gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformation whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result from its stored tables, as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query asynchronously, with a trigger such as ``processingTime="1 minute"``."""
        output_df = self.plan(*streams)
        writer = (
            output_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", child_path(self.folder, "progress"))
            .foreachBatch(self.store)
        )
        with temporary_settings(
            output_df.sparkSession, _get_missing_defaults(output_df.sparkSession)
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()


class AggregateJob(StreamJob):
    """A streaming job that aggregates by `keys` and upserts the changed rows into `table_name`."""

    output_mode = "update"
    table_name: str
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, folder, self.table_name, self.keys)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # Spark commits its state only when the batch is fully consumed, even on a replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class RunningMaximum(StoredTable):
    """A single-row table that tracks the maximum of `column` across all micro-batches."""

    def __init__(self, spark: SparkSession, folder: str, column: str):
        super().__init__(spark, folder, f"max_{column}")
        self._column = column

    def include(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the running maximum with a micro-batch."""
        values_df = batch_df.select(self._column)
        if self.exists():
            values_df = values_df.union(self.read())
        self.replace(values_df.agg(F.max(self._column).alias(self._column)), batch_id)

    def value(self) -> Column:
        """Return the current maximum as a scalar subquery."""
        return self.read().scalar()


def _get_missing_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming configs that are not already set on the session.

    A streaming query's shuffle partition count is fixed on its first run, and small partitions are
    never coalesced, so local mode defaults to one partition per core.
    """
    defaults = dict(STATE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
