"""Backfill job for the table of every account's segment at the end of each quarter."""

from __future__ import annotations

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set

from orderlens.functions.dates import order_day, quarter_end
from orderlens.model import OrderBook
from orderlens.operators.rfm_history import compute_quarterly_segments
from orderlens.plans.literals import create_literal_df
from orderlens.sources.paths import child_path
from orderlens.sources.stored_table import StoredTable

HISTORY_SCHEMA = (
    "quarter_end date, company_name string, recency bigint, frequency bigint, "
    "monetary decimal(33,2), r_score bigint, f_score bigint, m_score bigint, segment string"
)


class QuarterlyHistory:
    """A Parquet table partitioned by ``quarter_end`` that tracks which quarters are complete.

    A quarter is marked complete only after its partition is written, so a partial partition from
    an interrupted run is never read and is rewritten by the next backfill.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = child_path(folder, "rfm_quarterly_history")
        self._finished = StoredTable(spark, folder, "rfm_finished_quarters")

    def backfill(self, book: OrderBook) -> None:
        """Write missing quarters and rewrite the latest stored one, which may have new orders."""
        order_days = (
            book.order_headers.select(order_day().alias("day")).dropna().distinct()
        )
        quarter_rows = order_days.select(quarter_end(col("day"))).distinct().collect()
        closed_quarters = sorted(self.finished_quarters())[:-1]
        self.redo(
            book, {quarter for (quarter,) in quarter_rows}.difference(closed_quarters)
        )

    def redo(self, book: OrderBook, quarter_ends: Collection[datetime.date]) -> None:
        """Recompute the given quarters and overwrite only their partitions."""
        if not quarter_ends:
            return
        segments = compute_quarterly_segments(book, quarter_ends).hint(
            "rebalance", "quarter_end"
        )
        observation = Observation()
        segments = segments.observe(
            observation, collect_set("quarter_end").alias("quarters")
        )
        completed_quarters = self.finished_quarters()
        unaffected_quarters = completed_quarters.difference(quarter_ends)
        if unaffected_quarters != completed_quarters:
            self._record(unaffected_quarters)
        writer = segments.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("quarter_end").parquet(self.path)
        self._record(unaffected_quarters.union(observation.get["quarters"]))

    def finished_quarters(self) -> set[datetime.date]:
        """Return the end dates of all fully written quarters."""
        if not self._finished.exists():
            return set()
        return {row.quarter_end for row in self._finished.read().collect()}

    def read(self) -> DataFrame:
        """Read the rows of all completed quarters."""
        empty_df = create_literal_df(self.spark, [], HISTORY_SCHEMA)
        completed_quarters = self.finished_quarters()
        if not completed_quarters:
            return empty_df
        df = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.path)
        return df.filter(col("quarter_end").isin(completed_quarters)).select(
            *empty_df.columns
        )

    def _record(self, quarters: Collection[datetime.date]) -> None:
        df = create_literal_df(
            self.spark, [(quarter,) for quarter in quarters], "quarter_end date"
        )
        self._finished.replace(df.coalesce(1))
