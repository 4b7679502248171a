"""The stored orders table, updated by merging batches from its change feed."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from orderlens.plans.lineage import checkpoint
from orderlens.plans.ranking import top_k_per_group
from orderlens.sources.stored_table import KeyedTable

# Sort key for updates to the same order; the highest value takes precedence.
PRECEDENCE_COLUMNS = ("changed_at", "update_id")


class OrderChanges(NamedTuple):
    """Before and after images of all rows of the changed orders."""

    before: DataFrame
    after: DataFrame


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order, ignoring null order ids."""
    valid_updates = updates.filter(col("order_id").isNotNull())
    latest_first = [desc(name) for name in PRECEDENCE_COLUMNS]
    return top_k_per_group(valid_updates, ["order_id"], latest_first, 1).drop(
        "position"
    )


def split_into_batches(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split updates into at most `num_batches` consecutive ``update_id`` ranges."""
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return []
    bounds = [
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        updates.filter(col("update_id").between(lo, hi - 1))
        for lo, hi in pairwise(bounds)
        if lo < hi
    ]


class OrderStore:
    """An orders table supporting inserts, updates and deletes. A batch writes only changed orders.

    Every changed order records its latest applied update, and deletes are kept as tombstones.
    Batches can therefore be replayed or arrive out of order: an older change never overwrites a
    newer one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, "order_store", ["order_id"])

    def initialise(self, headers: DataFrame) -> None:
        """Write the initial snapshot of exported orders, unless the table already exists."""
        if not self._table.exists():
            cdc_defaults = {
                "update_id": lit(None).cast("bigint"),
                "changed_at": lit(None).cast("timestamp_ntz"),
                "is_deleted": lit(False),
            }
            self._table.replace(headers.withColumns(cdc_defaults))

    def apply(self, updates: DataFrame) -> None:
        """Atomically merge one batch of the change feed."""
        stored_orders = self._table.read()
        applied_updates = stored_orders.filter(col("update_id").isNotNull()).select(
            "order_id", struct(*PRECEDENCE_COLUMNS).alias("applied")
        )
        new_updates = checkpoint(
            get_latest_updates(updates)
            .join(applied_updates, "order_id", "left")
            .filter(
                col("applied").isNull() | (struct(*PRECEDENCE_COLUMNS) > col("applied"))
            )
            .select(*stored_orders.columns)
        )
        if not new_updates.isEmpty():
            self._table.upsert(new_updates)

    def version(self) -> int:
        """Return the current version, which increases with every batch that changes the table."""
        return next(self._table.history()).version

    def initial_version(self) -> int:
        """Return the version of the initial snapshot, before any updates."""
        return self._table.live_commits()[0].version

    def orders(self, version: int | None = None) -> DataFrame:
        """Return the order headers as of `version`, defaulting to the latest."""
        return _get_active_orders(self._table.read(version))

    def changes(self, from_version: int, to_version: int) -> OrderChanges:
        """Return the changes between two versions, for refreshing views incrementally."""
        changed_orders = self._table.upserted(from_version, to_version)
        before = self.orders(from_version).join(changed_orders, "order_id", "left_semi")
        return OrderChanges(before, _get_active_orders(changed_orders))


def _get_active_orders(stored_orders: DataFrame) -> DataFrame:
    return stored_orders.filter(~col("is_deleted")).drop(
        "is_deleted", *PRECEDENCE_COLUMNS
    )
