"""The per-country shipping report, maintained incrementally from order changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderlens.incremental.order_store import OrderChanges, OrderStore
from orderlens.operators.shipping import summarise_shipping_by_country, shipping_tallies
from orderlens.plans.joins import union_all
from orderlens.sources.stored_table import StoredTable


class ShippingView:
    """Materialised shipping aggregates, tagged with the order store version they reflect.

    A refresh resumes from that version, so it is safe to repeat, skip or interrupt.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._tallies = StoredTable(spark, folder, "shipping_tallies")

    def refresh(self, store: OrderStore) -> None:
        """Refresh to the latest store version. Only the first refresh aggregates all orders."""
        last_version = self._tallies.last_batch()
        version = store.version()
        if last_version is None:
            self._tallies.replace(
                shipping_tallies(store.orders(version)), batch=version
            )
        elif last_version < version:
            self._tallies.replace(
                self._adjusted(store.changes(last_version, version)), batch=version
            )

    def report(self) -> DataFrame:
        """Return shipping metrics per country, as of the last refresh."""
        return summarise_shipping_by_country(self._tallies.read())

    def _adjusted(self, changes: OrderChanges) -> DataFrame:
        stored_totals = self._tallies.read()
        signed_totals = [
            stored_totals.withColumn("sign", lit(1)),
            shipping_tallies(changes.before).withColumn("sign", lit(-1)),
            shipping_tallies(changes.after).withColumn("sign", lit(1)),
        ]
        metric_cols = stored_totals.drop("ship_country").columns
        return (
            union_all(signed_totals)
            .groupBy("ship_country")
            .agg(*(F.sum(col("sign") * col(name)).alias(name) for name in metric_cols))
            .filter(col("shipments") > 0)
        )
