"""Validation job: split orders and order lines into valid and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlens.model import OrderBook
from orderlens.operators.quality import VALID, outcome, get_row_validation_rules
from orderlens.plans.concurrency import map_concurrently
from orderlens.plans.literals import create_literal_df
from orderlens.sources.exports import ExportFolder


def validate_orders(book: OrderBook, folder: ExportFolder) -> DataFrame:
    """Write valid rows unchanged to ``<table>_valid`` and invalid rows to ``<table>_quarantine``.

    Returns the number of rows written per ``table_name`` and ``outcome``, including zero counts.
    """
    spark = book.order_headers.sparkSession
    rules = get_row_validation_rules()

    def validate(name: str) -> list[tuple[str, str, int]]:
        flagged = book.table(name).withColumn("outcome", outcome(rules[name]))
        is_valid = col("outcome") == VALID
        valid_count = folder.write_parquet(
            f"{name}_valid", flagged.filter(is_valid).drop("outcome")
        )
        folder.write_parquet(f"{name}_quarantine", flagged.filter(~is_valid))
        quarantine = folder.read_parquet(spark, f"{name}_quarantine")
        counts = dict(quarantine.groupBy("outcome").count().collect()) | {
            VALID: valid_count
        }
        return [
            (name, result, counts.get(result, 0)) for result in [*rules[name], VALID]
        ]

    rows = [
        row
        for table_rows in map_concurrently(spark, validate, rules)
        for row in table_rows
    ]
    return create_literal_df(
        spark, rows, "table_name string, outcome string, row_count bigint"
    )
