"""Exact distributed ranks, ntiles and running totals that avoid single-task bottlenecks.

An unpartitioned window, or a heavily skewed window partition, runs in a single task. These helpers
range-partition the rows instead, which spreads even one group across many tasks, then offset each
range by the size of the preceding ones. Every `order_by` must be a total ordering: include a
tiebreaker such as a name or an id.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from orderlens.plans.joins import broadcast_if_small, join_null_safe
from orderlens.plans.lineage import checkpoint

# A column name and its sort direction, such as ("recency", F.desc_nulls_first).
Ordering = tuple[str, Callable[[Column], Column]]


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top `k` rows with a leading 1-based ``position`` column."""
    position = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their ``position``.

    Spark also applies the limit before the shuffle, so each task emits at most `k` rows per group,
    even for a hot key.
    """
    ranked = df.withColumn(
        "position", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    top_rows = ranked.filter(col("position") <= k)
    return top_rows.withColumn("position", col("position").cast("bigint"))


def with_presorted_position(
    df: DataFrame,
    run_id: Column,
    by: Sequence[str] = (),
    materialise: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Add ``position`` and ``group_size`` to presorted rows without sorting them again.

    Within a group, rows with the same `run_id` must be contiguous in a single partition, and
    `run_id` must increase from each sorted run to the next.
    """
    indexed = materialise(
        df.withColumns({"_run": run_id, "_serial": monotonically_increasing_id()})
    )
    run_stats = indexed.groupBy(*by, "_run").agg(
        count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    group_window = Window.partitionBy(*by)
    preceding_count = F.sum("_size").over(group_window.orderBy("_run")) - col("_size")
    offsets = run_stats.select(
        *by,
        "_run",
        (preceding_count + 1 - col("_first")).alias("_shift"),
        F.sum("_size").over(group_window).alias("group_size"),
    )
    # Without grouping keys there is only one offset per partition, so broadcasting is safe.
    offsets = broadcast_if_small(offsets) if by else broadcast(offsets)
    return (
        join_null_safe(indexed, offsets, [*by, "_run"])
        .withColumn("position", col("_serial") + col("_shift"))
        .drop("_run", "_serial", "_shift")
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``."""
    return with_presorted_position(df.orderBy(*by, *order_by), spark_partition_id(), by)


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], amount_col: str
) -> DataFrame:
    """Add ``position`` and the inclusive ``running_total`` of a non-null amount column."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_run", spark_partition_id())
    )
    run_stats = partitioned.groupBy("_run").agg(
        count("*").alias("_size"), F.sum(amount_col).alias("_sum")
    )
    preceding_window = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = run_stats.select(
        "_run",
        zeroifnull(F.sum("_size").over(preceding_window)).alias("_size"),
        zeroifnull(F.sum("_sum").over(preceding_window)).alias("_sum"),
    )
    run_window = (
        Window.partitionBy("_run")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # There is only one offset row per shuffle partition, so broadcasting is safe.
    return partitioned.join(broadcast(offsets), "_run").select(
        *df.columns,
        (col("_size") + row_number().over(run_window)).alias("position"),
        (col("_sum") + F.sum(amount_col).over(run_window)).alias("running_total"),
    )


def tile_number(position: Column, group_size: Column, num_tiles: int) -> Column:
    """Return the ``ntile`` bucket for a position. Remainder rows go to the first buckets."""
    base_size = _integer_divide(group_size, lit(num_tiles))
    remainder = group_size % num_tiles
    in_large_tile = position <= remainder * (base_size + 1)
    return 1 + when(
        in_large_tile, _integer_divide(position - 1, base_size + 1)
    ).otherwise(_integer_divide(position - 1 - remainder, base_size))


def with_tiles(
    df: DataFrame,
    orderings: Mapping[str, Ordering],
    key: str,
    num_tiles: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add one ``ntile`` column per entry of `orderings`, using a single sort.

    `key` must be unique within each group; it is the tiebreaker, ascending with nulls last.
    """
    ordering_id = col("_ordering")
    exploded = df.withColumn("_ordering", explode(lit(list(range(len(orderings))))))
    # Each copy of a row keeps only its own sort column; the first also keeps the non-sort columns.
    sort_cols = [column for column, _ in orderings.values()]
    ids_by_col = {
        name: [index for index, column in enumerate(sort_cols) if column == name] or [0]
        for name in df.drop(key, *by).columns
    }
    exploded = exploded.withColumns(
        {
            name: when(ordering_id.isin(ids), col(name))
            for name, ids in ids_by_col.items()
        }
    )
    order_by = [
        direction(when(ordering_id == index, col(column)))
        for index, (column, direction) in enumerate(orderings.values())
    ]
    ranked = with_position(exploded, [ordering_id, *order_by, asc_nulls_last(key)], by)
    # Each group contains one contiguous copy of its rows per ordering.
    row_count = _integer_divide(col("group_size"), lit(len(orderings)))
    tiled = ranked.withColumn(
        "_tile",
        tile_number(col("position") - ordering_id * row_count, row_count, num_tiles),
    )
    tile_cols = (
        F.max(when(ordering_id == index, col("_tile"))).alias(name)
        for index, name in enumerate(orderings)
    )
    merged = tiled.groupBy(*by, key).agg(
        *(F.max(name).alias(name) for name in ids_by_col), *tile_cols
    )
    return merged.select(*df.columns, *orderings)


def weighted_median(
    df: DataFrame, by: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the weighted median of a low-cardinality column for each group."""
    histogram = df.groupBy(*by, value_col).agg(F.sum(weight_col).alias(weight_col))
    window = Window.partitionBy(*by)
    reaches_median = 2 * F.sum(weight_col).over(window.orderBy(value_col)) >= F.sum(
        weight_col
    ).over(window)
    upper_half = histogram.withColumn("_is_past_half", reaches_median).filter(
        "_is_past_half"
    )
    return upper_half.groupBy(*by).agg(F.min(value_col).alias(value_col))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
