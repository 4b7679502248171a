"""A sort-merge range join between keys and their matching prefixes.

The keys with prefix p form the interval [p, p + 0xFF), since that byte never occurs in UTF-8. Any
two such intervals are nested or disjoint. Keys and interval endpoints are sorted together and swept
with a window function: a start event pushes its prefix and an end event pops it, so the stack at
each key holds that key's prefixes.

The sweep runs over range partitions of similar size, and each interval is replicated only to the
partitions it overlaps. Neither side is broadcast, so both can be arbitrarily large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    expr,
    inline,
    last,
    lit,
    sequence,
    struct,
    when,
)

from orderlens.llm.expressions import range_index, get_shuffle_partitions

SAMPLE_ROWS_PER_RANGE = 50

_PUSH, _LOOK, _POP = 1, 0, -1


def with_prefix_stack(keys_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Add a ``stack`` column with the ``entry`` of every prefix matching the key, shortest first.

    `keys_df` needs a string ``key`` and a numeric ``spread``, a salt that distributes a hot key
    across partitions. Its other column names must not start with an underscore. `prefixes_df` must
    have one row per ``prefix``. Both inputs are evaluated more than once.
    """
    prefix = col("prefix").cast("binary")
    intervals = prefixes_df.select(
        col("entry").alias("_entry"),
        prefix.alias("_low"),
        concat(prefix, lit(b"\xff")).alias("_high"),
    )
    probes = keys_df.withColumns(
        {"_position": col("key").cast("binary"), "_step": lit(_LOOK)}
    )
    sort_keys = probes.select("_position", "spread").union(
        intervals.select("_low", lit(0))
    )
    bounds, bound_count = _sample_range_bounds(
        sort_keys, get_shuffle_partitions(keys_df)
    )

    def get_range_id(position_col: str, salt: Column) -> Column:
        sort_key = struct(
            col(position_col).alias("col1"), salt.cast("long").alias("col2")
        )
        return range_index(sort_key, bounds, bound_count)

    def make_event(position_col: str, step: int) -> Column:
        return struct(col(position_col).alias("_position"), lit(step).alias("_step"))

    min_salt = lit(-(1 << 63))
    range_ids = explode(
        sequence(get_range_id("_low", min_salt), get_range_id("_high", min_salt))
    )
    endpoints = intervals.withColumn("_range", range_ids).select(
        "_range",
        "_entry",
        inline(array(make_event("_low", _PUSH), make_event("_high", _POP))),
    )
    probes = probes.withColumn("_range", get_range_id("_position", col("spread")))

    ordered_window = Window.partitionBy("_range").orderBy("_position", desc("_step"))
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    depth = F.sum("_step").over(running_window).cast("int")
    max_depth = (
        endpoints.select(depth.alias("_depth")).agg(F.max("_depth")).first()[0] or 1
    )

    def get_stack_entry(level: int) -> Column:
        is_push = (col("_step") == _PUSH) & (col("_depth") == level)
        return last(when(is_push, col("_entry")), ignorenulls=True).over(running_window)

    events = probes.unionByName(endpoints, allowMissingColumns=True)
    with_depth = events.repartitionById(bound_count + 1, "_range").withColumn(
        "_depth", depth
    )
    stack = F.slice(
        array(*map(get_stack_entry, range(1, max_depth + 1))), 1, col("_depth")
    )
    with_stack = with_depth.withColumn("stack", stack)
    return with_stack.filter(col("_step") == _LOOK).select(*keys_df.columns, "stack")


def _sample_range_bounds(sort_keys: DataFrame, num_ranges: int) -> tuple[Column, int]:
    """Return partition bounds and their count, from a bounded sample of (position, spread).

    The bounds are sample quantiles. They affect only load balancing, not the result.
    """
    sample_size = num_ranges * SAMPLE_ROWS_PER_RANGE
    sample = sort_keys.sample(
        fraction=min(sample_size / max(sort_keys.count(), 1), 1.0), seed=0
    )
    sorted_sample = sorted(
        {(bytes(position), salt) for position, salt in sample.collect()}
    )
    bounds = sorted_sample[SAMPLE_ROWS_PER_RANGE::SAMPLE_ROWS_PER_RANGE]
    bounds_sql = ", ".join(
        f"struct(X'{position.hex()}', {salt}L)" for position, salt in bounds
    )
    return expr(f"array({bounds_sql})").cast(
        "array<struct<col1:binary,col2:long>>"
    ), len(bounds)
