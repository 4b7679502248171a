"""Join and union helpers shared by the operators."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from orderlens.plans.lineage import checkpoint

# Maximum size in bytes of a DataFrame that may be broadcast.
BROADCAST_BYTES_SETTING = "spark.orderlens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32_000_000

# Each field occupies one word per row. Strings, arrays and structs add a variable-length payload.
_WORD_BYTES = 8
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. The keys appear once in the result.

    Both sides are reshuffled, even if one was just grouped by the same keys. This lets adaptive
    query execution (AQE) split a hot key across tasks, so also use this function to join skewed
    data to its own per-key aggregates.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame's measured size is within the broadcast threshold.

    `df` is checkpointed and counted, unless the caller has already done so and passes `row_count`.
    """
    if row_count is None:
        df = checkpoint(df)
        row_count = df.count()
    return broadcast(df) if _fits_broadcast(df, row_count) else df


def prefilter_by_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter `df` at the scan with a semi join, ahead of an inner join with `lookup_df`.

    This only helps if the join keys can be broadcast; otherwise `df` is returned unchanged.
    The size check counts `lookup_df`, so it should be checkpointed.
    """
    keys_df = lookup_df.select(key)
    if not _fits_broadcast(keys_df, keys_df.count()):
        return df
    return df.join(broadcast(keys_df), key, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def salted_self_join(
    df: DataFrame, keys: Sequence[str], item_col: str, bucket_size: int
) -> DataFrame:
    """Self-join on `keys`, returning pairs of `item_col` values as ``left`` and ``right``.

    Each group is salted into buckets of about `bucket_size` left values to spread it across tasks.
    """
    salt_counts = df.groupBy(*keys).agg(ceil(count("*") / bucket_size).alias("_slices"))
    joined = join_null_safe(df, salt_counts, keys)
    hashed_salt = pmod(xxhash64(item_col), col("_slices")).alias("_slice")
    exploded_salts = explode(sequence(lit(0), col("_slices") - 1)).alias("_slice")
    left = joined.select(*keys, col(item_col).alias("left"), hashed_salt)
    right = joined.select(*keys, col(item_col).alias("right"), exploded_salts)
    # The join's output is much larger than its input, so AQE must not coalesce these partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*keys, "_slice"]
    return (
        left.repartition(num_partitions, *join_keys)
        .hint("merge")
        .join(right, join_keys)
        .drop("_slice")
    )


def _fits_broadcast(df: DataFrame, row_count: int) -> bool:
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = row_count * len(df.columns) * _WORD_BYTES
    varlen_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    if varlen_cols and 0 < size_bytes <= max_bytes:
        payload = concat_ws("", *(col(name).cast("string") for name in varlen_cols))
        size_bytes += df.agg(F.sum(octet_length(payload))).first()[0]
    return size_bytes <= max_bytes
